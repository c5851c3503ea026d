"""Every job by name, for the command line and for callers that pick jobs at run time.

Each entry is a function of ``(spark, root)`` where ``root`` is the folder
holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from adtally.plans import billing, feeds, forecasts, ingest, listings, loads, metrics, reporting, reviews, streams, suggestions, visitors

JOBS = {
    "hourly_metrics": metrics.hourly_metrics,
    "hourly_clicks": metrics.hourly_clicks,
    "hourly_conversions": metrics.hourly_conversions,
    "hourly_qualified": metrics.hourly_qualified,
    "hourly_unqualified": metrics.hourly_unqualified,
    "daily_job_metrics": metrics.daily_job_metrics,
    "publisher_daily_metrics": metrics.publisher_daily_metrics,
    "group_daily_metrics": metrics.group_daily_metrics,
    "campaign_daily_spend": metrics.campaign_daily_spend,
    "job_funnel": metrics.job_funnel,
    "publisher_cost_per_application": metrics.publisher_cost_per_application,
    "top_jobs_by_spend": metrics.top_jobs_by_spend,
    "top_publishers_by_clicks": metrics.top_publishers_by_clicks,
    "hourly_totals_gapfilled": metrics.hourly_totals_gapfilled,
    "category_daily_metrics": metrics.category_daily_metrics,
    "campaign_budget_pacing": metrics.campaign_budget_pacing,
    "group_budget_pacing": metrics.group_budget_pacing,
    "company_hourly_rollup": metrics.company_hourly_rollup,
    "report_reconciliation": metrics.report_reconciliation,
    "approx_unique_visitors": metrics.approx_unique_visitors,
    "approx_bid_quantiles": metrics.approx_bid_quantiles,
    "recombine_partial_rows": metrics.recombine_partial_rows,
    "unmatched_events_report": metrics.unmatched_events_report,
    "unknown_job_events": metrics.unknown_job_events,
    "idle_publishers": metrics.idle_publishers,
    "decode_event_time": loads.decode_event_time,
    "bad_uuid_quarantine": loads.bad_uuid_quarantine,
    "events_since_mark": loads.events_since_mark,
    "table_row_counts": loads.table_row_counts,
    "load_audit": loads.load_audit,
    "distinct_publishers": loads.distinct_publishers,
    "search_keyed_load": loads.search_keyed_load,
    "preview_search_rows": loads.preview_search_rows,
    "tracking_keyed_load": loads.tracking_keyed_load,
    "conform_campaign": loads.conform_campaign,
    "conform_company": loads.conform_company,
    "conform_publisher": loads.conform_publisher,
    "conform_job": loads.conform_job,
    "conform_ad_group": loads.conform_ad_group,
    "conform_hourly_report": loads.conform_hourly_report,
    "late_event_report": loads.late_event_report,
    "duplicate_event_report": loads.duplicate_event_report,
    "event_type_profile": loads.event_type_profile,
    "tracking_quality_report": loads.tracking_quality_report,
    "reference_integrity_check": loads.reference_integrity_check,
    "source_high_water": loads.source_high_water,
    "sink_high_water": loads.sink_high_water,
    "freshness_gate": loads.freshness_gate,
    "freshness_lag": loads.freshness_lag,
    "job_topic_extract": feeds.job_topic_extract,
    "job_topic_publish": feeds.job_topic_publish,
    "job_dimension_from_topic": feeds.job_dimension_from_topic,
    "job_feed_quality_report": feeds.job_feed_quality_report,
    "job_key_changes": feeds.job_key_changes,
    "publish_metrics_topic": feeds.publish_metrics_topic,
    "publisher_hourly_anomalies": reviews.publisher_hourly_anomalies,
    "job_company_history": reviews.job_company_history,
    "visitor_sessions": reviews.visitor_sessions,
    "last_click_attribution": reviews.last_click_attribution,
    "backfill_report_company": reviews.backfill_report_company,
    "incremental_hourly_append": reporting.incremental_hourly_append,
    "restate_date_range": reporting.restate_date_range,
    "compact_hourly_report": reporting.compact_hourly_report,
    "continuous_tracking_ingest": streams.continuous_tracking_ingest,
    "continuous_hourly_rollup": streams.continuous_hourly_rollup,
    "output_growth": streams.output_growth,
    "job_dimension_upsert": streams.job_dimension_upsert,
    "tracking_change_feed": streams.tracking_change_feed,
    "company_at_event_time": billing.company_at_event_time,
    "spend_cube": billing.spend_cube,
    "repeat_click_credit": billing.repeat_click_credit,
    "visitor_overlap": visitors.visitor_overlap,
    "multi_touch_attribution": visitors.multi_touch_attribution,
    "time_to_application": visitors.time_to_application,
    "listing_search": listings.listing_search,
    "jobs_for_visitor": suggestions.jobs_for_visitor,
    "publisher_click_forecast": forecasts.publisher_click_forecast,
    "click_conversion_stream": streams.click_conversion_stream,
    "create_tables": loads.create_tables,
    "tracking_ingest_partitioned": ingest.tracking_ingest_partitioned,
}
