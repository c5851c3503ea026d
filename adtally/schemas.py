"""Explicit schemas for every table the pipeline reads or writes.

Schemas are never inferred: raw tables are read with the StructType below, so a
renamed or retyped column fails loudly at the scan instead of silently
producing a different result.
"""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "TINYINT": T.ByteType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BINARY": T.BinaryType(),
    "BOOLEAN": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL"):
        precision, scale = name[name.index("(") + 1 : name.index(")")].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def flat_schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` text (no session needed)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(columns + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, type_name = columns[start:i].strip().partition(" ")
            fields.append(T.StructField(name, _type(type_name)))
            start = i + 1
    return T.StructType(fields)


_struct = flat_schema


# Raw event log as held by the event store, one row per tracking beacon.
TRACKING = _struct(
    "create_time STRING, bid INT, bn STRING, campaign_id BIGINT, cd INT, custom_track STRING, "
    "de STRING, dl STRING, dt STRING, ed STRING, ev INT, group_id BIGINT, id INT, job_id BIGINT, "
    "md STRING, publisher_id BIGINT, rl STRING, sr STRING, ts STRING, tz INT, ua STRING, uid STRING, "
    "utm_campaign STRING, utm_content STRING, utm_medium STRING, utm_source STRING, utm_term STRING, "
    "v STRING, vp STRING"
)

# The eight tracking columns that feed the metrics.
TRACKING_METRIC_COLUMNS = [
    "create_time", "ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id",
]

# Job postings in the relational store.
JOB = _struct(
    "id BIGINT, created_by STRING, created_date STRING, last_modified_by STRING, "
    "last_modified_date STRING, is_active INT, title STRING, description STRING, "
    "work_schedule STRING, radius_unit STRING, location_state STRING, location_list STRING, "
    "role_location STRING, resume_option STRING, budget INT, status INT, error STRING, "
    "template_question_id BIGINT, template_question_name STRING, question_form_description STRING, "
    "redirect_url STRING, start_date STRING, end_date STRING, close_date STRING, group_id BIGINT, "
    "minor_id BIGINT, campaign_id BIGINT, company_id BIGINT, history_status INT, ref_id BIGINT"
)

# A message topic, in the column layout of Spark's Kafka source.
TOPIC = _struct(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT"
)

# The four job fields the metrics read from a job image.
JOB_KEYS = _struct("id BIGINT, company_id BIGINT, campaign_id BIGINT, group_id BIGINT")

# Campaign rows as delivered: every field is raw text.
CAMPAIGN_RAW = _struct(
    "id STRING, created_by STRING, created_date STRING, last_modified_by STRING, "
    "last_modified_date STRING, is_active STRING, campaign_name STRING, budget_total STRING, "
    "unit_budget STRING, start_date STRING, end_date STRING, close_date STRING, "
    "campaign_status STRING, background_status STRING, pacing_unit STRING, company_id STRING, "
    "number_of_pacing STRING, recommend_budget STRING, import_xml_url STRING, bid_set STRING, "
    "ats_type STRING, ats_data STRING"
)

# Campaign as declared in the relational store.
CAMPAIGN = _struct(
    "id STRING, created_by STRING, created_date TIMESTAMP, last_modified_by STRING, "
    "last_modified_date TIMESTAMP, is_active TINYINT, campaign_name STRING, "
    "budget_total DECIMAL(19,2), unit_budget STRING, start_date DATE, end_date DATE, "
    "close_date DATE, campaign_status STRING, background_status STRING, pacing_unit STRING, "
    "company_id STRING, number_of_pacing INT, recommend_budget DECIMAL(19,2), "
    "import_xml_url STRING, bid_set STRING, ats_type STRING, ats_data STRING"
)

COMPANY = _struct(
    "id BIGINT, created_by STRING, created_date STRING, last_modified_by STRING, "
    "last_modified_date STRING, is_active INT, name STRING, is_agree_conditon INT, "
    "is_agree_sign_deal INT, sign_deal_user STRING, billing_id INT, manage_type INT, "
    "customer_type INT, status INT, publisher_id BIGINT, flat_rate STRING, "
    "percentage_of_click STRING, logo STRING"
)

PUBLISHER = _struct(
    "id BIGINT, created_by STRING, created_date STRING, last_modified_by STRING, "
    "last_modified_date STRING, is_active INT, publisher_name STRING, email STRING, "
    "access_token STRING, publisher_type INT, publisher_status INT, publisher_frequency INT, "
    "curency INT, time_zone STRING, cpc_increment INT, bid_reading INT, min_bid INT, max_bid INT, "
    "countries STRING, data_sharing STRING"
)

# Ad groups as held upstream (dates still text).
AD_GROUP_RAW = _struct(
    "id BIGINT, created_by STRING, created_date STRING, last_modified_by STRING, "
    "last_modified_date STRING, is_active INT, name STRING, budget_group DECIMAL(19,2), status INT, "
    "company_id BIGINT, campaign_id BIGINT, number_of_pacing INT"
)

AD_GROUP = _struct(
    "id BIGINT, created_by STRING, created_date TIMESTAMP, last_modified_by STRING, "
    "last_modified_date TIMESTAMP, is_active INT, name STRING, budget_group DECIMAL(19,2), "
    "status INT, company_id BIGINT, campaign_id BIGINT, number_of_pacing INT"
)

# Job listings from a crawl; row_index is the load order.
SEARCH = _struct(
    "row_index BIGINT, job_id BIGINT, benefits STRING, bid BIGINT, campaign_budget DOUBLE, "
    "campaign_id BIGINT, city_name STRING, company_logo STRING, company_name STRING, "
    "description STRING, feed_id STRING, lat DOUBLE, lon DOUBLE, major_category STRING, "
    "minor_category STRING, pay_currentcy DOUBLE, pay_from DOUBLE, pay_option DOUBLE, "
    "pay_to DOUBLE, pay_type DOUBLE, postal_code BIGINT, requirements STRING, state STRING, "
    "status BIGINT, title STRING, work_schedule STRING"
)

# Rows already in the reporting table, as stored (text dates, fractional spend).
HOURLY_REPORT_RAW = _struct(
    "job_id BIGINT, dates STRING, hours INT, disqualified_application INT, "
    "qualified_application INT, conversion INT, company_id BIGINT, group_id BIGINT, "
    "campaign_id BIGINT, publisher_id BIGINT, bid_set DOUBLE, clicks INT, impressions STRING, "
    "spend_hour DOUBLE, sources STRING, updated_at TIMESTAMP"
)

# The hourly metrics table the rollup produces and the reporting table holds.
HOURLY_METRICS = _struct(
    "job_id BIGINT, dates DATE, hours INT, publisher_id BIGINT, company_id BIGINT, "
    "campaign_id BIGINT, group_id BIGINT, disqualified_application BIGINT, "
    "qualified_application BIGINT, conversion BIGINT, clicks BIGINT, bid_set DOUBLE, "
    "spend_hour BIGINT, sources STRING, updated_at TIMESTAMP"
)

# Raw tables by name, as read from a folder of Parquet files.
RAW_TABLES: dict[str, T.StructType] = {
    "tracking": TRACKING,
    "job": JOB,
    "job_feed": TOPIC,
    "campaign": CAMPAIGN_RAW,
    "company": COMPANY,
    "publisher": PUBLISHER,
    "ad_group": AD_GROUP_RAW,
    "search": SEARCH,
    "hourly_report": HOURLY_REPORT_RAW,
}

# The hourly grain every metric rolls up to.
GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# Event types the metrics count, matched exactly (case and spaces matter).
EVENT_TYPES = ("click", "conversion", "qualified", "unqualified")

# The ingested event log: accepted rows with the time and date decoded from their key.
INGESTED = T.StructType([*TRACKING.fields, T.StructField("event_time", T.TimestampType()), T.StructField("event_date", T.DateType())])
