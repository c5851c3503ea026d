"""Load, conform and audit jobs, each a function of ``(spark, root)``.

Jobs that the pipeline runs to materialize a table (conformed tables, keyed
loads) write Parquet into a fresh run folder under the shared
``spark.checkpoint.dir`` and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import schemas
from adtally.functions.eventtime import uuid_event_time
from adtally.operators import conform, events, keyed, marks, quality
from adtally.operators.report import conform_report
from adtally.session import run_dir, use_utc
from adtally.sources import delimited
from adtally.sources.tables import read_hourly_report, read_table, read_tracking, read_tracking_by_date

ALL_TABLES = ["tracking", "job", "job_feed", "campaign", "company", "publisher", "ad_group", "search", "hourly_report"]


def write_table(spark: SparkSession, df: DataFrame, path: str, schema=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back under its schema."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def write_with_rejects(spark: SparkSession, name: str, typed: DataFrame, rejects: DataFrame) -> DataFrame:
    out = run_dir(spark, name)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_table(spark, typed, f"{out}/table")


def decode_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable tracking row (repeats kept) with the event time from its UUID."""
    use_utc(spark)
    t = read_tracking(spark, root)
    return events.valid_uuid_rows(t).select(
        "create_time", uuid_event_time("create_time").alias("event_time"), "ts", "job_id", "custom_track", "bid",
        "campaign_id", "group_id", "publisher_id",
    )


def bad_uuid_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tracking rows whose key is not a decodable time UUID, for inspection."""
    t = read_tracking(spark, root)
    return events.bad_uuid_rows(t).select(*events.QUARANTINE_COLUMNS)


def events_since_mark(spark: SparkSession, root: str, since: str = "2026-03-15 00:00:00") -> DataFrame:
    """The increment read: rows with a job and stored text time ``>= since``, eight columns."""
    return events.since_mark(read_tracking_by_date(spark, root), since)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every loaded table."""
    return quality.row_counts({n: read_table(spark, root, n) for n in ALL_TABLES})


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of company, the reporting table (labelled ``events``), job and campaign."""
    names = {"company": "company", "events": "hourly_report", "job": "job", "campaign": "campaign"}
    return quality.row_counts({label: read_table(spark, root, t) for label, t in names.items()})


def distinct_publishers(spark: SparkSession, root: str) -> DataFrame:
    """The publisher ids known to the publisher table, inactive ones included."""
    return read_table(spark, root, "publisher").select(F.col("id").alias("publisher_id")).distinct()


def search_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """Listings keyed by job id (latest ``row_index`` wins), written as the keyed table."""
    latest = keyed.latest_listing(read_table(spark, root, "search"))
    return write_table(spark, latest, f"{run_dir(spark, 'search_keyed_load')}/table", schemas.SEARCH)


def preview_search_rows(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of the keyed listings with the smallest job ids (repeatable).

    The five ids are found first, so only their rows are reduced to the latest.
    """
    search = read_table(spark, root, "search")
    first = keyed.preview(search.select("job_id").distinct(), "job_id", 5)
    return keyed.preview(keyed.latest_listing(search.join(F.broadcast(first), "job_id", "left_semi").select(*search.columns)), "job_id", 5)


def tracking_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """The event log keyed by ``create_time`` text: one whole row per key."""
    one = keyed.one_row_per_key(read_tracking(spark, root), "create_time")
    return write_table(spark, one, f"{run_dir(spark, 'tracking_keyed_load')}/table", schemas.TRACKING)


def conform_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Campaign's raw text typed as declared; values that do not fit are nulled and written to rejects."""
    use_utc(spark)
    typed, rejects = conform.conform_campaign(read_table(spark, root, "campaign"))
    return write_with_rejects(spark, "conform_campaign", typed, rejects)


def conform_company(spark: SparkSession, root: str) -> DataFrame:
    """Company as declared: blank text becomes NULL, everything else kept byte for byte."""
    typed = conform.conform_declared(read_table(spark, root, "company"))
    return write_table(spark, typed, f"{run_dir(spark, 'conform_company')}/table")


def conform_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Publisher as declared: blank text becomes NULL; JSON and token text kept verbatim."""
    typed = conform.conform_declared(read_table(spark, root, "publisher"))
    return write_table(spark, typed, f"{run_dir(spark, 'conform_publisher')}/table")


def conform_job(spark: SparkSession, root: str) -> DataFrame:
    """Job as declared: blank text becomes NULL, everything else kept byte for byte."""
    typed = conform.conform_declared(read_table(spark, root, "job"))
    return write_table(spark, typed, f"{run_dir(spark, 'conform_job')}/table")


def conform_ad_group(spark: SparkSession, root: str) -> DataFrame:
    """Ad groups with date text parsed into UTC timestamps; unparsable dates go to rejects."""
    use_utc(spark)
    typed, rejects = conform.conform_ad_group(read_table(spark, root, "ad_group"))
    return write_with_rejects(spark, "conform_ad_group", typed, rejects)


def conform_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored report rows, seed rows included, typed as hourly metrics (spend rounded half-up)."""
    use_utc(spark)
    typed = conform_report(read_hourly_report(spark, root))
    return write_table(spark, typed, f"{run_dir(spark, 'conform_hourly_report')}/table")


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: late and early deliveries and unreadable stored times."""
    use_utc(spark)
    return quality.late_events(read_tracking(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by several rows, with copies and distinct versions (1 means pure replays)."""
    return quality.duplicate_keys(read_tracking(spark, root))


def event_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw event-type value as stored, and whether the metrics accept it."""
    return quality.event_types(read_tracking(spark, root))


def tracking_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-page quality summary of the event log: nulls, bad keys, repeats, accepted events."""
    return quality.tracking_quality(read_tracking(spark, root))


def reference_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references between tables, one row per relation.

    A campaign reference matches when ``campaign.id``, as stored text, equals
    the referring id written as decimal text.
    """
    job = read_table(spark, root, "job")
    campaign = read_table(spark, root, "campaign")
    company = read_table(spark, root, "company")
    publisher = read_table(spark, root, "publisher")
    ad_group = read_table(spark, root, "ad_group")
    tracking = read_tracking(spark, root)
    rels = [
        ("job.campaign_id->campaign", _as_text(job, "campaign_id"), "campaign_id", campaign, "id"),
        ("job.group_id->ad_group", job, "group_id", ad_group, "id"),
        ("job.company_id->company", job, "company_id", company, "id"),
        ("ad_group.campaign_id->campaign", _as_text(ad_group, "campaign_id"), "campaign_id", campaign, "id"),
        ("ad_group.company_id->company", ad_group, "company_id", company, "id"),
        ("company.publisher_id->publisher", company, "publisher_id", publisher, "id"),
        ("tracking.publisher_id->publisher", tracking, "publisher_id", publisher, "id"),
        ("tracking.job_id->job", tracking, "job_id", job, "id"),
    ]
    return quality.union_all([quality.dangling_references(*r) for r in rels])


def _as_text(df: DataFrame, c: str) -> DataFrame:
    return df.select(F.col(c).cast("string").alias(c))


def source_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Latest decodable event time in the event log, as fixed-width text."""
    use_utc(spark)
    return marks.mark_text(marks.source_high_water(read_tracking(spark, root)), None).select(
        F.col("mark").alias("high_water")
    )


def sink_high_water(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table's mark: latest write stamp as text, or the sentinel."""
    use_utc(spark)
    return marks.mark_text(marks.sink_high_water(read_hourly_report(spark, root)))


def freshness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Both high waters and whether a batch should run (source strictly newer than sink)."""
    use_utc(spark)
    f = marks.freshness(read_tracking(spark, root), read_hourly_report(spark, root))
    return f.select("source_high_water", "sink_high_water", "run")


def freshness_lag(spark: SparkSession, root: str) -> DataFrame:
    """Seconds by which the reporting table trails the event source."""
    use_utc(spark)
    return marks.freshness(read_tracking(spark, root), read_hourly_report(spark, root)).select("lag_seconds")


def load_campaign_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load ';'-delimited campaign files into the typed campaign table (rejects beside it)."""
    use_utc(spark)
    raw = delimited.read_delimited(spark, path, ";", schemas.CAMPAIGN_RAW)
    typed, rejects = conform.conform_campaign(raw)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_table(spark, typed, f"{out}/table")


def load_company_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load ','-delimited company files into the typed company table.

    Lines whose integer fields do not parse go to ``rejects`` as raw text.
    """
    raw = delimited.read_delimited(spark, path, ",", schemas.COMPANY)
    typed, rejected = delimited.type_fields(raw, schemas.COMPANY)
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    return write_table(spark, typed, f"{out}/table", schemas.COMPANY)


# Namespaces and the typed tables declared in each: the event store and the relational store.
NAMESPACES = {
    "event_store": ["tracking", "search"],
    "ads": ["job", "campaign", "company", "publisher", "ad_group", "hourly_metrics"],
}


def _typed_sources(spark: SparkSession, root: str) -> dict[str, tuple[T.StructType, DataFrame, list[str]]]:
    """Per declared table: its schema, the typed rows that fill it, and its partition columns."""
    return {
        "tracking": (schemas.TRACKING, read_tracking(spark, root), []),
        "search": (schemas.SEARCH, keyed.latest_listing(read_table(spark, root, "search")), []),
        "job": (schemas.JOB, conform.conform_declared(read_table(spark, root, "job")), []),
        "campaign": (schemas.CAMPAIGN, conform.conform_campaign_rows(read_table(spark, root, "campaign")), []),
        "company": (schemas.COMPANY, conform.conform_declared(read_table(spark, root, "company")), []),
        "publisher": (schemas.PUBLISHER, conform.conform_declared(read_table(spark, root, "publisher")), []),
        "ad_group": (schemas.AD_GROUP, conform.conform_ad_group(read_table(spark, root, "ad_group"))[0], []),
        "hourly_metrics": (schemas.HOURLY_METRICS, conform_report(read_hourly_report(spark, root)), ["dates"]),
    }


#: Property by which tables declared here are known.
MADE_HERE = "adtally.declared"


def _stated(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _claim(spark: SparkSession, location: str) -> None:
    """Make way for the tables under ``location``: drop earlier declarations over other folders, whose files stay.

    A table of the same name that was made by others is never touched: then nothing is dropped and this fails.
    """
    earlier, foreign = [], []
    for table, path in ((f"`{ns}`.`{t}`", f"{location}/{ns}/{t}") for ns, tables in NAMESPACES.items() for t in tables):
        if spark.catalog.tableExists(table):
            stated = _stated(spark, table)
            if stated.get("Type") != "EXTERNAL" or MADE_HERE not in stated.get("Table Properties", ""):
                foreign.append(table)
            elif not stated["Location"].rstrip("/").endswith(path.split(":", 1)[-1].lstrip("/")):
                earlier.append(table)
    if foreign:
        raise ValueError(f"tables of other owners have these names: {', '.join(foreign)}")
    for table in earlier:
        spark.sql(f"DROP TABLE {table}")


def declare_tables(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Create the namespaces and typed Parquet tables under ``location`` and fill empty ones.

    Tables that already exist there keep their rows, so declaring twice loads once.
    A declaration made here over another folder is replaced; its files stay. If others made
    a table of one of the names, nothing is changed and a ``ValueError`` names it.
    Returns ``namespace, table_name, records`` for every declared table.
    """
    use_utc(spark)
    _claim(spark, location)
    sources = _typed_sources(spark, root)
    counts = []
    for ns, tables in NAMESPACES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{location}/{ns}'")
        for t in tables:
            schema, rows, parts = sources[t]
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{ns}`.`{t}` ({cols}) USING parquet{partitioned} "
                f"LOCATION '{location}/{ns}/{t}' TBLPROPERTIES ('{MADE_HERE}' = 'true')"
            )
            target = spark.table(f"`{ns}`.`{t}`")
            if target.isEmpty():
                rows.select(*target.columns).write.insertInto(f"`{ns}`.`{t}`")
            counts.append(
                spark.table(f"`{ns}`.`{t}`").agg(F.count("*").alias("records")).select(
                    F.lit(ns).alias("namespace"), F.lit(t).alias("table_name"), "records"
                )
            )
    return quality.union_all(counts)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare the typed tables in a fresh folder under the shared folder and load them."""
    return declare_tables(spark, root, run_dir(spark, "create_tables"))
