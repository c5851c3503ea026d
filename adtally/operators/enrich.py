"""Attach the owning company to hourly metric rows.

The join runs after aggregation, so it sees one row per hourly grain rather
than one per event. The job dimension is left to the planner: Spark broadcasts
it only while its measured size stays under ``autoBroadcastJoinThreshold`` and
AQE re-plans to a shuffle join beyond that, so no unchecked broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A metric row takes its company only when job, campaign and group all match the image.
COMPANY_JOIN_KEYS = ["job_id", "campaign_id", "group_id"]


def enrich_company(metrics: DataFrame, jobs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Left-join ``company_id`` from job images on ``keys`` (NULL where nothing matches).

    A job image without a group never matches, since NULL equals nothing.
    """
    keys = keys or COMPANY_JOIN_KEYS
    dim = jobs.select(*keys, F.col("company_id"))
    return metrics.join(dim, keys, "left")
