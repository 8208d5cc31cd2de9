"""Compaction: copy the day files of selected months into a month tier.

The month tier lives under its own root (a month file beside day folders
would break partition discovery).  Selected months are the two newest of
the day tier plus every month without a compacted copy, plus any months
the caller forces; every other month keeps its old copy.  Day files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.sources.lake import month_filter, read_lake, read_month_tier, stored_months, write_month_partitions


def months_to_compact(day_tier: DataFrame, month_tier: DataFrame,
                      force: list[tuple[int, int]] | None = None) -> DataFrame:
    """(year, month) pairs to rebuild, each once."""
    days = stored_months(day_tier)
    w = Window.orderBy(F.col("year").desc(), F.col("month").desc())
    newest = days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2).drop("_r")
    missing = days.join(stored_months(month_tier), ["year", "month"], "left_anti")
    picked = newest.unionByName(missing)
    if force:
        forced = day_tier.sparkSession.createDataFrame(force, "year bigint, month bigint")
        picked = picked.unionByName(forced.join(days, ["year", "month"], "left_semi"))
    return picked.distinct()


def compact_lake(spark: SparkSession, day_root: str, month_root: str,
                 force: list[tuple[int, int]] | None = None) -> list[tuple[int, int]]:
    """Rebuild the selected months from their day files in one write.

    The short month list is the only thing brought to the driver; it turns
    into a partition filter, so only those months' day files are read.
    Errors propagate instead of being logged and ignored.
    """
    day_tier = read_lake(spark, day_root)
    months = [(r["year"], r["month"]) for r in
              months_to_compact(day_tier, read_month_tier(spark, month_root), force).collect()]
    if months:
        write_month_partitions(day_tier.where(month_filter(months)), month_root)
    return sorted(months)
