"""Taking over an existing price lake whose month files lie beside its day folders.

``year=Y/month=MM/`` of such a lake holds both a file with a copy of the month
and one ``day=DD`` folder per day.  Read as one table it would count every price
twice, and Spark refuses to guess the partition columns.  The import reads each
tier by itself and stores them under separate roots, where all other jobs
expect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.sources.lake import (
    read_day_folders,
    read_lake,
    read_month_files,
    read_month_tier,
    write_day_partitions,
    write_month_partitions,
)


def import_existing_lake(spark: SparkSession, source: str, day_root: str, month_root: str) -> None:
    """Store the day folders of ``source`` at ``day_root`` and its month files at ``month_root``.

    Every row is copied once and unchanged, repeated rows included, and the
    source's files are only read.  Its files already hold one day or month
    each, so no row is sent to another task.  ``day_root`` must not exist yet.  A tier
    that the source lacks is not written.
    """
    days, months = read_day_folders(spark, source), read_month_files(spark, source)
    if not days.isEmpty():
        write_day_partitions(days, day_root, new_table=True, together=True)
    if not months.isEmpty():
        write_month_partitions(months, month_root, together=True)


def tier_contents(spark: SparkSession, day_root: str, month_root: str) -> DataFrame:
    """Rows, stations and newest update of each month of both tiers."""
    tiers = [read_lake(spark, day_root).withColumn("tier", F.lit("day")),
             read_month_tier(spark, month_root).withColumn("tier", F.lit("month"))]
    return tiers[0].unionByName(tiers[1]).groupBy("tier", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("s_id").alias("stations"), F.max("p_maj").alias("last_update"))
