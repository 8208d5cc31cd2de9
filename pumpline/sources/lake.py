"""The price lake on storage: a day tier ``year=/month=/day=`` and a month
tier ``year=/month=`` kept under separate roots.

Folder values are zero-padded before every write, so a day is stored under
one spelling only, and read back as bigint through the explicit schema.
Writes use dynamic partition overwrite: the job replaces exactly the
partitions present in its output.  A job stopped before it commits changes
nothing; one stopped during the commit can leave days old, new or missing, so
jobs write days through ``sources.day_writer``, which finishes such a write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpline.functions.dates import partition_day
from pumpline.schemas import LAKE_COLUMNS, LAKE_SCHEMA


def is_missing_path(err: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", lambda: None)
    return (cond() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, reader=None) -> DataFrame:
    """Read a Parquet table; only a missing path counts as an empty table.

    Any other failure (a corrupt footer, a permission error) propagates, so
    a damaged table is never mistaken for an empty one and overwritten.
    """
    try:
        df = (reader or spark.read.schema(schema)).parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; a folder without data files, as a failed first write leaves it, does not."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if is_missing_path(err) or err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The day tier, or an empty lake when ``root`` does not exist yet."""
    reader = spark.read.schema(LAKE_SCHEMA).option("basePath", root)
    return read_or_empty(spark, root, LAKE_SCHEMA, reader).select(*LAKE_COLUMNS)


def read_month_tier(spark: SparkSession, root: str) -> DataFrame:
    return read_lake(spark, root)


def read_day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Only the day folders of a lake that also holds month files under the same root."""
    return _read_beside(spark, root, "year=*/month=*/day=*")


def read_month_files(spark: SparkSession, root: str) -> DataFrame:
    """Only the month files that lie beside the day folders of a lake; they hold the day themselves."""
    return _read_beside(spark, root, "year=*/month=*/*.parquet")


def _read_beside(spark: SparkSession, root: str, files: str) -> DataFrame:
    # Naming the files of one tier keeps Spark from meeting both depths, which it rejects.
    root = root.rstrip("/")
    reader = spark.read.schema(LAKE_SCHEMA).option("basePath", root)
    return read_or_empty(spark, f"{root}/{files}", LAKE_SCHEMA, reader).select(*LAKE_COLUMNS)


def padded_partition_values(df: DataFrame, parts: list[str]) -> DataFrame:
    """Partition columns as folder text: the year as is, month and day on two digits."""
    cols = []
    for c in df.columns:
        if c in parts and c != "year":
            cols.append(F.lpad(F.col(c).cast("string"), 2, "0").alias(c))
        elif c == "year" and c in parts:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def write_day_partitions(rows: DataFrame, root: str, new_table: bool = False, together: bool = False) -> None:
    """Replace exactly the days present in ``rows``; every other day stays.

    With ``new_table`` the root must not exist yet: the rows are written in
    one plain job, which skips the per-partition commit of a dynamic
    overwrite and fails rather than touch an existing lake.  With ``together``
    the rows come from files of one day each and are written without a shuffle.
    """
    out = padded_partition_values(rows.select(*LAKE_COLUMNS), ["year", "month", "day"]) if together else _dealt_by_day(rows)
    if new_table:
        out.write.mode("errorifexists").partitionBy("year", "month", "day").parquet(root)
        return
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day").parquet(root))


def append_to_days(rows: DataFrame, root: str) -> None:
    """Add ``rows`` to the days they are dated; the files already there stay."""
    _dealt_by_day(rows).write.mode("append").partitionBy("year", "month", "day").parquet(root)


def _dealt_by_day(rows: DataFrame) -> DataFrame:
    """Rows ready to be written by day, sorted by update date within each file.

    The ``rebalance`` hint shuffles rows by day into as many tasks as the
    session's shuffle partitions, so days are written in parallel, and AQE
    splits a day that holds a large share of the batch across several
    tasks and files.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (padded_partition_values(rows.select(*LAKE_COLUMNS), ["year", "month", "day"])
            .hint("rebalance", tasks, "year", "month", "day")
            .sortWithinPartitions("year", "month", "day", "p_maj_date"))


def write_month_partitions(rows: DataFrame, root: str, together: bool = False) -> None:
    """Replace the months present in ``rows`` with one ZSTD-compressed copy each.

    Range partitioning on (year, month, day, s_id) gives balanced files that
    never mix months, sorted so later scans skip row groups by station.  With
    ``together`` the rows come from files of one month each and are only sorted.
    """
    out = padded_partition_values(rows.select(*LAKE_COLUMNS), ["year", "month"])
    if not together:
        out = out.repartitionByRange("year", "month", "day", "s_id")
    out = out.sortWithinPartitions("year", "month", "day", "s_id", "p_maj")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("year", "month").parquet(root))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole table.  ``df`` must not read from ``path``: Spark
    would delete the input before reading it."""
    df.write.mode("overwrite").parquet(path)


def latest_partition_date(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the newest stored day on or before ``as_of`` (null when none).

    Only partition columns are read, so a partitioned lake answers from
    its folder listing and file footers."""
    day = partition_day()
    return lake.where(day <= F.lit(as_of)).agg(F.max(day).alias("latest_date"))


def stored_months(tier: DataFrame) -> DataFrame:
    return tier.select("year", "month").distinct()


def month_filter(months: list[tuple[int, int]]):
    """A predicate on partition columns selecting the given months."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond
