"""Repairs of the price lake: late updates and days that never arrived.

The daily refresh keeps only updates dated on or after their feed's date and
never returns to days before its newest one.  These jobs add what it leaves
out.  They only add rows, and only rows that the lake lacks, so they can be
stopped and run again at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.functions.dates import partition_day, stored_since
from pumpline.operators.feed_rows import (
    cast_price_columns,
    drop_incomplete_prices,
    flatten_prices,
    is_convertible,
    quarantine_bad_prices,
    update_date,
)
from pumpline.plans.ingest import REFRESH_DAILY_SQL, feeds_from_table, refresh_daily, stage_lake
from pumpline.schemas import LAKE_COLUMNS
from pumpline.session import work_dir
from pumpline.sources.archives import readable_archives, store_once, unzip_in_chunks
from pumpline.sources.day_writer import DayWriter
from pumpline.sources.feeds import scan_station_xml
from pumpline.sources.lake import append_to_days, read_lake
from pumpline.tables import read_table

UPDATE = ["s_id", "p_carburant", "p_maj", "p_prix"]


def recover_late_updates(spark: SparkSession, feeds: DataFrame, lake_root: str, rejects_path: str) -> DataFrame:
    """Add to the lake the updates of ``feeds`` dated before their feed that it lacks, each once.

    An update is known by station, fuel, time and price after conversion.  Of
    several copies the one of the earliest feed is stored.  Late elements
    whose values don't convert replace the table at ``rejects_path``, each
    with its reason.  Returns the added updates with the date of the first
    feed that carried them and their number of copies.

    Only the lake's days between the oldest and newest late update are read,
    and matched against the late updates, which are few.
    """
    base = work_dir(spark, "late_updates")
    late = drop_incomplete_prices(flatten_prices(feeds)).where(update_date() < F.col("feed_date"))
    quarantine_bad_prices(late).write.mode("overwrite").parquet(rejects_path)
    typed = cast_price_columns(late.where(is_convertible()), strict=False)
    others = [c for c in LAKE_COLUMNS if c not in UPDATE]
    updates = store_once(typed.groupBy(*UPDATE).agg(F.min(F.struct("feed_date", *others)).alias("first"),
                                                    F.count(F.lit(1)).alias("copies")), f"{base}/late")
    span = updates.agg(F.min("first.p_maj_date").alias("low"), F.max("first.p_maj_date").alias("high")).first()
    stored = read_lake(spark, lake_root).where(stored_since(span["low"], span["high"]) if span["low"] else F.lit(False))
    known = stored.join(updates.select(*UPDATE), UPDATE, "left_semi").select(*UPDATE).distinct()
    # Stored before the lake changes, so that a later read doesn't find it complete.
    missing = store_once(updates.join(known, UPDATE, "left_anti"), f"{base}/missing")
    append_to_days(missing.select(*UPDATE, *[F.col(f"first.{c}").alias(c) for c in others]), lake_root)
    return missing.select(*UPDATE, F.col("first.feed_date").alias("first_feed"), "copies")


def repair_missing_days(spark: SparkSession, archives: DataFrame, lake_root: str, rejects_path: str, as_of=None) -> DataFrame:
    """Load the days before ``as_of`` on which the lake has no row, from ``archives`` fetched for them.

    Of a day's archives exactly the updates dated on that day are added,
    repeats included; days that have rows stay as they are.  Elements of the
    day whose values don't convert, or whose time can't be read, replace the
    table at ``rejects_path``, each with its reason.  Returns every missing day
    with its readable archives, the updates added and their stations; a day
    without any stays missing and is tried again by the next run.
    """
    base, as_of = work_dir(spark, "missing_days"), resolve_as_of(spark, as_of)
    writer = DayWriter(spark, lake_root)  # first finishes days that a stopped job left out
    present = read_lake(spark, lake_root).select(partition_day().alias("day")).where(F.col("day") < F.lit(as_of)).distinct()
    every = present.agg(F.min("day").alias("first")).select(
        F.explode(F.sequence("first", F.date_sub(F.lit(as_of), 1))).alias("day"))
    missing = store_once(every.join(present, "day", "left_anti"), f"{base}/days")
    fetched = archives.join(missing, F.col("feed_date") == F.col("day"), "left_semi")
    elements = drop_incomplete_prices(flatten_prices(scan_station_xml(unzip_in_chunks(fetched), f"{base}/xml")))
    own_day = F.coalesce(update_date() == F.col("feed_date"), F.lit(False))
    quarantine_bad_prices(elements.where(own_day | update_date().isNull())).write.mode("overwrite").parquet(rejects_path)
    found = store_once(cast_price_columns(elements.where(own_day & is_convertible()), strict=False).select(*LAKE_COLUMNS),
                       f"{base}/found")
    if not found.isEmpty():
        writer.replace(found)
    read = readable_archives(fetched).groupBy(F.col("feed_date").alias("day")).agg(F.count(F.lit(1)).alias("archives"))
    added = found.groupBy(F.col("p_maj_date").alias("day")).agg(F.count(F.lit(1)).alias("updates"),
                                                                F.countDistinct("s_id").alias("stations"))
    return missing.join(read, "day", "left").join(added, "day", "left").na.fill(0)


# Runnable over a tables folder -------------------------------------------------

def run_recover_late_updates(spark, tables, as_of=None):
    """Refresh the stored lake, then add the late updates of the same feeds."""
    base = work_dir(spark, "recover_late_updates")
    lake, feeds = f"{base}/daily_prices", read_table(spark, tables, "price_feed")
    stage_lake(read_table(spark, tables, "price_lake"), lake)
    refresh_daily(spark, lake, feeds_from_table(feeds), as_of)
    return recover_late_updates(spark, feeds, lake, f"{base}/rejects")


# Expected results as DuckDB SQL, used by the tests ------------------------------------

RECOVER_LATE_UPDATES_SQL = f"""
WITH lake AS ({REFRESH_DAILY_SQL}),
late AS (SELECT feed_date, try_cast(_id AS BIGINT) AS s_id, p._nom AS p_carburant,
                try_cast(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS p_maj, try_cast(p._valeur AS DOUBLE) AS p_prix
         FROM (SELECT *, unnest(prix) AS p FROM price_feed) f
         WHERE coalesce(p._nom, '') <> '' AND coalesce(p._valeur, '') <> '' AND coalesce(p._maj, '') <> ''
           AND (p._id IS NULL OR try_cast(p._id AS BIGINT) IS NOT NULL)
           AND (_latitude IS NULL OR try_cast(_latitude AS DOUBLE) IS NOT NULL)
           AND (_longitude IS NULL OR try_cast(_longitude AS DOUBLE) IS NOT NULL))
SELECT s_id, p_carburant, p_maj, p_prix, min(feed_date) AS first_feed, count(*) AS copies
FROM late WHERE CAST(p_maj AS DATE) < feed_date AND s_id IS NOT NULL AND p_prix IS NOT NULL
  AND NOT EXISTS (FROM lake WHERE lake.s_id = late.s_id AND lake.p_carburant = late.p_carburant
                    AND lake.p_maj = late.p_maj AND lake.p_prix = late.p_prix)
GROUP BY ALL
"""
