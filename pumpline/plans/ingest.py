"""Price ingestion: the daily refresh and the yearly backfill.

Both jobs list the feeds to load, read them (through a loader, which in
production fetches, unzips and scans archives), turn complete price
elements dated on or after their feed's date into typed rows, and replace
the touched days of the lake in one write.  Loading all listed feeds as one
union and writing once gives the same lake as loading them one by one: a day
ends up holding exactly the new rows dated that day.  A job that was stopped
while it wrote is finished by the next one (see ``sources.day_writer``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import DAILY_FEED_PATH, FEED_BASE_URL, LIVE_FEED_PATH, YEARLY_FEED_PATH, resolve_as_of
from pumpline.functions.dates import partition_day
from pumpline.operators.feed_rows import feed_to_lake_rows
from pumpline.session import work_dir
from pumpline.sources import archives as arch
from pumpline.sources.day_writer import DayWriter
from pumpline.sources.feeds import feed_rows, scan_station_xml
from pumpline.sources.lake import latest_partition_date, read_lake, write_day_partitions
from pumpline.tables import read_table

FeedLoader = Callable[[DataFrame], DataFrame]


def resume_date(lake: DataFrame, as_of: dt.date, windows=(8, 64, 512)) -> dt.date | None:
    """Newest stored day not after ``as_of``; future-dated days are ignored.

    The newest such day lies in any window ending at ``as_of`` that holds a
    stored day, so recent windows are tried first: each is a partition
    filter, and a lake updated daily answers from its last week's folders
    instead of reading every file footer.  The whole lake is the last resort.
    """
    day = partition_day()
    for days in windows:
        start = as_of - dt.timedelta(days=days)
        recent = lake.where((F.col("year") >= start.year) & (day >= F.lit(start)))
        found = latest_partition_date(recent, as_of).first()["latest_date"]
        if found is not None:
            return found
    return latest_partition_date(lake, as_of).first()["latest_date"]


def daily_manifest(spark: SparkSession, latest: dt.date | None, as_of: dt.date,
                   base_url: str = FEED_BASE_URL) -> DataFrame:
    """Feeds from ``latest - 1`` to ``as_of``: the live snapshot for ``as_of``,
    the daily file otherwise.  Empty when ``latest`` is None or too recent."""
    if latest is None or latest - dt.timedelta(days=1) > as_of:
        return spark.createDataFrame([], "feed_date date, url string")
    start = latest - dt.timedelta(days=1)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("feed_date"))
    url = (F.when(F.col("feed_date") == F.lit(as_of), F.lit(base_url + LIVE_FEED_PATH))
           .otherwise(F.concat(F.lit(base_url + DAILY_FEED_PATH), F.date_format("feed_date", "yyyyMMdd"))))
    return days.select("feed_date", url.alias("url"))


def yearly_manifest(spark: SparkSession, from_year: int, as_of: dt.date,
                    base_url: str = FEED_BASE_URL) -> DataFrame:
    """One archive per year from ``from_year`` to ``as_of``'s year, each
    standing for 1 January of its year."""
    from_year = int(from_year)
    if from_year > as_of.year:
        return spark.createDataFrame([], "feed_date date, url string")
    years = spark.range(from_year, as_of.year + 1)
    return years.select(F.make_date(F.col("id").cast("int"), F.lit(1), F.lit(1)).alias("feed_date"),
                        F.concat(F.lit(base_url + YEARLY_FEED_PATH), F.col("id").cast("string")).alias("url"))


def feeds_from_server(spark: SparkSession, transport, concurrency: int = 4) -> FeedLoader:
    """Loader that downloads, stores, unzips and scans each listed archive."""
    def load(manifest: DataFrame) -> DataFrame:
        base = work_dir(spark, "feeds")
        answers = arch.store_once(arch.fetch(manifest, transport, concurrency), f"{base}/answers")
        ok = arch.successful(answers).withColumn("archive_id", F.monotonically_increasing_id())
        ok = arch.store_once(ok, f"{base}/archives")
        elements = scan_station_xml(arch.unzip_in_chunks(ok), f"{base}/xml")
        return feed_rows(elements, ok)
    return load


def feeds_from_table(feeds: DataFrame) -> FeedLoader:
    """Loader over feed rows already read (``feed_date`` plus station
    elements): the listed feed dates are kept."""
    def load(manifest: DataFrame) -> DataFrame:
        return feeds.join(manifest.select("feed_date").distinct(), "feed_date", "left_semi")
    return load


def refresh_daily(spark: SparkSession, lake_root: str, load: FeedLoader, as_of=None,
                  strict: bool = True, base_url: str = FEED_BASE_URL) -> bool:
    """Load every feed from the day before the lake's newest day up to
    ``as_of``.  Returns False, writing nothing, on an empty lake."""
    as_of = resolve_as_of(spark, as_of)
    writer = DayWriter(spark, lake_root)
    latest = resume_date(read_lake(spark, lake_root), as_of)
    if latest is None:
        return False
    manifest = daily_manifest(spark, latest, as_of, base_url)
    writer.replace(feed_to_lake_rows(load(manifest), strict=strict))
    return True


def backfill_years(spark: SparkSession, lake_root: str, load: FeedLoader, from_year: int, as_of=None,
                   strict: bool = False, base_url: str = FEED_BASE_URL) -> bool:
    """Load yearly archives from ``from_year``, each admitted from 1 January.

    Permissive by default: a value that does not convert becomes null
    instead of failing a year-long load."""
    as_of = resolve_as_of(spark, as_of)
    manifest = yearly_manifest(spark, from_year, as_of, base_url)
    if manifest.isEmpty():
        return False
    DayWriter(spark, lake_root).replace(feed_to_lake_rows(load(manifest), strict=strict))
    return True


def load_with_quarantine(spark: SparkSession, feeds: DataFrame, lake_root: str, quarantine_path: str) -> None:
    """Load feeds without failing on bad values: rows whose values do not
    convert are appended to a quarantine table with the reason, and only
    good admitted rows replace their days in the lake."""
    from pumpline.operators.feed_rows import split_good_and_bad
    good, bad = split_good_and_bad(feeds)
    bad.write.mode("append").parquet(quarantine_path)
    DayWriter(spark, lake_root).replace(good)


def stage_lake(lake_rows: DataFrame, root: str) -> None:
    """Store lake rows (for example an exported lake table) as a new day-partitioned lake."""
    write_day_partitions(lake_rows, root, new_table=True)


# Runnable over a tables folder -------------------------------------------------

def _staged_lake(spark, tables, label):
    root = work_dir(spark, label) + "/daily_prices"
    stage_lake(read_table(spark, tables, "price_lake"), root)
    return root


def run_latest_partition_date(spark, tables, as_of=None):
    return latest_partition_date(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))


def run_daily_manifest(spark, tables, as_of=None):
    as_of = resolve_as_of(spark, as_of)
    return daily_manifest(spark, resume_date(read_table(spark, tables, "price_lake"), as_of), as_of)


def run_write_day_partitions(spark, tables):
    """Store the lake table, write the typed rows of every feed over it, read back."""
    root = _staged_lake(spark, tables, "write_day_partitions")
    batch = feed_to_lake_rows(read_table(spark, tables, "price_feed"), strict=True)
    write_day_partitions(batch, root)
    return read_lake(spark, root)


def run_refresh_daily(spark, tables, as_of=None):
    root = _staged_lake(spark, tables, "refresh_daily")
    refresh_daily(spark, root, feeds_from_table(read_table(spark, tables, "price_feed")), as_of)
    return read_lake(spark, root)


def run_restart_daily_refresh(spark, tables, as_of=None):
    """Run the daily job twice on the same feeds; the second run resumes
    from the first run's newest day and leaves the lake unchanged."""
    root = _staged_lake(spark, tables, "restart_daily_refresh")
    load = feeds_from_table(read_table(spark, tables, "price_feed"))
    refresh_daily(spark, root, load, as_of)
    refresh_daily(spark, root, load, as_of)
    return read_lake(spark, root)


def run_fetch_archives(spark, tables):
    """Keep successful answers, store them once, report their sizes."""
    answers = read_table(spark, tables, "feed_archives")
    stored = arch.store_once(arch.successful(answers), work_dir(spark, "fetch_archives"))
    return stored.select("archive_id", "feed_date", "url", F.octet_length("body").cast("bigint").alias("body_bytes"))


def run_unzip_first_member(spark, tables):
    return arch.unzip_first_member(read_table(spark, tables, "feed_archives"))


def run_scan_station_xml(spark, tables):
    unzipped = arch.unzip_first_member(read_table(spark, tables, "feed_archives"))
    return scan_station_xml(unzipped, work_dir(spark, "scan_station_xml"))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

LATEST_PARTITION_DATE_SQL = """
SELECT max(make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))) AS latest_date
FROM price_lake WHERE make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) <= DATE '2025-01-15'
"""

DAILY_MANIFEST_SQL = f"""
WITH l AS ({LATEST_PARTITION_DATE_SQL}),
d AS (SELECT CAST(unnest(generate_series(latest_date - INTERVAL 1 DAY, DATE '2025-01-15', INTERVAL 1 DAY)) AS DATE)
        AS feed_date FROM l WHERE latest_date IS NOT NULL)
SELECT feed_date, CASE WHEN feed_date = DATE '2025-01-15' THEN 'https://feeds.example.org/opendata/instantane'
  ELSE 'https://feeds.example.org/opendata/jour/' || strftime(feed_date, '%Y%m%d') END AS url FROM d
"""

FETCH_ARCHIVES_SQL = """
SELECT archive_id, feed_date, url, CAST(octet_length(body) AS BIGINT) AS body_bytes
FROM feed_archives WHERE status = 200 AND body IS NOT NULL AND octet_length(body) > 0
"""

_FEED_LAKE_ROWS_SQL = """
SELECT CAST(_id AS BIGINT) AS s_id, CAST(_latitude AS DOUBLE) / 100000 AS s_latitude,
       CAST(_longitude AS DOUBLE) / 100000 AS s_longitude, _cp AS s_cp, _pop AS s_pop,
       nullif(adresse[1], '') AS s_adresse, nullif(ville[1], '') AS s_ville,
       CAST(p._id AS BIGINT) AS p_carburant_id, p._nom AS p_carburant, CAST(p._valeur AS DOUBLE) AS p_prix,
       CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS p_maj,
       CAST(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS DATE) AS p_maj_date,
       CAST(year(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS year,
       CAST(month(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS month,
       CAST(day(CAST(replace(p._maj, 'T', ' ') AS TIMESTAMP)) AS BIGINT) AS day
FROM (SELECT *, unnest(prix) AS p FROM price_feed WHERE feed_date {feeds}) f
WHERE coalesce(p._nom, '') <> '' AND coalesce(p._valeur, '') <> '' AND coalesce(p._maj, '') <> ''
  AND CAST(try_cast(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS DATE) >= feed_date
"""

WRITE_DAY_PARTITIONS_SQL = f"""
WITH b AS ({_FEED_LAKE_ROWS_SQL.format(feeds="IS NOT NULL")})
SELECT * FROM price_lake WHERE (year, month, day) NOT IN (SELECT DISTINCT year, month, day FROM b)
UNION ALL SELECT * FROM b
"""

REFRESH_DAILY_SQL = f"""
WITH b AS ({_FEED_LAKE_ROWS_SQL.format(
    feeds=">= (" + LATEST_PARTITION_DATE_SQL + ") - INTERVAL 1 DAY AND feed_date <= DATE '2025-01-15'")})
SELECT * FROM price_lake WHERE (year, month, day) NOT IN (SELECT DISTINCT year, month, day FROM b)
UNION ALL SELECT * FROM b
"""

RESTART_DAILY_REFRESH_SQL = REFRESH_DAILY_SQL
