"""From downloaded feed rows (one nested row per station element) to lake rows.

The chain is: flatten price elements, drop incomplete ones, admit those
dated on or after their feed's date, then cast.  Validation and admission
work on text and dates, and numbers are converted only in the final
projection, so a strict conversion never sees a row that admission drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.parsing import (
    bad_value, convert, scale_coordinate, try_double, try_long, try_update_time,
)
from pumpline.schemas import LAKE_COLUMNS
from pumpline.tables import read_table

FLAT_COLUMNS = ["feed_date", "_id", "_latitude", "_longitude", "_cp", "_pop",
                "s_adresse", "s_ville", "p_nom", "p_id", "p_maj", "p_valeur"]


def _first_text(arr) -> F.Column:
    return F.nullif(F.try_element_at(F.col(arr), F.lit(1)), F.lit(""))


def flatten_prices(feed: DataFrame) -> DataFrame:
    """One row per price element, station fields repeated.

    ``explode`` (not ``explode_outer``): a station without price elements
    yields nothing.  Address and town are the first such child, null when
    missing or empty, otherwise untrimmed.
    """
    return (feed
            .select("feed_date", "_id", "_latitude", "_longitude", "_cp", "_pop",
                    _first_text("adresse").alias("s_adresse"),
                    _first_text("ville").alias("s_ville"),
                    F.explode("prix").alias("p"))
            .select(*FLAT_COLUMNS[:8],
                    F.col("p._nom").alias("p_nom"), F.col("p._id").alias("p_id"),
                    F.col("p._maj").alias("p_maj"), F.col("p._valeur").alias("p_valeur")))


def is_complete():
    """Fuel name, value and update time present and non-empty."""
    return ((F.coalesce(F.col("p_nom"), F.lit("")) != "")
            & (F.coalesce(F.col("p_valeur"), F.lit("")) != "")
            & (F.coalesce(F.col("p_maj"), F.lit("")) != ""))


def drop_incomplete_prices(flat: DataFrame) -> DataFrame:
    """Keep elements with a fuel name, a value and an update time; a missing
    fuel id and the value '0' both pass."""
    return flat.where(is_complete())


def update_date():
    return F.to_date(try_update_time("p_maj"))


def admit_by_feed_date(complete: DataFrame) -> DataFrame:
    """Keep updates dated on or after their feed's date; late ones, and those without a readable time, drop quietly."""
    return complete.withColumn("p_maj_date", update_date()).where(F.col("p_maj_date") >= F.col("feed_date"))


def require_update_times(complete: DataFrame) -> DataFrame:
    """The same rows; a time that cannot be read fails the job, since admission would drop its row unseen."""
    return complete.withColumn("p_maj", F.when(
        bad_value("p_maj", try_update_time("p_maj")),
        F.raise_error(F.concat(F.lit("malformed update time: '"), "p_maj", F.lit("'")))).otherwise(F.col("p_maj")))


def cast_price_columns(admitted: DataFrame, strict: bool = True) -> DataFrame:
    """Typed lake rows (plus ``feed_date``) from admitted text rows.

    Strict mode fails the job on any value that does not convert; permissive
    mode puts null in that column instead.
    """
    ts = try_update_time("p_maj")
    p_maj = convert("p_maj", ts, strict, "update time")
    return admitted.select(
        "feed_date",
        convert("_id", try_long("_id"), strict, "station id").alias("s_id"),
        scale_coordinate("_latitude", strict).alias("s_latitude"),
        scale_coordinate("_longitude", strict).alias("s_longitude"),
        F.col("_cp").alias("s_cp"),
        F.col("_pop").alias("s_pop"),
        "s_adresse", "s_ville",
        convert("p_id", try_long("p_id"), strict, "fuel id").alias("p_carburant_id"),
        F.col("p_nom").alias("p_carburant"),
        convert("p_valeur", try_double("p_valeur"), strict, "price").alias("p_prix"),
        p_maj.alias("p_maj"),
    ).select("feed_date", *LAKE_COLUMNS[:11],
             F.to_date("p_maj").alias("p_maj_date"),
             F.year("p_maj").cast("bigint").alias("year"),
             F.month("p_maj").cast("bigint").alias("month"),
             F.dayofmonth("p_maj").cast("bigint").alias("day"))


def feed_to_lake_rows(feed: DataFrame, strict: bool = True) -> DataFrame:
    """The whole chain: flatten, complete, admitted, typed; lake columns only."""
    complete = drop_incomplete_prices(flatten_prices(feed))
    if strict:
        complete = require_update_times(complete)
    return cast_price_columns(admit_by_feed_date(complete), strict=strict).select(*LAKE_COLUMNS)


def quarantine_bad_prices(complete: DataFrame) -> DataFrame:
    """Complete elements (admitted or not) whose values cannot convert, with
    the first failing check as ``reason``; good rows give nothing."""
    checks = [
        ("bad_time", bad_value("p_maj", try_update_time("p_maj"))),
        ("bad_price", bad_value("p_valeur", try_double("p_valeur"))),
        ("bad_station_id", try_long("_id").isNull()),
        ("bad_fuel_id", bad_value("p_id", try_long("p_id"))),
        ("bad_coordinates", bad_value("_latitude", try_double("_latitude"))
         | bad_value("_longitude", try_double("_longitude"))),
    ]
    reason = None
    for name, cond in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return (complete.select("feed_date", "_id", "p_nom", "p_maj", "p_valeur", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def is_convertible():
    """True for the complete elements that ``quarantine_bad_prices`` does not list."""
    return (try_update_time("p_maj").isNotNull()
            & ~bad_value("p_valeur", try_double("p_valeur"))
            & try_long("_id").isNotNull()
            & ~bad_value("p_id", try_long("p_id"))
            & ~bad_value("_latitude", try_double("_latitude"))
            & ~bad_value("_longitude", try_double("_longitude")))


def split_good_and_bad(feed: DataFrame):
    """(good typed lake rows, quarantined rows): validation instead of failure."""
    complete = drop_incomplete_prices(flatten_prices(feed))
    good = admit_by_feed_date(complete.where(is_convertible()))
    return cast_price_columns(good, strict=False).select(*LAKE_COLUMNS), quarantine_bad_prices(complete)


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per feed: station rows, distinct stations, price elements and how many
    were incomplete, late or admitted, and stations without prices.

    Counting happens per station row before any grouping by feed, so a
    feed's rows are reduced by a partial aggregate before the shuffle.
    """
    el = F.coalesce(F.col("prix"), F.array())
    complete = F.filter(el, lambda p: (F.coalesce(p["_nom"], F.lit("")) != "")
                        & (F.coalesce(p["_valeur"], F.lit("")) != "")
                        & (F.coalesce(p["_maj"], F.lit("")) != ""))
    dated = F.transform(complete, lambda p: F.to_date(try_update_time(p["_maj"])))
    late = F.size(F.filter(dated, lambda d: d < F.col("feed_date")))
    admitted = F.size(dated) - late  # unreadable times count as admitted; the load rejects them
    per_row = feed.select(
        "feed_date", "feed_url", "_id",
        F.size(el).alias("n_el"), F.size(complete).alias("n_complete"),
        late.alias("n_late"), admitted.alias("n_admitted"))
    return (per_row.groupBy("feed_date", "feed_url").agg(
        F.count(F.lit(1)).alias("stations"),
        F.countDistinct("_id").alias("distinct_stations"),
        F.sum("n_el").cast("bigint").alias("elements"),
        (F.sum("n_el") - F.sum("n_complete")).cast("bigint").alias("incomplete"),
        F.sum("n_late").cast("bigint").alias("late"),
        F.sum("n_admitted").cast("bigint").alias("admitted"),
        F.sum(F.when(F.col("n_el") == 0, 1).otherwise(0)).cast("bigint").alias("empty_stations")))


def late_update_report(feed: DataFrame) -> DataFrame:
    """How late late updates are, and how many an earlier feed already admitted.

    An element is late when its update date precedes its feed's date.  It
    was seen before when an element with the same station id, fuel name and
    update-time text was admitted by a feed with an earlier date.  The
    earliest admitting feed comes from a window over (station, fuel, time),
    which holds at most one row per feed and occurrence, so one pass over
    the elements suffices and no pair of feeds is enumerated.
    """
    complete = drop_incomplete_prices(flatten_prices(feed)).withColumn("p_maj_date", update_date())
    admitted = F.col("p_maj_date") >= F.col("feed_date")
    same_update = Window.partitionBy("_id", "p_nom", "p_maj")
    dated = complete.withColumn("first_admitted", F.min(F.when(admitted, F.col("feed_date"))).over(same_update))
    late = dated.where(F.col("p_maj_date") < F.col("feed_date"))
    seen = F.col("_id").isNotNull() & (F.col("first_admitted") < F.col("feed_date"))
    return (late.groupBy("feed_date", F.datediff("feed_date", "p_maj_date").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("late"),
                 F.sum(F.when(seen, 1).otherwise(0)).cast("bigint").alias("seen_before")))


# Runnable over a tables folder -------------------------------------------------

def run_flatten_prices(spark, tables: str) -> DataFrame:
    return flatten_prices(read_table(spark, tables, "price_feed"))


def run_drop_incomplete_prices(spark, tables: str) -> DataFrame:
    return drop_incomplete_prices(run_flatten_prices(spark, tables))


def run_admit_by_feed_date(spark, tables: str) -> DataFrame:
    return admit_by_feed_date(run_drop_incomplete_prices(spark, tables))


def run_cast_price_columns(spark, tables: str) -> DataFrame:
    return cast_price_columns(run_admit_by_feed_date(spark, tables), strict=True)


def run_quarantine_bad_prices(spark, tables: str) -> DataFrame:
    """Load all feeds into a fresh lake with quarantine, and read the quarantine table back."""
    from pumpline.plans.ingest import load_with_quarantine
    from pumpline.session import work_dir
    base = work_dir(spark, "quarantine")
    load_with_quarantine(spark, read_table(spark, tables, "price_feed"), f"{base}/daily_prices", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def run_feed_quality_report(spark, tables: str) -> DataFrame:
    return feed_quality_report(read_table(spark, tables, "price_feed"))


def run_late_update_report(spark, tables: str) -> DataFrame:
    return late_update_report(read_table(spark, tables, "price_feed"))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

FLATTEN_PRICES_SQL = """
SELECT feed_date, _id, _latitude, _longitude, _cp, _pop,
       nullif(adresse[1], '') AS s_adresse, nullif(ville[1], '') AS s_ville,
       p._nom AS p_nom, p._id AS p_id, p._maj AS p_maj, p._valeur AS p_valeur
FROM (SELECT *, unnest(prix) AS p FROM price_feed)
"""

DROP_INCOMPLETE_PRICES_SQL = f"""
SELECT * FROM ({FLATTEN_PRICES_SQL}) f
WHERE coalesce(p_nom, '') <> '' AND coalesce(p_valeur, '') <> '' AND coalesce(p_maj, '') <> ''
"""

ADMIT_BY_FEED_DATE_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(try_cast(replace(p_maj, 'T', ' ') AS TIMESTAMP) AS DATE) AS p_maj_date
  FROM ({DROP_INCOMPLETE_PRICES_SQL}) c) a
WHERE p_maj_date >= feed_date
"""

CAST_PRICE_COLUMNS_SQL = f"""
SELECT feed_date, CAST(_id AS BIGINT) AS s_id,
       CAST(_latitude AS DOUBLE) / 100000 AS s_latitude,
       CAST(_longitude AS DOUBLE) / 100000 AS s_longitude,
       _cp AS s_cp, _pop AS s_pop, s_adresse, s_ville,
       CAST(p_id AS BIGINT) AS p_carburant_id, p_nom AS p_carburant,
       CAST(p_valeur AS DOUBLE) AS p_prix,
       CAST(replace(p_maj, 'T', ' ') AS TIMESTAMP) AS p_maj, p_maj_date,
       CAST(year(p_maj_date) AS BIGINT) AS year, CAST(month(p_maj_date) AS BIGINT) AS month,
       CAST(day(p_maj_date) AS BIGINT) AS day
FROM ({ADMIT_BY_FEED_DATE_SQL}) a
"""

QUARANTINE_BAD_PRICES_SQL = f"""
SELECT * FROM (
  SELECT feed_date, _id, p_nom, p_maj, p_valeur,
    CASE
      WHEN NOT regexp_full_match(p_maj, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           OR try_cast(replace(p_maj, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_time'
      WHEN NOT regexp_full_match(p_valeur, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_price'
      WHEN _id IS NULL OR NOT regexp_full_match(_id, '[+-]?[0-9]+') OR try_cast(_id AS BIGINT) IS NULL THEN 'bad_station_id'
      WHEN p_id IS NOT NULL AND (NOT regexp_full_match(p_id, '[+-]?[0-9]+') OR try_cast(p_id AS BIGINT) IS NULL) THEN 'bad_fuel_id'
      WHEN (_latitude IS NOT NULL AND NOT regexp_full_match(_latitude, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
        OR (_longitude IS NOT NULL AND NOT regexp_full_match(_longitude, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
        THEN 'bad_coordinates'
    END AS reason
  FROM ({DROP_INCOMPLETE_PRICES_SQL}) c) q
WHERE reason IS NOT NULL
"""

FEED_QUALITY_REPORT_SQL = """
WITH rows AS (
  SELECT feed_date, feed_url, count(*) AS stations, count(DISTINCT _id) AS distinct_stations,
         sum(coalesce(len(prix), 0)) AS elements,
         sum(CASE WHEN coalesce(len(prix), 0) = 0 THEN 1 ELSE 0 END) AS empty_stations
  FROM price_feed GROUP BY feed_date, feed_url),
els AS (SELECT feed_date, feed_url, unnest(prix) AS p FROM price_feed),
comp AS (
  SELECT feed_date, feed_url, CAST(try_cast(replace(p._maj, 'T', ' ') AS TIMESTAMP) AS DATE) AS d
  FROM els
  WHERE coalesce(p._nom, '') <> '' AND coalesce(p._valeur, '') <> '' AND coalesce(p._maj, '') <> ''),
agg AS (
  SELECT feed_date, feed_url, count(*) AS complete,
         sum(CASE WHEN d < feed_date THEN 1 ELSE 0 END) AS late,
         sum(CASE WHEN d >= feed_date THEN 1 ELSE 0 END) AS admitted
  FROM comp GROUP BY feed_date, feed_url)
SELECT r.feed_date, r.feed_url, r.stations, r.distinct_stations, CAST(r.elements AS BIGINT) AS elements,
       CAST(r.elements - coalesce(a.complete, 0) AS BIGINT) AS incomplete,
       CAST(coalesce(a.late, 0) AS BIGINT) AS late, CAST(coalesce(a.admitted, 0) AS BIGINT) AS admitted,
       CAST(r.empty_stations AS BIGINT) AS empty_stations
FROM rows r LEFT JOIN agg a ON a.feed_date = r.feed_date AND a.feed_url = r.feed_url
"""

LATE_UPDATE_REPORT_SQL = f"""
WITH c AS (
  SELECT *, CAST(try_cast(replace(p_maj, 'T', ' ') AS TIMESTAMP) AS DATE) AS d
  FROM ({DROP_INCOMPLETE_PRICES_SQL}) x),
late AS (SELECT * FROM c WHERE d < feed_date),
adm AS (SELECT _id, p_nom, p_maj, min(feed_date) AS first_admitted FROM c WHERE d >= feed_date GROUP BY ALL)
SELECT l.feed_date, CAST(l.feed_date - l.d AS INTEGER) AS lag_days, count(*) AS late,
       CAST(sum(CASE WHEN a.first_admitted < l.feed_date THEN 1 ELSE 0 END) AS BIGINT) AS seen_before
FROM late l LEFT JOIN adm a
  ON a._id = l._id AND a.p_nom = l.p_nom AND a.p_maj = l.p_maj
GROUP BY 1, 2
"""
