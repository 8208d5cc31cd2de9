"""Price analytics over the lake: dispersion, trends, changes, activity.

"Plausible" prices lie in [0.3, 4.0] euro per litre; zero prices and
prices stored in thousandths fall outside and are left out where a query
says so (``price_outliers`` lists them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.config import PLAUSIBLE_MAX, PLAUSIBLE_MIN, resolve_as_of
from pumpline.functions.dates import partition_path, stored_since
from pumpline.functions.places import dep_code
from pumpline.operators.dashboard import latest_rows
from pumpline.operators.series import distinct_by_series, hour_bucket, with_previous
from pumpline.schemas import LAKE_COLUMNS
from pumpline.tables import read_table


def plausible(df: DataFrame) -> DataFrame:
    return df.where(F.col("p_prix").between(PLAUSIBLE_MIN, PLAUSIBLE_MAX))


def daily_price_spread(lake: DataFrame) -> DataFrame:
    """Least, greatest and spread of plausible prices per day and fuel."""
    return (plausible(lake).groupBy("p_maj_date", "p_carburant").agg(
        F.min("p_prix").alias("min_prix"), F.max("p_prix").alias("max_prix"),
        (F.max("p_prix") - F.min("p_prix")).alias("spread"),
        F.countDistinct("s_id").alias("stations"), F.count(F.lit(1)).alias("updates")))


def rolling_7d_avg(lake: DataFrame) -> DataFrame:
    """Seven-day moving average per fuel over every plausible update.

    Rows are first reduced to a (sum, count) per day and fuel; the range
    window then runs over at most one row per day and fuel.
    """
    daily = (plausible(lake).groupBy("p_carburant", "p_maj_date")
             .agg(F.sum("p_prix").alias("_s"), F.count(F.lit(1)).alias("_n")))
    day_no = F.datediff(F.col("p_maj_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("p_carburant").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("p_maj_date", "p_carburant",
                        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_7d"),
                        F.sum("_n").over(w).cast("bigint").alias("rows_7d"))


def _month_no(year="year", month="month"):
    return F.col(year) * 12 + F.col(month) - 1


def month_over_month_change(lake: DataFrame) -> DataFrame:
    """Monthly mean per fuel and its change from the calendar month before."""
    monthly = (plausible(lake).groupBy("year", "month", "p_carburant").agg(F.avg("p_prix").alias("avg_prix"))
               .withColumn("_m", _month_no()))
    # One row per month and fuel: the previous row counts only when it is
    # the calendar month just before.
    w = Window.partitionBy("p_carburant").orderBy("_m")
    prev_row = F.lag(F.struct("_m", "avg_prix")).over(w)
    j = monthly.withColumn("_p", prev_row).withColumn(
        "prev_avg", F.when(F.col("_p._m") == F.col("_m") - 1, F.col("_p.avg_prix")))
    return j.select("year", "month", "p_carburant", "avg_prix", "prev_avg",
                    ((F.col("avg_prix") - F.col("prev_avg")) / F.col("prev_avg") * 100).alias("pct_change"))


def motorway_premium(lake: DataFrame) -> DataFrame:
    """Monthly mean price on motorways minus on roads, per fuel."""
    rows = plausible(lake).where(F.col("s_pop").isin("A", "R"))
    agg = rows.groupBy("year", "month", "p_carburant").agg(
        F.avg(F.when(F.col("s_pop") == "A", F.col("p_prix"))).alias("avg_a"),
        F.avg(F.when(F.col("s_pop") == "R", F.col("p_prix"))).alias("avg_r"))
    return (agg.where(F.col("avg_a").isNotNull() & F.col("avg_r").isNotNull())
            .withColumn("premium", F.col("avg_a") - F.col("avg_r")))


def current_prices(lake: DataFrame, as_of: dt.date, extra: list[str]) -> DataFrame:
    """Plausible latest prices with the chosen row's ``extra`` columns."""
    return plausible(latest_rows(lake, as_of, extra))


def price_rollup(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """Current prices rolled up by (department, fuel), by fuel, and overall."""
    cur = (current_prices(lake, as_of, ["s_cp"]).where(F.col("s_cp").isNotNull())
           .withColumn("dep_code", dep_code("s_cp")))
    agg = cur.rollup("p_carburant", "dep_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_prix").alias("avg_prix"),
        F.min("p_prix").alias("min_prix"), F.max("p_prix").alias("max_prix"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("dep_fuel")).when(F.col("_g") == 1, F.lit("fuel"))
             .otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "dep_code", "p_carburant", "n", "avg_prix", "min_prix", "max_prix")


def cheapest_by_postcode(lake: DataFrame, as_of: dt.date, k: int = 3) -> DataFrame:
    """The ``k`` cheapest current prices per postal code and fuel (ties by station id)."""
    cur = current_prices(lake, as_of, ["s_cp"]).where(F.col("s_cp").isNotNull())
    w = Window.partitionBy("s_cp", "p_carburant").orderBy("p_prix", "s_id")
    ranked = cur.select("s_cp", "p_carburant", F.row_number().over(w).alias("rank"), "s_id", "p_prix")
    return ranked.where(F.col("rank") <= k)


def dedup_price_updates(lake: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct lake rows (nulls equal) with how many copies each had.

    With ``tasks`` the rows are dealt to that many tasks before they are
    compared, so that a task's memory doesn't grow with the lake.
    """
    if tasks:
        lake = lake.repartition(tasks, "s_id", "p_carburant", "p_maj")
    return lake.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def busiest_stations(lake: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stations by stored updates, with distinct rows and share of the lake.

    Only the rows of those ``top`` stations are grouped on all columns to
    count distinct ones; the total is a scalar subquery.
    """
    per_station = lake.groupBy("s_id").agg(F.count(F.lit(1)).alias("updates"))
    total = lake.select(F.count(F.lit(1))).scalar()
    busiest = F.broadcast(per_station.orderBy(F.col("updates").desc(), F.col("s_id")).limit(top))
    distinct_rows = (dedup_price_updates(lake.join(busiest.select(F.col("s_id").alias("_top")),
                                                   F.col("s_id").eqNullSafe(F.col("_top")), "left_semi"))
                     .groupBy(F.col("s_id").alias("_s")).agg(F.count(F.lit(1)).alias("distinct_updates")))
    ranked = distinct_rows.join(busiest, F.col("s_id").eqNullSafe(F.col("_s")))
    w = Window.orderBy(F.col("updates").desc(), F.col("s_id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "s_id", "updates", "distinct_updates",
                         (F.col("updates") / total).alias("share"))


def stale_stations(lake: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Stations whose last update (not after ``as_of``) is older than ``days`` days."""
    last = (lake.where(F.col("p_maj_date") <= F.lit(as_of)).groupBy("s_id")
            .agg(F.max("p_maj").alias("last_update")))
    cutoff = as_of - dt.timedelta(days=days)
    return (last.where(F.to_date("last_update") < F.lit(cutoff))
            .select("s_id", "last_update",
                    F.datediff(F.lit(as_of), F.to_date("last_update")).alias("days_silent")))


def fuel_availability(lake: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Fuels each station sold in the last ``days`` days (sorted, exact names)."""
    start = as_of - dt.timedelta(days=days)
    recent = lake.where(stored_since(start, as_of) & F.col("p_maj_date").between(F.lit(start), F.lit(as_of)))
    fuels = recent.groupBy("s_id").agg(F.sort_array(F.collect_set("p_carburant")).alias("fuels"))
    return fuels.select("s_id", "fuels", F.size("fuels").alias("n_fuels"))


def new_stations_by_month(lake: DataFrame) -> DataFrame:
    """Stations first seen per month, and the running total."""
    first = lake.groupBy("s_id").agg(F.min("p_maj_date").alias("_first"))
    monthly = first.groupBy(F.year("_first").cast("bigint").alias("year"),
                            F.month("_first").cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).alias("new_stations"))
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("new_stations").over(w).cast("bigint"))


def station_price_history(lake: DataFrame) -> DataFrame:
    """Closing price per station, fuel and day: the day's last update (ties to
    the higher price), with the day's update count."""
    agg = lake.groupBy("s_id", "p_carburant", "p_maj_date").agg(
        F.max(F.struct("p_maj", "p_prix")).alias("_c"), F.count(F.lit(1)).alias("updates"))
    return agg.select("s_id", "p_carburant", "p_maj_date", F.col("_c.p_prix").alias("close_prix"), "updates")


def write_station_price_history(history: DataFrame, path: str) -> None:
    """Store the history partitioned by month of the day."""
    (history.withColumn("year", F.year("p_maj_date")).withColumn("month", F.month("p_maj_date"))
     .hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(path))


def price_changes(lake: DataFrame) -> DataFrame:
    """Every change of price per station and fuel, over distinct rows ordered
    by time then price; unchanged prices and first rows give nothing."""
    rows = lake.select("s_id", "p_carburant", "p_maj", "p_prix").withColumn("_bucket", hour_bucket())
    distinct_rows = distinct_by_series(rows, ["s_id", "p_carburant"], "_bucket")
    series = with_previous(distinct_rows, ["s_id", "p_carburant"], ["p_maj", "p_prix"], ["p_prix"],
                           bucket="_bucket", summary_source=rows)
    changed = series.where(F.col("prev_p_prix").isNotNull() & (F.col("p_prix") != F.col("prev_p_prix")))
    return changed.select("s_id", "p_carburant", "p_maj", F.col("prev_p_prix").alias("prev_prix"), "p_prix",
                          (F.col("p_prix") - F.col("prev_p_prix")).alias("delta"))


def price_outliers(lake: DataFrame) -> DataFrame:
    """Stored prices outside [0.3, 4.0] with their likely cause."""
    p = F.col("p_prix")
    thousandths = (p / 1000).between(PLAUSIBLE_MIN, PLAUSIBLE_MAX)
    reason = (F.when(p == 0, F.lit("zero")).when(thousandths, F.lit("thousandths"))
              .otherwise(F.lit("out_of_range")))
    return (lake.where(~p.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX))
            .select("s_id", "p_carburant", "p_maj", "p_prix", reason.alias("reason"),
                    F.when((p != 0) & thousandths, p / 1000).alias("fixed_prix")))


def station_attribute_history(lake: DataFrame) -> DataFrame:
    """One row per station and distinct attribute set, with first and last
    sighting, update count and the station's number of versions."""
    attrs = ["s_id", "s_latitude", "s_longitude", "s_cp", "s_pop", "s_adresse", "s_ville"]
    groups = lake.groupBy(*attrs).agg(F.min("p_maj").alias("first_seen"), F.max("p_maj").alias("last_seen"),
                                      F.count(F.lit(1)).alias("updates"))
    # A station has few attribute sets, so the count runs over a small window.
    return groups.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("s_id")))


def price_volatility(lake: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """How erratic each station's price is per fuel over the last ``days`` days.

    Plausible updates dated from ``as_of - days`` to ``as_of``; per (station,
    fuel): count, mean, population
    standard deviation, coefficient of variation (std / mean) and the
    number of distinct prices.  Moments merge map-side, so a flooding
    station costs no more than any other.
    """
    start = as_of - dt.timedelta(days=days)
    recent = plausible(lake.where(stored_since(start, as_of))).where(
        F.col("p_maj_date").between(F.lit(start), F.lit(as_of)))
    agg = recent.groupBy("s_id", "p_carburant").agg(
        F.count(F.lit(1)).alias("updates"), F.avg("p_prix").alias("avg_prix"),
        F.stddev_pop("p_prix").alias("std_prix"), F.countDistinct("p_prix").alias("distinct_prices"))
    return (agg.withColumn("cv", F.col("std_prix") / F.col("avg_prix"))
            .select("s_id", "p_carburant", "updates", "avg_prix", "std_prix", "cv", "distinct_prices"))


def weekday_price_pattern(lake: DataFrame) -> DataFrame:
    """Mean plausible price per fuel and weekday (1 = Monday), and its gap to
    the fuel's overall mean, to see which days are cheaper to fill up.

    One aggregate keeps sums and counts per (fuel, weekday); the fuel's
    overall mean comes from a window over its seven rows."""
    dow = ((F.dayofweek("p_maj_date") + 5) % 7 + 1).cast("int").alias("weekday")
    by_day = (plausible(lake).groupBy("p_carburant", dow)
              .agg(F.sum("p_prix").alias("_s"), F.count(F.lit(1)).alias("updates")))
    fuel = Window.partitionBy("p_carburant")
    overall = F.sum("_s").over(fuel) / F.sum("updates").over(fuel)
    avg = F.col("_s") / F.col("updates")
    return by_day.select("p_carburant", "weekday", "updates", avg.alias("avg_prix"),
                         (avg - overall).alias("vs_fuel_avg"))


def lake_days(lake: DataFrame) -> DataFrame:
    """Each stored day with its partition path and row count."""
    days = lake.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return days.select(partition_path("year", "month", "day").alias("path"),
                       F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                   F.col("day").cast("int")).alias("day_date"), "rows")


# Runnable over a tables folder -------------------------------------------------

def _lake(spark, tables):
    return read_table(spark, tables, "price_lake")


def run_daily_price_spread(spark, tables):
    return daily_price_spread(_lake(spark, tables))


def run_rolling_7d_avg(spark, tables):
    return rolling_7d_avg(_lake(spark, tables))


def run_month_over_month_change(spark, tables):
    return month_over_month_change(_lake(spark, tables))


def run_motorway_premium(spark, tables):
    return motorway_premium(_lake(spark, tables))


def run_price_rollup(spark, tables, as_of=None):
    return price_rollup(_lake(spark, tables), resolve_as_of(spark, as_of))


def run_cheapest_by_postcode(spark, tables, as_of=None):
    return cheapest_by_postcode(_lake(spark, tables), resolve_as_of(spark, as_of))


def run_dedup_price_updates(spark, tables):
    lake = _lake(spark, tables)
    # Nearly all rows are distinct, and compressed files grow manyfold in memory: several tasks for each part read.
    return dedup_price_updates(lake, 8 * lake.rdd.getNumPartitions())


def run_busiest_stations(spark, tables):
    return busiest_stations(_lake(spark, tables))


def run_stale_stations(spark, tables, as_of=None):
    return stale_stations(_lake(spark, tables), resolve_as_of(spark, as_of))


def run_fuel_availability(spark, tables, as_of=None):
    return fuel_availability(_lake(spark, tables), resolve_as_of(spark, as_of))


def run_new_stations_by_month(spark, tables):
    return new_stations_by_month(_lake(spark, tables))


def run_station_price_history(spark, tables):
    """Build the history, store it partitioned by month, and read it back."""
    from pumpline.session import work_dir
    path = work_dir(spark, "station_price_history")
    write_station_price_history(station_price_history(_lake(spark, tables)), path)
    return spark.read.parquet(path).select("s_id", "p_carburant", "p_maj_date", "close_prix", "updates")


def run_price_changes(spark, tables):
    return price_changes(_lake(spark, tables))


def run_price_outliers(spark, tables):
    """Flag outliers, store them as a quarantine table, and read it back."""
    from pumpline.session import work_dir
    path = work_dir(spark, "price_outliers")
    price_outliers(_lake(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_station_attribute_history(spark, tables):
    return station_attribute_history(_lake(spark, tables))


def run_price_volatility_30d(spark, tables, as_of=None):
    return price_volatility(_lake(spark, tables), resolve_as_of(spark, as_of))


def run_weekday_price_pattern(spark, tables):
    return weekday_price_pattern(_lake(spark, tables))


def run_partition_path(spark, tables):
    return lake_days(_lake(spark, tables))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

PLAUSIBLE_LAKE_SQL = "SELECT * FROM price_lake WHERE p_prix BETWEEN 0.3 AND 4.0"

DAILY_PRICE_SPREAD_SQL = f"""
SELECT p_maj_date, p_carburant, min(p_prix) AS min_prix, max(p_prix) AS max_prix,
       max(p_prix) - min(p_prix) AS spread, count(DISTINCT s_id) AS stations, count(*) AS updates
FROM ({PLAUSIBLE_LAKE_SQL}) p GROUP BY 1, 2
"""

ROLLING_7D_AVG_SQL = f"""
WITH p AS ({PLAUSIBLE_LAKE_SQL}), d AS (SELECT DISTINCT p_maj_date, p_carburant FROM p)
SELECT d.p_maj_date, d.p_carburant, avg(p.p_prix) AS avg_7d, count(*) AS rows_7d
FROM d JOIN p ON p.p_carburant = d.p_carburant
  AND p.p_maj_date BETWEEN d.p_maj_date - INTERVAL 6 DAY AND d.p_maj_date
GROUP BY 1, 2
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT year, month, p_carburant, avg(p_prix) AS avg_prix FROM ({PLAUSIBLE_LAKE_SQL}) p GROUP BY 1, 2, 3)
SELECT a.year, a.month, a.p_carburant, a.avg_prix, b.avg_prix AS prev_avg,
       (a.avg_prix - b.avg_prix) / b.avg_prix * 100 AS pct_change
FROM m a LEFT JOIN m b ON b.p_carburant = a.p_carburant
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

MOTORWAY_PREMIUM_SQL = f"""
SELECT * FROM (
  SELECT year, month, p_carburant,
         avg(CASE WHEN s_pop = 'A' THEN p_prix END) AS avg_a,
         avg(CASE WHEN s_pop = 'R' THEN p_prix END) AS avg_r,
         avg(CASE WHEN s_pop = 'A' THEN p_prix END) - avg(CASE WHEN s_pop = 'R' THEN p_prix END) AS premium
  FROM ({PLAUSIBLE_LAKE_SQL}) p WHERE s_pop IN ('A', 'R') GROUP BY 1, 2, 3) t
WHERE avg_a IS NOT NULL AND avg_r IS NOT NULL
"""

LATEST_ROWS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) AS rn
  FROM price_lake
  WHERE make_date(CAST(year AS INT), CAST(month AS INT), 1)
          >= date_trunc('month', DATE '2025-01-15' - INTERVAL 3 DAY)
    AND year <= 2025) t
WHERE rn = 1 AND p_prix BETWEEN 0.3 AND 4.0
"""

DEP_CODE_SQL = ("CASE WHEN substr(s_cp, 1, 2) = '20' THEN CASE WHEN s_cp < '20200' THEN '2A' ELSE '2B' END "
                "ELSE substr(s_cp, 1, 2) END")

PRICE_ROLLUP_SQL = f"""
WITH c AS (SELECT *, {DEP_CODE_SQL} AS dep_code FROM ({LATEST_ROWS_SQL}) l WHERE s_cp IS NOT NULL)
SELECT 'dep_fuel' AS level, dep_code, p_carburant, count(*) AS n, avg(p_prix) AS avg_prix,
       min(p_prix) AS min_prix, max(p_prix) AS max_prix FROM c GROUP BY dep_code, p_carburant
UNION ALL
SELECT 'fuel', NULL, p_carburant, count(*), avg(p_prix), min(p_prix), max(p_prix) FROM c GROUP BY p_carburant
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(p_prix), min(p_prix), max(p_prix) FROM c
"""

CHEAPEST_BY_POSTCODE_SQL = f"""
SELECT * FROM (
  SELECT s_cp, p_carburant,
         CAST(row_number() OVER (PARTITION BY s_cp, p_carburant ORDER BY p_prix, s_id) AS INTEGER) AS rank,
         s_id, p_prix
  FROM ({LATEST_ROWS_SQL}) l WHERE s_cp IS NOT NULL) t
WHERE rank <= 3
"""

DEDUP_PRICE_UPDATES_SQL = """
SELECT s_id, s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville, p_carburant_id, p_carburant,
       p_prix, p_maj, p_maj_date, year, month, day, count(*) AS copies
FROM price_lake GROUP BY ALL
"""

BUSIEST_STATIONS_SQL = f"""
WITH d AS ({DEDUP_PRICE_UPDATES_SQL}),
s AS (SELECT s_id, CAST(sum(copies) AS BIGINT) AS updates, count(*) AS distinct_updates FROM d GROUP BY s_id)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, s_id) AS INTEGER) AS rank, s_id, updates,
       distinct_updates, updates / (SELECT count(*) FROM price_lake) AS share
FROM s ORDER BY updates DESC, s_id LIMIT 20
"""

STALE_STATIONS_SQL = """
SELECT s_id, last_update, CAST(DATE '2025-01-15' - CAST(last_update AS DATE) AS INTEGER) AS days_silent
FROM (SELECT s_id, max(p_maj) AS last_update FROM price_lake WHERE p_maj_date <= DATE '2025-01-15' GROUP BY 1) t
WHERE CAST(last_update AS DATE) < DATE '2025-01-08'
"""

FUEL_AVAILABILITY_SQL = """
SELECT s_id, list_sort(list(DISTINCT p_carburant)) AS fuels, CAST(count(DISTINCT p_carburant) AS INTEGER) AS n_fuels
FROM price_lake WHERE p_maj_date BETWEEN DATE '2025-01-15' - INTERVAL 30 DAY AND DATE '2025-01-15'
GROUP BY s_id
"""

NEW_STATIONS_BY_MONTH_SQL = """
WITH f AS (SELECT s_id, min(p_maj_date) AS d FROM price_lake GROUP BY 1),
m AS (SELECT CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, count(*) AS new_stations FROM f GROUP BY 1, 2)
SELECT year, month, new_stations,
       CAST(sum(new_stations) OVER (ORDER BY year, month) AS BIGINT) AS cumulative FROM m
"""

STATION_PRICE_HISTORY_SQL = """
SELECT s_id, p_carburant, p_maj_date, arg_max(p_prix, (p_maj, p_prix)) AS close_prix, count(*) AS updates
FROM price_lake GROUP BY 1, 2, 3
"""

PRICE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_lake),
o AS (SELECT s_id, p_carburant, p_maj, p_prix,
             lag(p_prix) OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj, p_prix) AS prev_prix FROM d)
SELECT s_id, p_carburant, p_maj, prev_prix, p_prix, p_prix - prev_prix AS delta
FROM o WHERE prev_prix IS NOT NULL AND p_prix <> prev_prix
"""

PRICE_OUTLIERS_SQL = """
SELECT s_id, p_carburant, p_maj, p_prix,
  CASE WHEN p_prix = 0 THEN 'zero' WHEN p_prix / 1000 BETWEEN 0.3 AND 4.0 THEN 'thousandths' ELSE 'out_of_range' END AS reason,
  CASE WHEN p_prix <> 0 AND p_prix / 1000 BETWEEN 0.3 AND 4.0 THEN p_prix / 1000 END AS fixed_prix
FROM price_lake WHERE NOT (p_prix BETWEEN 0.3 AND 4.0)
"""

STATION_ATTRIBUTE_HISTORY_SQL = """
WITH g AS (SELECT s_id, s_latitude, s_longitude, s_cp, s_pop, s_adresse, s_ville,
                  min(p_maj) AS first_seen, max(p_maj) AS last_seen, count(*) AS updates
           FROM price_lake GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY s_id) AS versions FROM g
"""

PARTITION_PATH_SQL = """
SELECT 'year=' || CAST(year AS VARCHAR) || '/month=' || lpad(CAST(month AS VARCHAR), 2, '0')
       || '/day=' || lpad(CAST(day AS VARCHAR), 2, '0') AS path,
       make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS day_date, count(*) AS rows
FROM price_lake GROUP BY year, month, day
"""

PRICE_VOLATILITY_30D_SQL = """
  SELECT s_id, p_carburant, count(*) AS updates, avg(p_prix) AS avg_prix, stddev_pop(p_prix) AS std_prix,
         stddev_pop(p_prix) / avg(p_prix) AS cv, count(DISTINCT p_prix) AS distinct_prices
  FROM price_lake WHERE p_prix BETWEEN 0.3 AND 4.0
    AND p_maj_date BETWEEN DATE '2025-01-15' - INTERVAL 30 DAY AND DATE '2025-01-15'
  GROUP BY 1, 2
"""

WEEKDAY_PRICE_PATTERN_SQL = f"""
WITH p AS ({PLAUSIBLE_LAKE_SQL}),
d AS (SELECT p_carburant, CAST(isodow(p_maj_date) AS INTEGER) AS weekday, count(*) AS updates,
             avg(p_prix) AS avg_prix FROM p GROUP BY 1, 2),
a AS (SELECT p_carburant, avg(p_prix) AS m FROM p GROUP BY 1)
SELECT d.p_carburant, weekday, updates, avg_prix, avg_prix - m AS vs_fuel_avg FROM d JOIN a USING (p_carburant)
"""
