"""The dashboard's sources and page queries, as composable DataFrame operators.

Sources reduce the lake: daily averages, the latest price per station and
fuel, and the station directory.  Page queries then shape those results:
the 90-day chart, a detail table, a per-station pivot with one column per
fuel, a 0-1 colour score, display formatting, dense chart series, search
and paging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.config import DISPLAYED_FUELS, resolve_as_of
from pumpline.functions.dates import stored_since
from pumpline.functions.display import format_price as format_price_column
from pumpline.tables import read_table


def daily_avg_price(lake: DataFrame) -> DataFrame:
    """Mean of every stored update per day and fuel; repeated rows count each time."""
    return lake.groupBy("p_maj_date", "p_carburant").agg(F.avg("p_prix").alias("prix"))


def recent_months_window(as_of: dt.date) -> dt.date:
    """First day of the month of ``as_of - 3 days``; in early January this is
    the previous December."""
    d = as_of - dt.timedelta(days=3)
    return d.replace(day=1)


def filter_recent_months(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows from the month of ``as_of - 3 days`` on, up to the end of ``as_of``'s year.

    Written on the partition columns only, so a partitioned lake prunes
    folders instead of reading them.
    """
    start = recent_months_window(as_of)
    return lake.where(
        (F.col("year") >= start.year) & (F.col("year") <= as_of.year)
        & (F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
           >= F.lit(start)))


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (lexicographic), with ``keep``.

    ``max`` over a struct is an ordinary aggregate, so each map task reduces
    a hot key to one row before the shuffle.
    """
    fields = [F.col(c).alias(c) for c in order] + [F.col(c).alias(c) for c in keep if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in dict.fromkeys(order + keep)])


def latest_price(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest price per station and fuel within the current month window;
    ties on time go to the higher price."""
    recent = filter_recent_months(lake, as_of)
    newest = newest_per_key(recent, ["s_id", "p_carburant"], ["p_maj", "p_prix"], ["p_maj_date"])
    return newest.select("s_id", "p_maj_date", "p_carburant", "p_prix")


def latest_rows(lake: DataFrame, as_of: dt.date, extra: list[str]) -> DataFrame:
    """The rows ``latest_price`` chooses, with ``extra`` lake columns of the chosen row."""
    recent = filter_recent_months(lake, as_of)
    return newest_per_key(recent, ["s_id", "p_carburant"], ["p_maj", "p_prix"],
                          ["p_maj_date"] + list(extra))


def filter_trailing_days(averages: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Rows dated ``days`` before ``as_of`` or later; no upper bound."""
    return averages.where(F.col("p_maj_date") >= F.lit(as_of - dt.timedelta(days=days)))


def price_trend_90d(lake: DataFrame, as_of: dt.date) -> DataFrame:
    recent = lake.where(stored_since(as_of - dt.timedelta(days=90)))
    return filter_trailing_days(daily_avg_price(recent), as_of, 90)


STATION_ATTRIBUTES = ["s_id", "s_latitude", "s_longitude", "s_cp", "s_pop", "s_adresse", "s_ville"]


def station_directory(lake: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct station attributes over all history, with name and brand.

    Duplicates are removed on both sides before the join, where a partial
    aggregate shrinks the lake to its distinct station rows per task.  A station with two addresses, or two info rows, keeps
    one row per combination; unmatched stations get null name and brand.
    """
    stations = lake.select(*STATION_ATTRIBUTES).distinct()
    names = info.select(F.col("Id_Pdv"), F.col("Nom_Station").alias("nom"), F.col("Marque").alias("marque")).distinct()
    joined = stations.join(names, stations.s_id == names.Id_Pdv, "left")
    return joined.select(
        F.col("s_id").alias("id"), F.col("s_latitude").alias("lat"), F.col("s_longitude").alias("lng"),
        F.col("s_cp").alias("cp"), F.col("s_pop").alias("pop"), F.col("s_adresse").alias("adresse"),
        F.col("s_ville").alias("ville"), "nom", "marque")


def price_detail(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Each latest price labelled with its station (one row per directory row)."""
    joined = latest.join(stations, latest.s_id == stations.id, "left")
    return joined.select(F.col("p_maj_date").alias("date"), "nom", "marque", "ville",
                         F.col("cp").alias("Code Postal"), F.col("p_carburant").alias("carburant"),
                         F.col("p_prix").alias("prix"))


def price_pivot(detail: DataFrame, fuels: list[str] | None = DISPLAYED_FUELS) -> DataFrame:
    """One row per name, brand, town and postal code, one column per fuel
    holding its lowest price.  Passing the fuel list spares a discovery job;
    ``None`` discovers the fuels present."""
    grouped = detail.groupBy(F.col("nom").alias("Nom"), F.col("marque").alias("Marque"),
                             F.col("ville").alias("Ville"), F.col("Code Postal"))
    pivoted = grouped.pivot("carburant", fuels) if fuels is not None else grouped.pivot("carburant")
    return pivoted.agg(F.min("prix"))


def price_color_scale(latest: DataFrame) -> DataFrame:
    """Each price placed in its fuel's [min, max] range; null when the range is empty.

    The ranges are one row per fuel, joined back, so that a fuel's stations
    never have to meet in one task."""
    ranges = latest.groupBy(F.col("p_carburant").alias("_fuel")).agg(F.min("p_prix").alias("lo"),
                                                                     F.max("p_prix").alias("hi"))
    j = latest.join(ranges, F.col("p_carburant").eqNullSafe(F.col("_fuel")))
    score = F.when(F.col("hi") != F.col("lo"),
                   F.try_divide(F.col("p_prix") - F.col("lo"), F.col("hi") - F.col("lo")))
    return j.select("s_id", "p_carburant", "p_prix", score.alias("score"))


def format_prices(latest: DataFrame) -> DataFrame:
    return latest.select("s_id", "p_carburant", "p_prix",
                         format_price_column("p_prix").alias("prix_text"))


def fill_series_gaps(series: DataFrame, date_col: str = "p_maj_date", key: str = "p_carburant",
                     value: str = "prix") -> DataFrame:
    """Dense daily series per key between its first and last day.

    Missing days get a straight-line value between the nearest present days
    before and after, weighted by day distance, and ``is_filled`` true.
    Nothing is added outside a key's own range.  The series (one row per
    day and key) is read twice, so it is checkpointed once first.
    """
    from pumpline.session import checkpoint_root
    checkpoint_root(series.sparkSession)
    series = series.checkpoint()
    bounds = series.groupBy(key).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = bounds.select(key, F.explode(F.sequence("_lo", "_hi")).alias(date_col))
    present = series.select(key, date_col, F.col(value).alias("_v"), F.lit(True).alias("_present"))
    dense = calendar.join(present, [key, date_col], "left")
    pt = F.when(F.col("_present"), F.struct(F.col(date_col).alias("d"), F.col("_v").alias("v")))
    w_before = Window.partitionBy(key).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    w_after = Window.partitionBy(key).orderBy(date_col).rowsBetween(0, Window.unboundedFollowing)
    dense = dense.select("*", F.last(pt, ignorenulls=True).over(w_before).alias("_b"),
                         F.first(pt, ignorenulls=True).over(w_after).alias("_a"))
    span = F.datediff(F.col("_a.d"), F.col("_b.d"))
    frac = F.try_divide(F.datediff(F.col(date_col), F.col("_b.d")), span)
    interp = F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * frac
    return dense.select(date_col, key,
                        F.when(F.col("_present"), F.col("_v")).otherwise(interp).alias(value),
                        F.coalesce(~F.col("_present"), F.lit(True)).alias("is_filled"))


def series_for_chart(dense: DataFrame, axis_start: float = 0.5) -> DataFrame:
    """The dense chart series with each price as text, and the value to draw on a logarithmic axis.

    Such an axis cannot reach zero: it starts at ``axis_start``, where lower
    prices are drawn.  The text always shows the price itself.
    """
    return dense.select("p_maj_date", "p_carburant", "prix", "is_filled",
                        F.greatest("prix", F.lit(axis_start)).alias("plot_prix"),
                        format_price_column(F.round("prix", 6)).alias("prix_text"))


def search_rows(df: DataFrame, term: str, columns: list[str] | None = None) -> DataFrame:
    """Rows where any of ``columns`` (default: every string column) contains
    ``term``, ignoring case."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    needle = F.lit(term.lower())
    cond: Column = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.contains(F.lower(F.col(f"`{c}`")), needle), F.lit(False))
    return df.where(cond)


def page_rows(df: DataFrame, order: list, page: int, size: int = 25) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows in the caller's total order,
    numbered from the first row overall.  Only the page's own rows are
    numbered, so the single-partition window never holds more than ``size``."""
    start = (page - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size)
    return rows.withColumn("row_number", (F.row_number().over(Window.orderBy(*order)) + start).cast("int"))


def price_search_page(detail: DataFrame, term: str = "", page: int = 1) -> DataFrame:
    """One numbered page of 25 rows of the price table, for rows that contain ``term`` in any text column."""
    order = [F.col(f"`{c}`") for c in ("nom", "marque", "ville", "Code Postal", "carburant", "prix", "date")]
    return page_rows(search_rows(detail, term), order, page)



# Runnable over a tables folder -------------------------------------------------

def run_daily_avg_price(spark, tables: str) -> DataFrame:
    return daily_avg_price(read_table(spark, tables, "price_lake"))


def run_latest_price(spark, tables: str, as_of=None) -> DataFrame:
    return latest_price(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))


def run_price_trend_90d(spark, tables: str, as_of=None) -> DataFrame:
    return price_trend_90d(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))


def run_station_directory(spark, tables: str) -> DataFrame:
    return station_directory(read_table(spark, tables, "price_lake"),
                             read_table(spark, tables, "station_info"))


def run_price_color_scale(spark, tables: str, as_of=None) -> DataFrame:
    return price_color_scale(run_latest_price(spark, tables, as_of))


def run_format_price(spark, tables: str, as_of=None) -> DataFrame:
    return format_prices(run_latest_price(spark, tables, as_of))


def run_fill_series_gaps(spark, tables: str, as_of=None) -> DataFrame:
    return fill_series_gaps(run_price_trend_90d(spark, tables, as_of))


def run_daily_series_for_chart(spark, tables: str, as_of=None) -> DataFrame:
    return series_for_chart(run_fill_series_gaps(spark, tables, as_of))


def run_price_detail(spark, tables: str, as_of=None) -> DataFrame:
    return price_detail(run_latest_price(spark, tables, as_of), run_station_directory(spark, tables))


def run_price_search_page(spark, tables: str, as_of=None, term: str = "gazole", page: int = 1) -> DataFrame:
    """The first page of the price table searched for diesel."""
    return price_search_page(run_price_detail(spark, tables, as_of), term, page)


def run_price_pivot(spark, tables: str, as_of=None) -> DataFrame:
    return price_pivot(run_price_detail(spark, tables, as_of))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

DAILY_AVG_PRICE_SQL = """
SELECT p_maj_date, p_carburant, avg(p_prix) AS prix FROM price_lake GROUP BY 1, 2
"""

LATEST_PRICE_SQL = """
SELECT s_id, p_maj_date, p_carburant, p_prix FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) AS rn
  FROM price_lake
  WHERE make_date(CAST(year AS INT), CAST(month AS INT), 1)
          >= date_trunc('month', DATE '2025-01-15' - INTERVAL 3 DAY)
    AND year <= 2025) t
WHERE rn = 1
"""

PRICE_TREND_90D_SQL = f"""
SELECT * FROM ({DAILY_AVG_PRICE_SQL}) a WHERE p_maj_date >= DATE '2025-01-15' - INTERVAL 90 DAY
"""

STATION_DIRECTORY_SQL = """
SELECT DISTINCT s_id AS id, s_latitude AS lat, s_longitude AS lng, s_cp AS cp, s_pop AS pop,
       s_adresse AS adresse, s_ville AS ville, i.Nom_Station AS nom, i.Marque AS marque
FROM price_lake p LEFT JOIN station_info i ON i.Id_Pdv = p.s_id
"""

PRICE_COLOR_SCALE_SQL = f"""
WITH l AS ({LATEST_PRICE_SQL}),
r AS (SELECT p_carburant, min(p_prix) AS lo, max(p_prix) AS hi FROM l GROUP BY 1)
SELECT s_id, l.p_carburant, p_prix,
       CASE WHEN hi <> lo THEN (p_prix - lo) / (hi - lo) END AS score
FROM l JOIN r USING (p_carburant)
"""

FILL_SERIES_GAPS_SQL = f"""
WITH s AS ({PRICE_TREND_90D_SQL}),
b AS (SELECT p_carburant, min(p_maj_date) AS lo, max(p_maj_date) AS hi FROM s GROUP BY 1),
cal AS (SELECT p_carburant, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS p_maj_date FROM b)
SELECT c.p_maj_date, c.p_carburant,
  coalesce(s.prix,
    (SELECT pb.prix + (pa.prix - pb.prix) * (c.p_maj_date - pb.p_maj_date) / (pa.p_maj_date - pb.p_maj_date)
     FROM (SELECT * FROM s s1 WHERE s1.p_carburant = c.p_carburant AND s1.p_maj_date < c.p_maj_date
           ORDER BY s1.p_maj_date DESC LIMIT 1) pb,
          (SELECT * FROM s s2 WHERE s2.p_carburant = c.p_carburant AND s2.p_maj_date > c.p_maj_date
           ORDER BY s2.p_maj_date LIMIT 1) pa)) AS prix,
  s.prix IS NULL AS is_filled
FROM cal c LEFT JOIN s ON s.p_carburant = c.p_carburant AND s.p_maj_date = c.p_maj_date
"""

DAILY_SERIES_FOR_CHART_SQL = f"""
SELECT p_maj_date, p_carburant, prix, is_filled, greatest(prix, 0.5) AS plot_prix,
       format('{{:,.2f}}', round(CAST(CAST(round(prix, 6) AS VARCHAR) AS DECIMAL(38, 10)), 2)) || '€' AS prix_text
FROM ({FILL_SERIES_GAPS_SQL}) s
"""

FORMAT_PRICE_SQL = f"""
SELECT s_id, p_carburant, p_prix,
       format('{{:,.2f}}', round(CAST(CAST(p_prix AS VARCHAR) AS DECIMAL(38, 10)), 2)) || '€' AS prix_text
FROM ({LATEST_PRICE_SQL}) l
"""
