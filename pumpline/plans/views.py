"""Dashboard sources stored as named tables.

Page queries then read five small tables instead of the lake: daily
averages, latest prices, the station directory, communes and quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.operators.dashboard import daily_avg_price, latest_price, station_directory
from pumpline.plans.reference_data import refresh_quotes
from pumpline.session import work_dir
from pumpline.sources.communes import parse_csv_lines
from pumpline.sources.lake import write_snapshot
from pumpline.tables import read_table

VIEW_NAMES = ["avg_prix", "prix_jour", "stations", "communes", "stocks"]


def materialize_views(spark: SparkSession, lake: DataFrame, info: DataFrame, commune_lines: DataFrame,
                      quote_wide: DataFrame, root: str, as_of=None) -> DataFrame:
    """Store each source under ``root/<name>``, register it as a temp view
    of that name, and return ``(view_name, rows)`` read from storage."""
    as_of = resolve_as_of(spark, as_of)
    root = root.rstrip("/")
    stored = {}
    for name, df in [("avg_prix", daily_avg_price(lake)), ("prix_jour", latest_price(lake, as_of)),
                     ("stations", station_directory(lake, info)), ("communes", parse_csv_lines(commune_lines))]:
        write_snapshot(df, f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    # The quote job returns its stored table, empty when there were no quotes to keep.
    stored["stocks"] = refresh_quotes(spark, quote_wide, f"{root}/stocks", as_of)
    counts = []
    for name in VIEW_NAMES:
        stored[name].createOrReplaceTempView(name)
        counts.append(stored[name].agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def run_materialize_views(spark, tables, as_of=None):
    return materialize_views(
        spark, read_table(spark, tables, "price_lake"), read_table(spark, tables, "station_info"),
        read_table(spark, tables, "commune_csv"), read_table(spark, tables, "quote_wide"),
        work_dir(spark, "views"), as_of)


# Expected results as DuckDB SQL, used by the tests ------------------------------

def _materialize_views_sql() -> str:
    from pumpline.operators.dashboard import DAILY_AVG_PRICE_SQL, LATEST_PRICE_SQL, STATION_DIRECTORY_SQL
    from pumpline.operators.stations import COMMUNES_SQL
    from pumpline.plans.reference_data import REFRESH_QUOTES_SQL
    parts = [("avg_prix", DAILY_AVG_PRICE_SQL), ("prix_jour", LATEST_PRICE_SQL), ("stations", STATION_DIRECTORY_SQL),
             ("communes", COMMUNES_SQL), ("stocks", REFRESH_QUOTES_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS view_name, count(*) AS rows FROM ({sql}) t"
                                 for name, sql in parts)


MATERIALIZE_VIEWS_SQL = _materialize_views_sql()
