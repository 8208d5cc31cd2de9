"""Prices in force: what a station charges between two updates.

A mean over updates counts busy stations more often than quiet ones.  Here each
station counts once a day with the last price it sent, however long ago.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.functions.dates import partition_day
from pumpline.operators.analytics import PLAUSIBLE_LAKE_SQL, plausible
from pumpline.tables import read_table


def closing_changes(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """Each station's last plausible price of a day per fuel, with its previous one: ``day``, ``closing``, ``before``.

    Only days with an update have a row, so a series is as long as its number of
    such days and never as its number of updates.
    """
    known = plausible(lake.where(partition_day() <= F.lit(as_of))).where(F.col("p_maj_date") <= F.lit(as_of))
    closing = (known.groupBy("s_id", "p_carburant", F.to_date("p_maj").alias("day"))
               .agg(F.max(F.struct("p_maj", "p_prix"))["p_prix"].alias("closing")))
    series = Window.partitionBy("s_id", "p_carburant").orderBy("day")
    return closing.withColumn("before", F.lag("closing").over(series))


def daily_price_in_force(lake: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean price in force per day and fuel, from the fuel's first price to ``as_of``, without gaps.

    A sweep over the changes: each one adds its difference to the fuel's total
    on its day, and a station's first price adds the station.  Running sums over
    the days then give total and stations of every day, so no row per station
    and day is ever made.
    """
    moves = closing_changes(lake, as_of).groupBy("p_carburant", "day").agg(
        F.count_if(F.col("before").isNull()).alias("new"),
        (F.sum("closing") - F.coalesce(F.sum("before"), F.lit(0.0))).alias("moved"))
    # One row per fuel and day with a change; the next one's day bounds how long the sums hold.
    days = Window.partitionBy("p_carburant").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    held = moves.select("p_carburant", "day", F.sum("new").over(so_far).alias("stations"),
                        F.sum("moved").over(so_far).alias("total"),
                        F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(as_of)).alias("until"))
    return held.select(F.explode(F.sequence("day", "until")).alias("day"), "p_carburant", "stations",
                       (F.col("total") / F.col("stations")).alias("prix"))


# Runnable over a tables folder -------------------------------------------------

def run_daily_price_in_force(spark, tables, as_of=None):
    return daily_price_in_force(read_table(spark, tables, "price_lake"), resolve_as_of(spark, as_of))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

DAILY_PRICE_IN_FORCE_SQL = f"""
WITH u AS (SELECT s_id, p_carburant, p_maj, max(p_prix) AS p_prix FROM ({PLAUSIBLE_LAKE_SQL}) l
           WHERE CAST(p_maj AS DATE) <= DATE '2025-01-15' GROUP BY ALL),
first AS (SELECT s_id, p_carburant, CAST(min(p_maj) AS DATE) AS since FROM u GROUP BY ALL),
each_day AS (SELECT s_id, p_carburant, CAST(unnest(generate_series(since, DATE '2025-01-15', INTERVAL 1 DAY)) AS DATE) AS day
             FROM first)
SELECT day, p_carburant, count(*) AS stations, avg(p_prix) AS prix
FROM (SELECT d.*, u.p_prix FROM (SELECT *, day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS night FROM each_day) d
      ASOF JOIN u ON u.s_id = d.s_id AND u.p_carburant = d.p_carburant AND u.p_maj <= d.night) t
GROUP BY ALL
"""
