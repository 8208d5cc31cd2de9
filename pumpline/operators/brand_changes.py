"""What a change of brand does to a station's prices, measured against the market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.functions.text import match_key
from pumpline.operators.in_force import closing_changes, daily_price_in_force
from pumpline.operators.station_master import VISIBLE
from pumpline.operators.stations import read_scrapes
from pumpline.session import checkpoint_root, ship_package
from pumpline.tables import read_table

PERIOD_DAYS = 60


def brand_changes(scrapes: DataFrame) -> DataFrame:
    """Scrapes whose brand differs from the station's previous one, in more than case, outer spaces or Unicode form.

    Scrapes without a brand say nothing about it and are left out.  Of several
    at the same moment, the last by name and brand counts.
    """
    ship_package(scrapes.sparkSession)
    named = (scrapes.where(F.col("Marque").rlike(VISIBLE))
             .groupBy(F.col("Id_Pdv").alias("s_id"), F.col("Date_Scraping").alias("changed_at"))
             .agg(F.max(F.struct("Nom_Station", "Marque"))["Marque"].alias("new_marque"))
             .withColumn("_key", match_key("new_marque")))
    history = Window.partitionBy("s_id").orderBy("changed_at")
    return (named.select("*", F.lag("new_marque").over(history).alias("old_marque"),
                         F.lag("_key").over(history).alias("_old_key"),
                         F.to_date(F.lag("changed_at").over(history)).alias("last_seen"))
            .where("_key <> _old_key").drop("_key", "_old_key"))


def brand_change_effect(lake: DataFrame, scrapes: DataFrame, as_of: dt.date) -> DataFrame:
    """Per brand change and fuel: the station's price relative to the national mean before and after.

    The change happened somewhere between two scrapes, so the days between them
    belong to neither period.  Prices are those in force, which makes quiet
    and busy stations comparable.  Only stations that changed brand get a row
    per day, for the two periods of ``PERIOD_DAYS`` days alone.
    """
    checkpoint_root(lake.sparkSession)
    opened, changes = F.to_date("changed_at"), brand_changes(scrapes).checkpoint()  # few rows, read twice
    periods = changes.select("*", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), F.date_sub("last_seen", PERIOD_DAYS - 1).alias("low"),
                 F.col("last_seen").alias("high")),
        F.struct(F.lit(True).alias("after"), opened.alias("low"),
                 F.date_add(opened, PERIOD_DAYS - 1).alias("high")))).alias("period")).select("*", "period.*")
    series = Window.partitionBy("s_id", "p_carburant").orderBy("day")
    held = closing_changes(lake.join(changes, "s_id", "left_semi"), as_of).select(
        "s_id", "p_carburant", "closing", F.col("day").alias("since"),
        F.coalesce(F.date_sub(F.lead("day").over(series), 1), F.lit(as_of)).alias("until"))
    days = (held.join(periods, "s_id").where("since <= high and until >= low")
            .withColumn("day", F.explode(F.sequence(F.greatest("since", "low"), F.least("until", "high")))))
    market = daily_price_in_force(lake, as_of).select("day", "p_carburant", "prix")
    relative = F.col("closing") / F.col("prix")
    return (days.join(market, ["day", "p_carburant"])
            .groupBy("s_id", "changed_at", "p_carburant", "old_marque", "new_marque")
            .agg(F.avg(F.when(~F.col("after"), relative)).alias("relative_before"),
                 F.avg(F.when(F.col("after"), relative)).alias("relative_after"))
            .where("relative_before is not null and relative_after is not null")
            .withColumn("effect", F.col("relative_after") / F.col("relative_before")))


# Runnable over a tables folder -------------------------------------------------

def run_brand_change_effect(spark, tables, as_of=None):
    return brand_change_effect(read_table(spark, tables, "price_lake"), read_scrapes(spark, tables),
                               resolve_as_of(spark, as_of))
