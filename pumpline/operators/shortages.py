"""Fuel shortages: which station ran out of which fuel, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.functions.parsing import try_long, try_update_time
from pumpline.schemas import SHORTAGE_ELEMENT_SCHEMA
from pumpline.session import work_dir
from pumpline.sources.archives import unzip_in_chunks
from pumpline.sources.feeds import scan_station_xml
from pumpline.tables import read_table


def fuel_shortages(elements: DataFrame) -> DataFrame:
    """One row per station, fuel and start of a shortage, as last reported.

    ``elements`` are station elements with their shortage reports and the
    date of their feed.  Feeds repeat a shortage for as long as it lasts; its
    end and kind come from the newest report, of equals from the greatest end,
    then kind, where a missing one counts least.  A shortage without a
    readable end still lasts.  Reports without a readable station id, fuel or
    start are left out; stations without any price count too.
    """
    reports = elements.select("feed_date", try_long("_id").alias("s_id"), F.explode("rupture").alias("r")).select(
        "feed_date", "s_id", F.nullif("r._nom", F.lit("")).alias("p_carburant"),
        try_update_time("r._debut").alias("debut"), try_update_time("r._fin").alias("fin"), F.col("r._type").alias("type"))
    newest = F.max(F.struct("feed_date", "fin", "type"))
    return (reports.dropna(subset=["s_id", "p_carburant", "debut"]).groupBy("s_id", "p_carburant", "debut")
            .agg(newest.alias("newest"), F.count(F.lit(1)).alias("reports"))
            .select("s_id", "p_carburant", "debut", "newest.fin", "newest.type",
                    F.col("newest.feed_date").alias("last_reported"), "reports"))


def run_fuel_shortages(spark, tables):
    archives = unzip_in_chunks(read_table(spark, tables, "feed_archives"))
    return fuel_shortages(scan_station_xml(archives, work_dir(spark, "fuel_shortages"), SHORTAGE_ELEMENT_SCHEMA))
