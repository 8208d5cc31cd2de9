"""One record per station, so that joining stations to prices repeats no price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.functions.text import match_key
from pumpline.operators.geo import POSITIONS_SQL, station_positions
from pumpline.operators.stations import COMMUNES_SQL, commune_codes, newest_first
from pumpline.session import ship_package
from pumpline.sources.communes import parse_csv_lines
from pumpline.tables import read_table

#: Something other than white space, of any script.
VISIBLE = r"(?U)\S"


def newest_text(time: str, value: str, also: Column | None = None) -> Column:
    """The newest value that isn't blank; of several at that moment, the least."""
    kept = F.col(value).rlike(VISIBLE) if also is None else F.col(value).rlike(VISIBLE) & also
    return F.min(F.when(kept, F.struct(newest_first(time).alias("age"), F.col(value).alias("value"))))["value"]


def station_master(lake: DataFrame, info: DataFrame, communes: DataFrame) -> DataFrame:
    """Every station of the lake with the newest known value of each attribute.

    Each attribute is chosen by itself, so a newer row that lacks one doesn't
    hide it.  Name and brand come from the station's scrapes, the commune from
    postal code and town.  What was never known is null.
    """
    ship_package(lake.sparkSession)
    attributes = {"cp": "s_cp", "pop": "s_pop", "adresse": "s_adresse", "ville": "s_ville"}
    known = lake.groupBy("s_id").agg(*[newest_text("p_maj", c).alias(name) for name, c in attributes.items()],
                                     F.min("p_maj").alias("first_seen"), F.max("p_maj").alias("last_seen"))
    names = info.groupBy(F.col("Id_Pdv").alias("s_id")).agg(
        newest_text("Date_Scraping", "Nom_Station", F.col("Nom_Station") != "N/A").alias("nom"),
        newest_text("Date_Scraping", "Marque").alias("marque"))
    towns = commune_codes(communes).withColumnRenamed("s_cp", "cp")
    return (known.join(station_positions(lake).withColumnRenamed("lon", "lng"), "s_id", "left")
            .join(names, "s_id", "left").withColumn("_k", match_key("ville")).join(towns, ["cp", "_k"], "left")
            .select("s_id", "lat", "lng", *attributes, "nom", "marque", "code_insee", "first_seen", "last_seen"))


# Runnable over a tables folder -------------------------------------------------

def run_station_master(spark, tables):
    return station_master(read_table(spark, tables, "price_lake"), read_table(spark, tables, "station_info"),
                          parse_csv_lines(read_table(spark, tables, "commune_csv")))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

def _newest_sql(table: str, key: str, time: str, value: str, name: str) -> str:
    return (f"(SELECT {key} AS s_id, {value} AS {name} FROM {table} WHERE regexp_matches({value}, '[^\\s\\p{{Z}}]') "
            f"AND ({value} <> 'N/A' OR '{name}' <> 'nom') QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {time} DESC, {value}) = 1)")


_FOUND_SQL = "\n".join(
    f"LEFT JOIN {_newest_sql(table, key, time, value, name)} USING (s_id)" for table, key, time, value, name in [
        ("price_lake", "s_id", "p_maj", "s_cp", "cp"), ("price_lake", "s_id", "p_maj", "s_pop", "pop"),
        ("price_lake", "s_id", "p_maj", "s_adresse", "adresse"), ("price_lake", "s_id", "p_maj", "s_ville", "ville"),
        ("station_info", "Id_Pdv", "Date_Scraping", "Nom_Station", "nom"),
        ("station_info", "Id_Pdv", "Date_Scraping", "Marque", "marque")])

STATION_MASTER_SQL = f"""
WITH s AS (SELECT s_id, min(p_maj) AS first_seen, max(p_maj) AS last_seen FROM price_lake GROUP BY 1),
r AS (SELECT code_postal AS cp, lower(trim(nfc_normalize(nom_standard))) AS k, min(code_insee) AS code_insee
      FROM ({COMMUNES_SQL}) c WHERE code_postal IS NOT NULL AND nom_standard IS NOT NULL GROUP BY 1, 2)
SELECT s_id, lat, lon AS lng, t.cp, pop, adresse, ville, nom, marque, code_insee, first_seen, last_seen
FROM (SELECT * FROM s LEFT JOIN ({POSITIONS_SQL}) p USING (s_id) {_FOUND_SQL}) t
LEFT JOIN r ON r.cp = t.cp AND r.k = lower(trim(nfc_normalize(t.ville)))
"""
