"""Stations: ids to enrich, names and brands from pages, and coverage by place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.config import resolve_as_of
from pumpline.functions.dates import partition_day
from pumpline.functions.places import dep_code
from pumpline.functions.station_page import extract_station_fields
from pumpline.functions.text import match_key
from pumpline.operators.analytics import current_prices
from pumpline.session import ship_package
from pumpline.sources.communes import parse_csv_lines
from pumpline.tables import read_table


def newest_first(ts) -> Column:
    """A number that sorts a zone-free timestamp in reverse, whatever the
    session time zone."""
    return -F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def distinct_station_ids(lake: DataFrame) -> DataFrame:
    return lake.select("s_id").distinct()


def last_scrape_date(info: DataFrame) -> DataFrame:
    """One row: the date of the newest scrape, null when there is none."""
    return info.agg(F.to_date(F.max("Date_Scraping")).alias("last_date"))


def unseen_station_ids(lake: DataFrame, info: DataFrame, since: dt.date | None) -> DataFrame:
    """Stations priced on or after ``since`` (all when ``since`` is None)
    with no station-info row.  The filter is on partition columns, so a
    partitioned lake only reads days since the last scrape."""
    recent = lake if since is None else lake.where(partition_day() >= F.lit(since))
    ids = recent.select("s_id").distinct()
    return ids.join(info.select(F.col("Id_Pdv").alias("s_id")), "s_id", "left_anti")


def newest_page(answers: DataFrame) -> DataFrame:
    """Per station, the newest successful page (ties: the smallest html)."""
    ok = answers.where((F.col("status") == 200) & F.col("html").isNotNull())
    best = ok.groupBy("s_id").agg(F.min(F.struct(newest_first("fetched_at").alias("k"), "html",
                                                 "fetched_at")).alias("b"))
    return best.select("s_id", F.col("b.html").alias("html"), F.col("b.fetched_at").alias("fetched_at"))


def fetch_station_pages(ids: DataFrame, answers: DataFrame) -> DataFrame:
    """The kept page of each unseen station among the transport's answers;
    failures (errors, 404, 429, 503, no response) are skipped."""
    return newest_page(answers.join(ids.select("s_id"), "s_id", "left_semi")).select("s_id", "html")


def extract_station_info(pages: DataFrame) -> DataFrame:
    """Name and brand of each successful page; unreadable pages are skipped."""
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()) if "status" in pages.columns else pages
    fields = ok.select("s_id", "fetched_at", extract_station_fields("html").alias("f"))
    return fields.where(F.col("f.readable")).select(
        "s_id", "fetched_at", F.col("f.name").alias("Nom_Station"), F.col("f.brand").alias("Marque"))


def station_info_history(scrapes: DataFrame) -> DataFrame:
    """Every scrape of a station's name and brand, and since when both have held.

    ``scrapes`` are station-info rows of any number of runs, in any order;
    equal ones count once.  A scrape has ``changed`` when name or brand differ
    from the station's scrape before it, also when an old value returns.
    ``valid_since`` is carried forward from the newest change, or else from
    the first scrape.  A station has one row per scrape, so its history is
    short enough for one window.
    """
    columns = ["Id_Pdv", "Date_Scraping", "Nom_Station", "Marque"]
    history = Window.partitionBy("Id_Pdv").orderBy(*columns[1:])
    before = F.lag(F.struct("Nom_Station", "Marque")).over(history)
    changed = before.isNotNull() & ~before.eqNullSafe(F.struct("Nom_Station", "Marque"))
    marked = scrapes.select(*columns).distinct().select(
        *columns, changed.alias("changed"), before.isNull().alias("is_first"),
        F.lead(F.lit(True)).over(history).isNull().alias("is_latest"))
    opened = F.when(F.col("changed") | F.col("is_first"), F.col("Date_Scraping"))
    return marked.select(*columns, "changed", F.last(opened, ignorenulls=True).over(history).alias("valid_since"),
                         "is_latest")


def stations_by_department(lake: DataFrame) -> DataFrame:
    return (lake.where(F.col("s_cp").isNotNull())
            .select("s_id", dep_code("s_cp").alias("dep_code")).distinct())


def info_coverage(lake: DataFrame, info: DataFrame) -> DataFrame:
    """Per department: stations, how many have an info row and a real name."""
    per_station = info.groupBy(F.col("Id_Pdv").alias("s_id")).agg(
        F.max((F.col("Nom_Station") != "N/A").cast("int")).alias("_named"))
    j = stations_by_department(lake).join(per_station, "s_id", "left")
    agg = j.groupBy("dep_code").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("_named").alias("with_info"),
        F.coalesce(F.sum("_named"), F.lit(0)).cast("bigint").alias("named"))
    return agg.withColumn("share", F.col("with_info") / F.col("stations"))


def station_brand(info: DataFrame) -> DataFrame:
    """Each station's brand from its newest info row (ties: smallest brand)."""
    best = info.groupBy("Id_Pdv").agg(F.min(F.struct(newest_first("Date_Scraping").alias("k"),
                                                     "Marque")).alias("b"))
    return best.select(F.col("Id_Pdv").alias("s_id"), F.col("b.Marque").alias("marque"))


def brand_price_index(lake: DataFrame, info: DataFrame, as_of: dt.date) -> DataFrame:
    """Current price statistics per brand and fuel over stations with info."""
    cur = current_prices(lake, as_of, []).join(station_brand(info), "s_id")
    return cur.groupBy("marque", "p_carburant").agg(
        F.countDistinct("s_id").alias("stations"), F.avg("p_prix").alias("avg_prix"),
        F.min("p_prix").alias("min_prix"), F.max("p_prix").alias("max_prix"))


def department_names(communes: DataFrame) -> DataFrame:
    return communes.groupBy("dep_code").agg(F.min("dep_nom").alias("dep_nom"))


def price_by_department(lake: DataFrame, communes: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean current price per department and fuel, with the department's name."""
    cur = (current_prices(lake, as_of, ["s_cp"]).where(F.col("s_cp").isNotNull())
           .withColumn("dep_code", dep_code("s_cp")))
    agg = cur.groupBy("dep_code", "p_carburant").agg(F.countDistinct("s_id").alias("stations"),
                                                     F.avg("p_prix").alias("avg_prix"))
    j = agg.join(department_names(communes), "dep_code", "left")
    return j.select("dep_code", "dep_nom", "p_carburant", "stations", "avg_prix")


def station_density(lake: DataFrame, communes: DataFrame) -> DataFrame:
    """Stations per 10,000 inhabitants per department."""
    stations = stations_by_department(lake).groupBy("dep_code").agg(F.count(F.lit(1)).alias("stations"))
    one_per_commune = communes.groupBy("code_insee").agg(F.max("dep_code").alias("dep_code"),
                                                         F.max("population").alias("population"))
    people = one_per_commune.groupBy("dep_code").agg(
        F.sum(F.coalesce(F.col("population"), F.lit(0.0))).alias("population"))
    j = stations.join(people, "dep_code", "full")
    st = F.coalesce(F.col("stations"), F.lit(0)).cast("bigint")
    pop = F.coalesce(F.col("population"), F.lit(0.0))
    return j.select("dep_code", st.alias("stations"), pop.alias("population"),
                    F.when(pop != 0, F.try_divide(st * 10000, pop)).alias("per_10k"))


def commune_codes(communes: DataFrame) -> DataFrame:
    """The commune code of each postal code (``s_cp``) and folded town name (``_k``)."""
    return (communes.where(F.col("code_postal").isNotNull() & F.col("nom_standard").isNotNull())
            .select(F.col("code_postal").alias("s_cp"), match_key("nom_standard").alias("_k"), "code_insee")
            .groupBy("s_cp", "_k").agg(F.min("code_insee").alias("code_insee")))


def match_station_towns(lake: DataFrame, communes: DataFrame) -> DataFrame:
    """Each station's (postal code, town) checked against the commune table,
    ignoring case, surrounding spaces and Unicode form; unmatched rows stay
    with ``matched`` false."""
    ship_package(lake.sparkSession)
    towns = (lake.where(F.col("s_cp").isNotNull() & F.col("s_ville").isNotNull())
             .select("s_id", "s_cp", "s_ville").distinct())
    keyed = towns.withColumn("_k", match_key("s_ville"))
    j = keyed.join(commune_codes(communes), ["s_cp", "_k"], "left")
    return j.select("s_id", "s_cp", "s_ville", "code_insee", F.col("code_insee").isNotNull().alias("matched"))


# Runnable over a tables folder -------------------------------------------------

def _lake(spark, tables):
    return read_table(spark, tables, "price_lake")


def _communes(spark, tables):
    return parse_csv_lines(read_table(spark, tables, "commune_csv"))


def run_distinct_station_ids(spark, tables):
    return distinct_station_ids(_lake(spark, tables))


def run_last_scrape_date(spark, tables):
    return last_scrape_date(read_table(spark, tables, "station_info"))


def run_unseen_station_ids(spark, tables):
    info = read_table(spark, tables, "station_info")
    since = last_scrape_date(info).first()["last_date"]
    return unseen_station_ids(_lake(spark, tables), info, since)


def run_fetch_station_pages(spark, tables):
    return fetch_station_pages(run_unseen_station_ids(spark, tables), read_table(spark, tables, "station_pages"))


def run_extract_station_info(spark, tables):
    return extract_station_info(read_table(spark, tables, "station_pages"))


def read_scrapes(spark, tables):
    """Stored station info together with what the pages of the newest and of earlier scrape runs say."""
    pages = read_table(spark, tables, "station_pages").unionByName(read_table(spark, tables, "past_station_pages"))
    scraped = extract_station_info(pages).withColumnsRenamed({"s_id": "Id_Pdv", "fetched_at": "Date_Scraping"})
    return read_table(spark, tables, "station_info").unionByName(scraped)


def run_station_info_history(spark, tables):
    return station_info_history(read_scrapes(spark, tables))


def run_info_coverage(spark, tables):
    return info_coverage(_lake(spark, tables), read_table(spark, tables, "station_info"))


def run_brand_price_index(spark, tables, as_of=None):
    return brand_price_index(_lake(spark, tables), read_table(spark, tables, "station_info"),
                             resolve_as_of(spark, as_of))


def run_price_by_department(spark, tables, as_of=None):
    return price_by_department(_lake(spark, tables), _communes(spark, tables), resolve_as_of(spark, as_of))


def run_station_density(spark, tables):
    return station_density(_lake(spark, tables), _communes(spark, tables))


def run_match_station_towns(spark, tables):
    return match_station_towns(_lake(spark, tables), _communes(spark, tables))


# Expected results as DuckDB SQL, used by the tests ------------------------------------

DISTINCT_STATION_IDS_SQL = "SELECT DISTINCT s_id FROM price_lake"

LAST_SCRAPE_DATE_SQL = "SELECT CAST(max(Date_Scraping) AS DATE) AS last_date FROM station_info"

UNSEEN_STATION_IDS_SQL = """
SELECT DISTINCT s_id FROM price_lake
WHERE make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))
        >= (SELECT CAST(max(Date_Scraping) AS DATE) FROM station_info)
  AND s_id NOT IN (SELECT Id_Pdv FROM station_info)
"""

FETCH_STATION_PAGES_SQL = f"""
SELECT s_id, html FROM (
  SELECT s_id, html, row_number() OVER (PARTITION BY s_id ORDER BY fetched_at DESC, html) AS rn
  FROM station_pages WHERE status = 200 AND html IS NOT NULL
    AND s_id IN ({UNSEEN_STATION_IDS_SQL})) t
WHERE rn = 1
"""

DEP_SQL = ("CASE WHEN substr(s_cp, 1, 2) = '20' THEN CASE WHEN s_cp < '20200' THEN '2A' ELSE '2B' END "
           "ELSE substr(s_cp, 1, 2) END")

INFO_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT s_id, {DEP_SQL} AS dep_code FROM price_lake WHERE s_cp IS NOT NULL),
i AS (SELECT Id_Pdv, max(CASE WHEN Nom_Station <> 'N/A' THEN 1 ELSE 0 END) AS named FROM station_info GROUP BY 1)
SELECT dep_code, count(*) AS stations, count(i.Id_Pdv) AS with_info,
       CAST(coalesce(sum(named), 0) AS BIGINT) AS named, count(i.Id_Pdv) / count(*) AS share
FROM s LEFT JOIN i ON i.Id_Pdv = s.s_id GROUP BY dep_code
"""

CURRENT_PRICES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC) AS rn
  FROM price_lake
  WHERE make_date(CAST(year AS INT), CAST(month AS INT), 1)
          >= date_trunc('month', DATE '2025-01-15' - INTERVAL 3 DAY)
    AND year <= 2025) t
WHERE rn = 1 AND p_prix BETWEEN 0.3 AND 4.0
"""

BRAND_PRICE_INDEX_SQL = f"""
WITH b AS (SELECT Id_Pdv, Marque FROM (
  SELECT *, row_number() OVER (PARTITION BY Id_Pdv ORDER BY Date_Scraping DESC, Marque) AS rn FROM station_info) t
  WHERE rn = 1)
SELECT b.Marque AS marque, c.p_carburant, count(DISTINCT c.s_id) AS stations, avg(c.p_prix) AS avg_prix,
       min(c.p_prix) AS min_prix, max(c.p_prix) AS max_prix
FROM ({CURRENT_PRICES_SQL}) c JOIN b ON b.Id_Pdv = c.s_id GROUP BY 1, 2
"""

COMMUNES_SQL = """
SELECT c[1] AS code_insee, c[2] AS nom_standard, c[3] AS code_postal, c[4] AS dep_code, c[5] AS dep_nom,
       c[6] AS reg_nom, CAST(c[7] AS DOUBLE) AS population, CAST(c[8] AS DOUBLE) AS superficie_hectare,
       CAST(c[9] AS DOUBLE) AS superficie_km2, CAST(c[10] AS DOUBLE) AS densite,
       CAST(c[11] AS DOUBLE) AS altitude_moyenne, CAST(c[12] AS DOUBLE) AS altitude_minimale,
       CAST(c[13] AS DOUBLE) AS altitude_maximale, CAST(c[14] AS DOUBLE) AS latitude_mairie,
       CAST(c[15] AS DOUBLE) AS longitude_mairie, CAST(c[16] AS DOUBLE) AS latitude_centre,
       CAST(c[17] AS DOUBLE) AS longitude_centre
FROM (
  SELECT list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                     WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS c
  FROM commune_csv WHERE line_no > 1 AND line <> '') t
"""

PRICE_BY_DEPARTMENT_SQL = f"""
WITH c AS (SELECT *, {DEP_SQL} AS dep_code FROM ({CURRENT_PRICES_SQL}) l WHERE s_cp IS NOT NULL),
d AS (SELECT dep_code, min(dep_nom) AS dep_nom FROM ({COMMUNES_SQL}) x GROUP BY 1),
a AS (SELECT dep_code, p_carburant, count(DISTINCT s_id) AS stations, avg(p_prix) AS avg_prix FROM c GROUP BY 1, 2)
SELECT a.dep_code, d.dep_nom, a.p_carburant, a.stations, a.avg_prix FROM a LEFT JOIN d USING (dep_code)
"""

STATION_DENSITY_SQL = f"""
WITH s AS (SELECT dep_code, count(*) AS stations FROM
             (SELECT DISTINCT s_id, {DEP_SQL} AS dep_code FROM price_lake WHERE s_cp IS NOT NULL) x GROUP BY 1),
c AS (SELECT code_insee, max(dep_code) AS dep_code, max(population) AS population FROM ({COMMUNES_SQL}) y GROUP BY 1),
p AS (SELECT dep_code, sum(coalesce(population, 0)) AS population FROM c GROUP BY 1)
SELECT coalesce(s.dep_code, p.dep_code) AS dep_code, CAST(coalesce(stations, 0) AS BIGINT) AS stations,
       CAST(coalesce(population, 0) AS DOUBLE) AS population,
       CASE WHEN coalesce(population, 0) <> 0 THEN coalesce(stations, 0) * 10000 / population END AS per_10k
FROM s FULL JOIN p ON p.dep_code = s.dep_code
"""

MATCH_STATION_TOWNS_SQL = f"""
WITH t AS (SELECT DISTINCT s_id, s_cp, s_ville FROM price_lake WHERE s_cp IS NOT NULL AND s_ville IS NOT NULL),
r AS (SELECT code_postal, lower(trim(nfc_normalize(nom_standard))) AS k, min(code_insee) AS code_insee
      FROM ({COMMUNES_SQL}) c WHERE code_postal IS NOT NULL AND nom_standard IS NOT NULL GROUP BY 1, 2)
SELECT t.s_id, t.s_cp, t.s_ville, r.code_insee, r.code_insee IS NOT NULL AS matched
FROM t LEFT JOIN r ON r.code_postal = t.s_cp AND r.k = lower(trim(nfc_normalize(t.s_ville)))
"""
