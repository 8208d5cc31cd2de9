"""Shortages, scrape histories, prices in force and price leaders on rows made up for the tests."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pumpline.operators import geo, shortages, stations
from pumpline.operators.in_force import daily_price_in_force
from pumpline.schemas import LAKE_SCHEMA, SHORTAGE_ELEMENT_SCHEMA
from pumpline.session import checkpoint_root
from pumpline.sources.archives import unzip_in_chunks
from pumpline.sources.feeds import scan_station_xml
from tests.test_lake_jobs import _zip, lake_row


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def test_shortages_are_folded_over_feeds(spark, scratch):
    def report(fuel, start, end, kind="temporaire"):
        return f'<rupture id="1" nom="{fuel}" debut="{start}" fin="{end}" type="{kind}"/>'

    start = "2025-01-02T08:00:00"
    feeds = [
        (10, f'<pdv id="1">{report("E85", start, "")}{report("E85", start, "")}<prix nom="E10"/></pdv>'),
        (11, f'<pdv id="1">{report("E85", "2025-01-02 08:00:00", "2025-01-11 09:00:00", "d&amp;f")}</pdv>'
             f'<pdv id="2">{report("SP98 &#9981;", start, "soon")}{report("", start, "")}{report("E10", "x", "")}</pdv>'),
        (11, f'<pdv id="1">{report("E85", start, "2025-01-11T10:00:00", "a")}</pdv><pdv id="x">{report("E10", start, "")}</pdv>'),
    ]
    archives = spark.createDataFrame(
        [(i, at(day).date(), 200, bytearray(_zip([("f.xml", f"<l>{xml}</l>")]))) for i, (day, xml) in enumerate(feeds)],
        "archive_id long, feed_date date, status int, body binary")
    elements = scan_station_xml(unzip_in_chunks(archives), f"{scratch}/xml", SHORTAGE_ELEMENT_SCHEMA)
    got = sorted(tuple(r) for r in shortages.fuel_shortages(elements).collect())
    assert got == [(1, "E85", at(2, 8), at(11, 10), "a", at(11).date(), 4),
                   (2, "SP98 ⛽", at(2, 8), None, "temporaire", at(11).date(), 1)]


def test_a_returning_name_counts_as_changed_again(spark):
    scrapes = [(1, "A", "x", at(1)), (1, "A", "x", at(2)), (1, "B", "x", at(3)), (1, "A", "x", at(4)), (1, "A", "x", at(4)),
               (1, "A", "X", at(4)), (2, "N/A", "", at(5))]
    table = spark.createDataFrame(scrapes, "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz")
    got = [(r.Id_Pdv, r.Date_Scraping.day, r.Nom_Station, r.Marque, r.changed, r.valid_since.day, r.is_latest) for r in
           stations.station_info_history(table).orderBy("Id_Pdv", "Date_Scraping", "Nom_Station", "Marque").collect()]
    # At the same moment "X" comes before "x".
    assert got == [(1, 1, "A", "x", False, 1, False), (1, 2, "A", "x", False, 1, False), (1, 3, "B", "x", True, 3, False),
                   (1, 4, "A", "X", True, 4, False), (1, 4, "A", "x", True, 4, True), (2, 5, "N/A", "", False, 5, True)]


def test_scrape_history_of_all_runs(spark, data_root):
    tables = os.path.join(data_root, "odd")
    history = stations.run_station_info_history(spark, tables)
    rows = history.collect()
    info = {tuple(r) for r in spark.read.parquet(f"{tables}/station_info.parquet").select(
        "Id_Pdv", "Date_Scraping", "Nom_Station", "Marque").collect()}
    assert info < {tuple(r)[:4] for r in rows} and len({tuple(r)[:4] for r in rows}) == len(rows)
    assert sum(r.is_latest for r in rows) == len({r.Id_Pdv for r in rows}) and any(r.changed for r in rows)


def test_prices_hold_until_the_next_update(spark):
    rows = [lake_row(1, at(2, 8), 1.0), lake_row(1, at(2, 9), 2.0), lake_row(1, at(2, 9), 1.5), lake_row(2, at(4), 1.0),
            lake_row(1, at(5), 1.0), lake_row(1, at(5), 1.0), lake_row(2, at(4, 1), 1700.0), lake_row(2, at(9), 3.0)]
    got = daily_price_in_force(spark.createDataFrame(rows, LAKE_SCHEMA), at(6).date()).orderBy("day").collect()
    assert [(r.day.day, r.stations, r.prix) for r in got] == [(2, 1, 2.0), (3, 1, 2.0), (4, 2, 1.5), (5, 2, 1.0), (6, 2, 1.0)]


@pytest.fixture(scope="module")
def row_of_stations(spark):
    """Stations 1 to 4 lie 4 km apart in a row; station 5 has no position."""
    return spark.createDataFrame([(i, 45.0 + 4 * i / 111.2, 5.0) for i in range(1, 5)], "s_id long, lat double, lon double")


def test_followed_cuts_equal_brute_force(spark, row_of_stations):
    rnd = random.Random(6)
    times = [at(d, h, m) for d in range(1, 6) for h in (0, 6, 12, 23) for m in (0, 59)]  # many exactly a day apart
    cuts = {(rnd.randrange(1, 6), rnd.choice(["E10", "SP98"]), rnd.choice(times)) for _ in range(60)}
    changes = [Row(s_id=s, p_carburant=f, p_maj=t, prev_prix=1.5, p_prix=1.4, delta=-0.1) for s, f, t in cuts]
    changes += [Row(s_id=2, p_carburant="E10", p_maj=at(9), prev_prix=1.4, p_prix=1.5, delta=0.1),
                Row(s_id=2, p_carburant="E10", p_maj=at(9), prev_prix=1400.0, p_prix=1.5, delta=-1398.5)]
    table = spark.createDataFrame(changes, "s_id long, p_carburant string, p_maj timestamp_ntz, prev_prix double, "
                                           "p_prix double, delta double")
    got = {(r.s_id, r.p_carburant): (r.cuts, r.followed, r.followers, r.share) for r in
           geo.price_leaders(table, row_of_stations).collect()}
    want = {}
    for s, f in {(s, f) for s, f, _ in cuts if s < 5}:
        own = [t for a, b, t in cuts if (a, b) == (s, f)]
        after = [{a for a, b, u in cuts if b == f and a < 5 and abs(a - s) == 1 and t < u <= t + dt.timedelta(hours=24)}
                 for t in own]
        followed = sum(map(bool, after))
        want[s, f] = len(own), followed, len(set().union(*after)), followed / len(own)
    assert got == want


def test_a_crowd_of_rivals_stores_no_row_for_each_pair(spark):
    stations = spark.range(60).select(F.col("id").alias("s_id"), F.lit(45.0).alias("lat"), F.lit(5.0).alias("lon"))
    table = (spark.range(60).select(F.col("id").alias("s_id"), F.explode(F.sequence(F.lit(0), F.lit(9))).alias("day"))
             .selectExpr("s_id", "'E10' as p_carburant", "timestamp_ntz'2025-01-01' + make_dt_interval(day, 0, s_id) as p_maj",
                         "1.5D as prev_prix", "1.4D as p_prix", "-0.1D as delta"))
    folders = f"{checkpoint_root(spark).removeprefix('file:')}/pumpline-work/price_leaders-*/*"
    before = set(glob.glob(folders))
    leaders = geo.price_leaders(table, stations)
    assert {tuple(r)[2:5] for r in leaders.where("s_id < 59").collect()} == {(10, 10, 59)}
    assert leaders.where("s_id = 59").first()[2:5] == (10, 9, 59)
    assert sum(spark.read.parquet(f).count() for f in set(glob.glob(folders)) - before) == 600


@pytest.mark.parametrize("hours", [6, 36])
def test_cuts_are_followed_within_any_number_of_hours(spark, row_of_stations, hours):
    gaps = [dt.timedelta(hours=hours), dt.timedelta(hours=hours, microseconds=1), dt.timedelta(microseconds=1), dt.timedelta(0)]
    for gap in gaps:
        cuts = [(1, at(3, 5, 30)), (2, at(3, 5, 30) + gap)]
        table = spark.createDataFrame([(s, "E10", t, 1.5, 1.4, -0.1) for s, t in cuts],
                                      "s_id long, p_carburant string, p_maj timestamp_ntz, prev_prix double, p_prix double, "
                                      "delta double")
        got = {r.s_id: r.followed for r in geo.price_leaders(table, row_of_stations, hours=hours).collect()}
        assert got == {1: int(dt.timedelta(0) < gap <= dt.timedelta(hours=hours)), 2: 0}


def test_communes_without_a_station_in_reach_are_listed(spark, row_of_stations):
    prices = spark.createDataFrame([(1, "E10", 1.5), (2, "E10", 1.4), (3, "E10", 1.4), (4, "SP98", 1.9), (5, "E85", 0.9)],
                                   "s_id long, p_carburant string, p_prix double")
    communes = spark.createDataFrame(
        [("a", 45.0 + 4 / 111.2, 5.0), ("a", 46.9, 5.0), ("b", 48.0, 5.0), ("c", None, 5.0), (None, 45.0, 5.0)],
        "code_insee string, latitude_mairie double, longitude_mairie double")
    got = {(r.code_insee, r.p_carburant): (r.stations, r.s_id, r.distance_km and round(r.distance_km)) for r in
           geo.cheapest_near_commune(prices, row_of_stations, communes).collect()}
    assert got == {("a", "E10"): (3, 2, 4), ("a", "SP98"): (0, None, None), ("b", "E10"): (0, None, None),
                   ("b", "SP98"): (0, None, None)}
