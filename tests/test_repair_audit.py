"""Missing days, refresh audits and station records; all rows and archives are made up for the tests."""

import datetime as dt
import io
import zipfile

from pumpline.operators.station_master import station_master
from pumpline.plans.audit import audit_refresh
from pumpline.plans.repair import repair_missing_days
from pumpline.schemas import LAKE_SCHEMA
from pumpline.sources.lake import read_lake, write_day_partitions
from tests.test_lake_jobs import lake_row, multiset


def archive(day, *prices, station="7"):
    body = io.BytesIO()
    elements = "".join(f'<prix nom="Gazole" id="1" maj="{maj}" valeur="{value}"/>' for maj, value in prices)
    with zipfile.ZipFile(body, "w") as out:
        out.writestr("feed.xml", f'<pdv_liste><pdv id="{station}" latitude="4500000" longitude="500000" cp="01000" pop="R">'
                                 f"<adresse>a</adresse><ville>b</ville>{elements}</pdv></pdv_liste>" if prices else "<none/>")
    return dt.date(2025, 1, day), 200, body.getvalue()


def test_missing_days_are_loaded_once(spark, scratch):
    root, rejects = f"{scratch}/lake", f"{scratch}/rejects"
    old = [lake_row(1, dt.datetime(2025, 1, d, 6)) for d in (1, 5, 9)]
    write_day_partitions(spark.createDataFrame(old, LAKE_SCHEMA), root)
    good = ("2025-01-02T08:00:00", "1.5")
    bodies = [archive(2, good, good, ("2025-01-01T08:00:00", "1.4"), ("2025-01-02T09:00:00", "dear"), ("soon", "1.6")),
              archive(2, ("2025-01-02 10:00:00", "1.7"), station="8"), archive(3), archive(5, ("2025-01-05T08:00:00", "1.8")),
              archive(4, ("2025-01-04T08:00:00", "1.8"), station="x"), (dt.date(2025, 1, 6), 200, b"no archive"),
              (dt.date(2025, 1, 7), 404, None)]
    archives = spark.createDataFrame([(i, d, f"u{i}", s, b) for i, (d, s, b) in enumerate(bodies)],
                                     "archive_id long, feed_date date, url string, status int, body binary")
    found = {r.day.day: (r.archives, r.updates, r.stations)
             for r in repair_missing_days(spark, archives, root, rejects, dt.date(2025, 1, 9)).collect()}
    assert found == {2: (2, 3, 2), 3: (1, 0, 0), 4: (1, 0, 0), 6: (0, 0, 0), 7: (0, 0, 0), 8: (0, 0, 0)}
    assert sorted(r.reason for r in spark.read.parquet(rejects).collect()) == ["bad_price", "bad_station_id", "bad_time"]
    lake = multiset(read_lake(spark, root))
    assert sorted((r[0], r[10].day) for r in lake) == [(1, 1), (1, 5), (1, 9), (7, 2), (7, 2), (8, 2)]
    again = repair_missing_days(spark, archives, root, rejects, dt.date(2025, 1, 9)).collect()
    assert {r.day.day for r in again} == {3, 4, 6, 7, 8} and multiset(read_lake(spark, root)) == lake


def test_audit_keeps_every_removed_copy(spark, scratch):
    one, two, three = (lake_row(s, dt.datetime(2025, 1, 2, 6)) for s in (1, 2, 3))
    same = lake_row(1, dt.datetime(2025, 1, 1, 6))
    before, after = (spark.createDataFrame(r, LAKE_SCHEMA) for r in ([same, one, one, one, two], [one, three, same]))
    got = {r.day.day: tuple(r)[1:] for r in audit_refresh(before, after, f"{scratch}/removed").collect()}
    assert got == {1: (1, 1, 1, 0, 0, 0), 2: (4, 2, 1, 3, 1, 1)}
    assert multiset(spark.read.parquet(f"{scratch}/removed")) == sorted([one, one, two])


def test_station_record_skips_blank_values(spark):
    def row(hour, town, code):
        filled = list(lake_row(1, dt.datetime(2025, 1, 1, hour)))
        filled[3], filled[6] = code, town
        return tuple(filled)
    lake = spark.createDataFrame([row(1, "Old", "01000"), row(2, "Bourg ", None), row(2, "Cote", " "), row(3, " ", "")],
                                 LAKE_SCHEMA)
    info = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "Pump", "N/A"), (1, dt.datetime(2025, 1, 2), "N/A", " ")],
                                 "Id_Pdv long, Date_Scraping timestamp_ntz, Nom_Station string, Marque string")
    communes = spark.createDataFrame([("01000", "BOURG", "01053")], "code_postal string, nom_standard string, code_insee string")
    r, = station_master(lake, info, communes).collect()
    assert (r.cp, r.ville, r.nom, r.marque, r.code_insee) == ("01000", "Bourg ", "Pump", "N/A", "01053")
