"""Lake jobs on small built inputs: sinks, resume rules, restarts, compaction,
reference loads and the archive/XML path.

Rows, pages and files built here are made up for the tests."""

import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import quoteattr, escape

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from pumpline.plans.compaction import compact_lake, months_to_compact
from pumpline.plans.ingest import daily_manifest, feeds_from_table, refresh_daily, resume_date, yearly_manifest
from pumpline.plans.reference_data import load_communes, refresh_quotes
from pumpline.schemas import FEED_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA
from pumpline.sources.archives import unzip_first_member
from pumpline.sources.feeds import scan_station_xml
from pumpline.sources.lake import read_lake, read_or_empty, write_day_partitions

AS_OF = dt.date(2025, 1, 10)


def lake_row(sid, ts, price=1.5):
    return (sid, 45.0, 5.0, "01000", "R", "a", "b", 1, "Gazole", price, ts, ts.date(),
            ts.year, ts.month, ts.day)


def multiset(df):
    return sorted(tuple(r) for r in df.select(*LAKE_COLUMNS).collect())


def P(nom, maj, val, pid="1"):
    return Row(_nom=nom, _id=pid, _maj=maj, _valeur=val)


def test_day_sink_pads_folders_and_keeps_other_days(spark, scratch):
    root = f"{scratch}/lake"
    old = spark.createDataFrame([lake_row(1, dt.datetime(2025, 1, 5, 8)), lake_row(2, dt.datetime(2025, 1, 6, 8))],
                                LAKE_SCHEMA)
    write_day_partitions(old, root)
    assert sorted(os.listdir(f"{root}/year=2025")) == ["month=01"]
    assert "day=05" in os.listdir(f"{root}/year=2025/month=01")
    new = spark.createDataFrame([lake_row(3, dt.datetime(2025, 1, 6, 9)), lake_row(3, dt.datetime(2025, 1, 6, 9))],
                                LAKE_SCHEMA)
    write_day_partitions(new, root)
    got = multiset(read_lake(spark, root))
    assert [r[0] for r in got] == [1, 3, 3]
    assert read_lake(spark, root).schema["month"].dataType.simpleString() == "bigint"


def test_resume_ignores_future_days_and_manifest_bounds(spark, scratch):
    lake = spark.createDataFrame([lake_row(1, dt.datetime(2025, 1, 9, 8)), lake_row(1, dt.datetime(2025, 1, 20, 8))],
                                 LAKE_SCHEMA)
    latest = resume_date(lake, AS_OF)
    assert latest == dt.date(2025, 1, 9)
    m = daily_manifest(spark, latest, AS_OF, "B").orderBy("feed_date").collect()
    assert [r.feed_date.day for r in m] == [8, 9, 10]
    assert m[-1].url == "B/instantane" and m[0].url == "B/jour/20250108"
    assert daily_manifest(spark, None, AS_OF).count() == 0
    assert daily_manifest(spark, dt.date(2025, 1, 12), AS_OF).count() == 0
    assert [r.url for r in yearly_manifest(spark, 2022, dt.date(2024, 3, 1), "B").orderBy("url").collect()] == \
        ["B/annee/2022", "B/annee/2023", "B/annee/2024"]
    assert yearly_manifest(spark, 2026, AS_OF).count() == 0


def _feeds(spark, bad_value=False):
    # Two made-up daily feeds; an update dated 10 Jan appears in both feeds.
    val = "1,5" if bad_value else "1.5"
    return spark.createDataFrame([
        (dt.date(2025, 1, 9), "u9", "1", "1", "1", "01000", "R", ["a"], ["b"],
         [P("Gazole", "2025-01-09T08:00:00", "1.6"), P("E10", "2025-01-08T08:00:00", "1.7"),
          P("SP95", "2025-01-10T07:00:00", "1.8")]),
        (dt.date(2025, 1, 10), "u10", "1", "1", "1", "01000", "R", ["a"], ["b"],
         [P("Gazole", "2025-01-09T08:00:00", "1.6"), P("SP98", "2025-01-10T08:00:00", val),
         P("SP95", "2025-01-10T07:00:00", "1.8")]),
    ], FEED_SCHEMA)


def test_refresh_empty_lake_writes_nothing(spark, scratch):
    root = f"{scratch}/lake"
    assert refresh_daily(spark, root, feeds_from_table(_feeds(spark)), AS_OF) is False
    assert not os.path.exists(root)


def test_refresh_replaces_touched_days_and_rerun_is_idempotent(spark, scratch):
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame(
        [lake_row(5, dt.datetime(2025, 1, 9, 6)), lake_row(5, dt.datetime(2025, 1, 1, 6))], LAKE_SCHEMA), root)
    load = feeds_from_table(_feeds(spark))
    refresh_daily(spark, root, load, AS_OF)
    once = multiset(read_lake(spark, root))
    # Day 9 holds only the new 9 Jan row (late copies drop), the 10 Jan update
    # carried by both feeds is stored twice, and 1 Jan is untouched.
    assert [(r[0], r[8], r[11].day) for r in once] == [(1, "Gazole", 9), (1, "SP95", 10), (1, "SP95", 10),
                                                       (1, "SP98", 10), (5, "Gazole", 1)]
    refresh_daily(spark, root, load, AS_OF)
    assert multiset(read_lake(spark, root)) == once


def test_stopped_run_leaves_whole_days_then_full_run_matches(spark, scratch):
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame([lake_row(5, dt.datetime(2025, 1, 9, 6))], LAKE_SCHEMA), root)
    before = multiset(read_lake(spark, root))
    with pytest.raises(PySparkException):
        refresh_daily(spark, root, feeds_from_table(_feeds(spark, bad_value=True)), AS_OF)
    assert multiset(read_lake(spark, root)) == before
    refresh_daily(spark, root, feeds_from_table(_feeds(spark)), AS_OF)
    ref = f"{scratch}/ref"
    write_day_partitions(spark.createDataFrame([lake_row(5, dt.datetime(2025, 1, 9, 6))], LAKE_SCHEMA), ref)
    refresh_daily(spark, ref, feeds_from_table(_feeds(spark)), AS_OF)
    assert multiset(read_lake(spark, root)) == multiset(read_lake(spark, ref))


def test_months_to_compact_and_compaction_preserves_rows(spark, scratch):
    rows = [lake_row(i, dt.datetime(2024, m, 3, 8)) for m in range(1, 6) for i in (1, 1, 2)]
    day_root, month_root = f"{scratch}/d", f"{scratch}/m"
    write_day_partitions(spark.createDataFrame(rows, LAKE_SCHEMA), day_root)
    day = read_lake(spark, day_root)
    month_tier = day.where(F.col("month") != 2)
    picked = sorted(tuple(r) for r in months_to_compact(day, month_tier).collect())
    assert picked == [(2024, 2), (2024, 4), (2024, 5)]
    forced = sorted(tuple(r) for r in months_to_compact(day, month_tier, force=[(2024, 1), (2023, 12)]).collect())
    assert forced == [(2024, 1), (2024, 2), (2024, 4), (2024, 5)]
    assert compact_lake(spark, day_root, month_root) == [(2024, m) for m in range(1, 6)]
    assert multiset(read_lake(spark, month_root)) == multiset(day)
    assert os.path.isdir(f"{month_root}/year=2024/month=01")


def test_unreadable_table_is_not_empty(spark, scratch):
    path = f"{scratch}/info"
    os.makedirs(path)
    # A deliberately corrupted table file, made up for the test.
    with open(f"{path}/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet at all")
    with pytest.raises(Exception):
        read_or_empty(spark, path, LAKE_SCHEMA).collect()
    assert read_or_empty(spark, f"{scratch}/missing", LAKE_SCHEMA).count() == 0


def test_communes_load_once_and_quotes_keep_old_when_empty(spark, scratch):
    lines = spark.createDataFrame([
        (1, "code_insee,nom_standard,code_postal,dep_code,dep_nom,reg_nom,population,superficie_hectare,"
            "superficie_km2,densite,altitude_moyenne,altitude_minimale,altitude_maximale,latitude_mairie,"
            "longitude_mairie,latitude_centre,longitude_centre"),
        (2, '01001,"Ville, ""Haute""",01400,01,Ain,ARA,,1.0,2,3,4,5,6,7,8,9,10'),
        (3, '2A004,Ajaccio,20000,2A,Corse-du-Sud,Corse,70000,1,2,3,4,5,6,7,8,9,10'),
        (4, ""),
    ], "line_no long, line string")
    target = f"{scratch}/communes"
    got = sorted(load_communes(spark, lines, target).collect(), key=lambda r: r.code_insee)
    assert got[0].nom_standard == 'Ville, "Haute"' and got[0].population is None and got[0].code_postal == "01400"
    assert got[1].code_insee == "2A004" and got[1].population == 70000.0
    assert load_communes(spark, None, target).count() == 2
    wide = spark.createDataFrame([(dt.datetime(2025, 1, 6), 80.0, 81.0, 79.0, 80.5, 100.0)],
                                 "date timestamp_ntz, close_bz_f double, high_bz_f double, low_bz_f double, "
                                 "open_bz_f double, volume_bz_f double")
    qpath = f"{scratch}/quotes"
    assert refresh_quotes(spark, wide, qpath, AS_OF).count() == 1
    empty = wide.where(F.lit(False))
    assert refresh_quotes(spark, empty, qpath, AS_OF).count() == 1


def _render_xml(stations):
    out = ['<?xml version="1.0" encoding="ISO-8859-1"?>', "<pdv_liste>"]
    for sid, cp, adresse, prices in stations:
        out.append(f'<pdv id="{sid}" latitude="4620100" longitude="519800" cp="{cp}" pop="R">')
        out.append(f"<adresse>{escape(adresse)}</adresse><horaires><jour id=\"1\"/></horaires>")
        for nom, maj, val in prices:
            out.append(f"<prix nom={quoteattr(nom)} id=\"1\" maj=\"{maj}\" valeur=\"{val}\"/>")
        out.append("</pdv>")
    out.append("</pdv_liste>")
    return "\n".join(out)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text.encode("latin-1", "xmlcharrefreplace"))
    return buf.getvalue()


def test_archives_round_trip_through_xml_scan(spark, scratch):
    stations = [(1, "01000", " 1 rue de l'Été & fils ", [("Gazole", "2025-01-09T08:00:00", "1.6")]),
                (2, "20090", "Route ⛽", [("E10", "2025-01-09 09:00:00", "1.7"), ("SP98", "", "")])]
    good = _zip([("feed.xml", _render_xml(stations)), ("other.xml", "<x/>")])
    # Made up for the test: one good two-member archive, a truncated copy, a 404 and a 503.
    archives = spark.createDataFrame([
        (1, dt.date(2025, 1, 9), "u1", 200, good),
        (2, dt.date(2025, 1, 9), "u2", 200, good[: len(good) // 2]),
        (3, dt.date(2025, 1, 9), "u3", 404, b"not found"),
        (4, dt.date(2025, 1, 9), "u4", 503, None),
    ], "archive_id long, feed_date date, url string, status int, body binary")
    unzipped = unzip_first_member(archives)
    rows = unzipped.collect()
    assert [(r.archive_id, r.member_name) for r in rows] == [(1, "feed.xml")]
    assert "&#9981;" in rows[0].xml
    scanned = sorted(scan_station_xml(unzipped, f"{scratch}/xml").collect(), key=lambda r: r._id)
    assert [r._id for r in scanned] == ["1", "2"]
    assert scanned[0].adresse == [" 1 rue de l'Été & fils "] and scanned[0]._cp == "01000"
    assert scanned[1].adresse == ["Route ⛽"]
    assert [p._nom for p in scanned[1].prix] == ["E10", "SP98"] and scanned[1].prix[1]._valeur == ""


def test_chunked_unzip_scans_like_whole_documents(spark, scratch):
    from pumpline.sources.archives import unzip_in_chunks
    stations = [(i, "01000", f"{i} rue", [("Gazole", "2025-01-09T08:00:00", "1.6")]) for i in range(50)]
    body = _zip([("feed.xml", _render_xml(stations))])
    # Made up for the test: a good archive and a truncated one.
    archives = spark.createDataFrame([(1, dt.date(2025, 1, 9), "u1", 200, body),
                                      (2, dt.date(2025, 1, 9), "u2", 200, body[:40])],
                                     "archive_id long, feed_date date, url string, status int, body binary")
    chunks = unzip_in_chunks(archives, chunk_chars=300)
    assert chunks.where("archive_id = 1").count() > 5 and chunks.where("archive_id = 2").count() == 0
    whole = scan_station_xml(unzip_first_member(archives), f"{scratch}/a")
    parts = scan_station_xml(chunks, f"{scratch}/b")
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_daily_refresh_through_a_transport(spark, scratch):
    from pumpline.plans.ingest import feeds_from_server
    from pumpline.sources.archives import HttpTransport
    # Feed files made up for the test, served through file: URLs.
    os.makedirs(f"{scratch}/feeds/jour")
    day9 = [(1, "01000", "a", [("Gazole", "2025-01-09T08:00:00", "1.6"), ("E10", "2025-01-07T08:00:00", "1.7")])]
    now = [(1, "01000", "a", [("SP98", "2025-01-10T08:00:00", "1.9")]), (2, "20090", "b", [])]
    with open(f"{scratch}/feeds/jour/20250109", "wb") as fh:
        fh.write(_zip([("a.xml", _render_xml(day9))]))
    with open(f"{scratch}/feeds/instantane", "wb") as fh:
        fh.write(_zip([("b.xml", _render_xml(now))]))
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame([lake_row(7, dt.datetime(2025, 1, 9, 6))], LAKE_SCHEMA), root)
    refresh_daily(spark, root, feeds_from_server(spark, HttpTransport(timeout=5), concurrency=2), AS_OF,
                  base_url=f"file://{scratch}/feeds")
    got = [(r.s_id, r.p_carburant, r.p_maj_date.day, r.s_cp) for r in read_lake(spark, root).orderBy("p_maj").collect()]
    assert got == [(1, "Gazole", 9, "01000"), (1, "SP98", 10, "01000")]


def test_station_info_refresh_through_a_transport(spark, scratch):
    from pumpline.plans.enrich import pages_from_server, read_station_info, refresh_station_info
    from pumpline.sources.archives import HttpTransport
    # A station page made up for the test, served through a file: URL.
    os.makedirs(f"{scratch}/station")
    with open(f"{scratch}/station/2", "w") as fh:
        fh.write('<p class="fr-h2">Relais B</p><p><strong>Marque</strong> : Beta</p>')
    lake = spark.createDataFrame([lake_row(1, dt.datetime(2025, 1, 9, 6)), lake_row(2, dt.datetime(2025, 1, 9, 6)),
                                  lake_row(3, dt.datetime(2025, 1, 9, 6))], LAKE_SCHEMA)
    info_path = f"{scratch}/info"
    spark.createDataFrame([(1, "A", "Alpha", dt.datetime(2025, 1, 8, 3))],
                          "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz") \
        .write.parquet(info_path)
    fetch = pages_from_server(spark, HttpTransport(timeout=10), f"file://{scratch}/station/{{id}}", 2)
    assert refresh_station_info(spark, lake, info_path, fetch, dt.datetime(2025, 1, 15, 6)) == 2
    rows = sorted(tuple(r) for r in read_station_info(spark, info_path).collect())
    assert rows == [(1, "A", "Alpha", dt.datetime(2025, 1, 8, 3)), (2, "Relais B", "Beta", dt.datetime(2025, 1, 15, 6))]
    # Station 3 had no page; it is retried only once priced on or after the last scrape date.
    assert refresh_station_info(spark, lake, info_path, fetch, dt.datetime(2025, 1, 16, 6)) == 0
    later = lake.union(spark.createDataFrame([lake_row(3, dt.datetime(2025, 1, 15, 9))], LAKE_SCHEMA))
    assert refresh_station_info(spark, later, info_path, fetch, dt.datetime(2025, 1, 16, 6)) == 1
    assert read_station_info(spark, info_path).count() == 2


def test_nightly_run_stops_at_the_first_failure(spark, scratch):
    from pumpline.plans.enrich import pages_from_answers
    from pumpline.plans.nightly import LakeLayout, nightly_run
    layout = LakeLayout(f"{scratch}/night")
    write_day_partitions(spark.createDataFrame([lake_row(5, dt.datetime(2025, 1, 9, 6))], LAKE_SCHEMA),
                         layout.daily_prices)
    wide = spark.createDataFrame([(dt.datetime(2025, 1, 6), 80.0, 81.0, 79.0, 80.5, 100.0)],
                                 "date timestamp_ntz, close_bz_f double, high_bz_f double, low_bz_f double, "
                                 "open_bz_f double, volume_bz_f double")
    lines = spark.createDataFrame([(1, "code_insee,nom_standard"), (2, "01001,A")], "line_no long, line string")
    pages = spark.createDataFrame([], "s_id long, status int, html string, fetched_at timestamp_ntz")
    with pytest.raises(PySparkException):
        nightly_run(spark, layout, feeds_from_table(_feeds(spark, bad_value=True)), wide, lines,
                    pages_from_answers(pages), AS_OF)
    assert not os.path.exists(layout.quotes) and not os.path.exists(layout.monthly_prices)


def test_commune_csv_file_reads_like_the_line_table(spark, scratch):
    from pumpline.sources.communes import parse_csv_lines, read_csv_file
    # A small made-up commune file: a quoted comma, a doubled quote, an empty number, leading zeros.
    header = ("code_insee,nom_standard,code_postal,dep_code,dep_nom,reg_nom,population,superficie_hectare,"
              "superficie_km2,densite,altitude_moyenne,altitude_minimale,altitude_maximale,latitude_mairie,"
              "longitude_mairie,latitude_centre,longitude_centre")
    body = ['01001,"Ville, ""Haute""",01400,01,Ain,ARA,,1.0,2,3,4,5,6,7,8,9,10',
            '2A004,Ajaccio,20000,2A,Corse-du-Sud,Corse,70000,1,2,3,4,5,6,7,8,9,10']
    with open(f"{scratch}/communes.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join([header] + body) + "\n")
    from_file = sorted(map(tuple, read_csv_file(spark, f"{scratch}/communes.csv").collect()), key=str)
    lines = spark.createDataFrame(list(enumerate([header] + body, start=1)), "line_no long, line string")
    from_lines = sorted(map(tuple, parse_csv_lines(lines).collect()), key=str)
    assert from_file == from_lines
    assert from_file[0][:3] == ("01001", 'Ville, "Haute"', "01400") and from_file[0][6] is None


def test_partition_paths_parse_back_to_their_day(spark, scratch, data_root):
    from pumpline.functions.dates import parse_partition_path
    from pumpline.operators.analytics import lake_days
    lake = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_lake.parquet"))
    days = lake_days(lake)
    assert days.where(parse_partition_path("path") != F.col("day_date")).count() == 0
    assert days.agg(F.sum("rows")).first()[0] == lake.count()
    root = f"{scratch}/lake"
    write_day_partitions(spark.createDataFrame([lake_row(1, dt.datetime(2025, 3, 7, 8))], LAKE_SCHEMA), root)
    stored = spark.read.parquet(root).select(parse_partition_path(F.input_file_name()).alias("d")).first().d
    assert stored == dt.date(2025, 3, 7)


def test_nightly_run_on_an_empty_lake_reports_zero_rows(spark, scratch):
    from pumpline.plans.enrich import pages_from_answers
    from pumpline.plans.nightly import LakeLayout, nightly_run
    layout = LakeLayout(f"{scratch}/night")
    wide = spark.createDataFrame([(dt.datetime(2025, 1, 6), 80.0, 81.0, 79.0, 80.5, 100.0)],
                                 "date timestamp_ntz, close_bz_f double, high_bz_f double, low_bz_f double, "
                                 "open_bz_f double, volume_bz_f double")
    lines = spark.createDataFrame([(1, "code_insee,nom_standard"), (2, "01001,A")], "line_no long, line string")
    pages = spark.createDataFrame([], "s_id long, status int, html string, fetched_at timestamp_ntz")
    sizes = {r.table_name: r.rows for r in nightly_run(
        spark, layout, feeds_from_table(_feeds(spark)), wide, lines, pages_from_answers(pages), AS_OF).collect()}
    assert sizes == {"daily_prices": 0, "monthly_prices": 0, "quotes": 1, "communes": 1, "station_info": 0}
