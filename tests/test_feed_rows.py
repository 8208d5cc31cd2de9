"""Feed rows to lake rows on small hand-built feeds, including odd elements.

Rows, pages and files built here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from pumpline.functions.display import format_price
from pumpline.functions.places import dep_code
from pumpline.operators import feed_rows as fr
from pumpline.schemas import FEED_SCHEMA

D = dt.date(2024, 1, 2)


def P(nom, pid, maj, val):
    return Row(_nom=nom, _id=pid, _maj=maj, _valeur=val)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def sample_feed(spark):
    # The three stations of a small made-up feed.
    return feed(spark, [
        (D, "u", "1000001", "4620100", "519800", "01000", "R", ["1 rue de l'Été"], ["Ville-A"],
         [P("Gazole", "4", "2024-01-02T07:00:00", "1.799"), P("Gazole", "4", "2024-01-02 18:30:00", "1.759"),
          P("E10", "1", "2024-01-01T09:00:00", "1.850"), P("E85", "2", "2024-01-02T07:00:00", ""),
          P(None, None, None, None)]),
        (D, "u", "1000002", "4839000", "-448600", "29200", "A", [], [""],
         [P("SP98", None, "2024-01-02T12:00:00", "1.999")]),
        (D, "u", "1000003", "", "", "75001", "R", None, None, None),
    ])


def test_flatten_complete_and_admit_counts(spark):
    f = sample_feed(spark)
    flat = fr.flatten_prices(f)
    assert flat.count() == 6
    complete = fr.drop_incomplete_prices(flat)
    assert complete.count() == 4
    admitted = fr.admit_by_feed_date(complete).collect()
    assert sorted(r.p_valeur for r in admitted) == ["1.759", "1.799", "1.999"]
    sp98 = [r for r in admitted if r.p_nom == "SP98"][0]
    assert sp98.p_id is None and sp98.s_adresse is None and sp98.s_ville is None


def test_cast_types_and_scaling(spark):
    rows = fr.feed_to_lake_rows(sample_feed(spark)).orderBy("p_maj").collect()
    first = rows[0]
    assert first.s_id == 1000001 and first.s_latitude == pytest.approx(46.201)
    assert first.s_longitude == pytest.approx(5.198) and first.s_cp == "01000"
    assert first.p_maj == dt.datetime(2024, 1, 2, 7) and (first.year, first.month, first.day) == (2024, 1, 2)
    assert rows[1].p_maj == dt.datetime(2024, 1, 2, 12)


def test_zero_price_and_blank_fuel_id_pass_completeness(spark):
    f = feed(spark, [(D, "u", "7", "1", "1", "01000", "R", ["a"], ["b"],
                      [P("Gazole", "", "2024-01-02T07:00:00", "0"), P("  ", None, "2024-01-02T07:00:00", "1.5")])])
    assert fr.drop_incomplete_prices(fr.flatten_prices(f)).count() == 2


def test_strict_cast_fails_on_admitted_bad_value_and_permissive_gives_null(spark):
    f = feed(spark, [(D, "u", "7", "", "100", "01000", "R", ["a"], ["b"],
                      [P("Gazole", "1", "2024-01-02T07:00:00", "1,789")])])
    with pytest.raises(PySparkException):
        fr.feed_to_lake_rows(f, strict=True).collect()
    row = fr.feed_to_lake_rows(f, strict=False).collect()[0]
    assert row.p_prix is None and row.s_latitude is None and row.s_longitude == pytest.approx(0.001)


def test_late_malformed_rows_are_dropped_without_error(spark):
    f = feed(spark, [(D, "u", "7", "x", "100", "01000", "R", ["a"], ["b"],
                      [P("Gazole", "z", "2023-12-30T07:00:00", "1,789")])])
    assert fr.feed_to_lake_rows(f, strict=True).count() == 0


def test_quarantine_reason_order(spark):
    f = feed(spark, [(D, "u", "7", "x", "1", "01000", "R", [], [], [
        P("A", "1", "2024-01-02", "1.5"),            # bad time
        P("B", "1", "2024-01-02T07:00:00", " 1.5"),  # surrounding space
        P("C", "q", "2024-01-02T07:00:00", "1.5"),   # bad fuel id, but coordinates also bad
        P("D", None, "2024-01-02T07:00:00", "1.5"),  # only coordinates bad
    ])])
    got = {r.p_nom: r.reason for r in fr.quarantine_bad_prices(fr.drop_incomplete_prices(fr.flatten_prices(f))).collect()}
    assert got == {"A": "bad_time", "B": "bad_price", "C": "bad_fuel_id", "D": "bad_coordinates"}


def test_feed_quality_law(spark):
    rep = fr.feed_quality_report(sample_feed(spark)).collect()[0]
    assert rep.elements == rep.incomplete + rep.late + rep.admitted
    assert (rep.stations, rep.elements, rep.incomplete, rep.late, rep.admitted, rep.empty_stations) == (3, 6, 2, 1, 3, 1)


def test_format_price_rounding(spark):
    df = spark.createDataFrame([(1.745,), (1.125,), (1799.0,), (0.0,), (None,)], "p double")
    got = [r[0] for r in df.select(format_price("p")).collect()]
    assert got == ["1.75€", "1.13€", "1,799.00€", "0.00€", None]


def test_dep_code_corsica(spark):
    df = spark.createDataFrame([("20090",), ("20200",), ("01000",), ("97400",)], "cp string")
    assert [r[0] for r in df.select(dep_code("cp")).collect()] == ["2A", "2B", "01", "97"]


def test_load_with_quarantine_splits_good_and_bad(spark, tmp_path):
    from pumpline.plans.ingest import load_with_quarantine
    from pumpline.sources.lake import read_lake
    f = feed(spark, [(D, "u", "7", "1", "1", "01000", "R", ["a"], ["b"], [
        P("Gazole", "1", "2024-01-02T07:00:00", "1.5"),
        P("E10", "1", "2024-01-02T08:00:00", "1,5"),      # bad price, admitted date
        P("SP98", "1", "2024-01-01T08:00:00", "1.9"),     # good but late
    ])])
    load_with_quarantine(spark, f, f"{tmp_path}/lake", f"{tmp_path}/q")
    assert [r.p_carburant for r in read_lake(spark, f"{tmp_path}/lake").collect()] == ["Gazole"]
    assert [(r.p_nom, r.reason) for r in spark.read.parquet(f"{tmp_path}/q").collect()] == [("E10", "bad_price")]
