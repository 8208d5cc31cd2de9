"""Search, paging, gap filling and the January month window.

Rows, pages and files built here are made up for the tests."""

import datetime as dt

from pumpline.operators.dashboard import (fill_series_gaps, page_rows, recent_months_window, search_rows)


def test_recent_months_window():
    assert recent_months_window(dt.date(2024, 3, 20)) == dt.date(2024, 3, 1)
    assert recent_months_window(dt.date(2024, 3, 2)) == dt.date(2024, 2, 1)
    assert recent_months_window(dt.date(2024, 1, 2)) == dt.date(2023, 12, 1)


def test_fill_gaps_interpolates_inside_only(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "E10", 1.0), (dt.date(2024, 1, 4), "E10", 2.5),
                                (dt.date(2024, 1, 2), "SP98", 3.0)],
                               "p_maj_date date, p_carburant string, prix double")
    got = sorted((r.p_carburant, r.p_maj_date.day, r.prix, r.is_filled) for r in fill_series_gaps(df).collect())
    assert got == [("E10", 1, 1.0, False), ("E10", 2, 1.5, True), ("E10", 3, 2.0, True), ("E10", 4, 2.5, False),
                   ("SP98", 2, 3.0, False)]


def test_search_and_pages(spark):
    df = spark.createDataFrame([(i, f"Relais {'NORD' if i % 3 == 0 else 'sud'}", None) for i in range(1, 61)],
                               "id long, nom string, ville string")
    assert search_rows(df, "nord").count() == 20
    page = page_rows(df, ["id"], page=3, size=25).collect()
    assert [r.id for r in page] == list(range(51, 61)) and page[0].row_number == 51
