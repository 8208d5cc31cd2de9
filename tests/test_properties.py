"""Properties over generated rows: order independence and date comparisons.

Rows, pages and files built here are made up for the tests."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pumpline.operators import dashboard, stations
from pumpline.schemas import LAKE_SCHEMA

AS_OF = dt.date(2024, 1, 30)
BASE = dt.datetime(2024, 1, 1)


def lake_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = BASE + dt.timedelta(minutes=rnd.choice([0, 30, 60, 600]) + 1440 * rnd.randrange(25))
        rows.append((rnd.randrange(4), 45.0, 5.0, "01000", "R", "a", "b", 1, rnd.choice(["E10", "SP98"]),
                     rnd.choice([1.5, 1.6, 1.7]), ts, ts.date(), ts.year, ts.month, ts.day))
    return rows


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 60))
def test_latest_price_is_unique_and_order_free(spark, seed, n):
    rows = lake_rows(seed, n)
    expected = {}
    for r in rows:
        key = (r[0], r[8])
        if key not in expected or (r[10], r[9]) > expected[key]:
            expected[key] = (r[10], r[9])
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, LAKE_SCHEMA).repartition(3)
        got = dashboard.latest_price(df, AS_OF).collect()
        assert len(got) == len({(r.s_id, r.p_carburant) for r in got})
        assert {(r.s_id, r.p_carburant): r.p_prix for r in got} == {k: v[1] for k, v in expected.items()}


def test_unseen_ids_compare_real_dates(spark):
    # Last scrape on 28 January; a new station priced on 3 February is selected.
    ts = dt.datetime(2024, 2, 3, 8)
    lake = spark.createDataFrame([(9, 45.0, 5.0, "01000", "R", "a", "b", 1, "E10", 1.5, ts, ts.date(), 2024, 2, 3)],
                                 LAKE_SCHEMA)
    info = spark.createDataFrame([(1, "A", "B", dt.datetime(2024, 1, 28, 9))],
                                 "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz")
    since = stations.last_scrape_date(info).first()[0]
    assert [r.s_id for r in stations.unseen_station_ids(lake, info, since).collect()] == [9]
