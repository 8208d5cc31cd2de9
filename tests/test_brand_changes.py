"""Effects of brand changes against a day-by-day computation, on rows made up for the tests."""

import datetime as dt
import os
import random
from statistics import mean

import pytest

from pumpline.operators import brand_changes
from pumpline.schemas import LAKE_SCHEMA
from tests.test_lake_jobs import lake_row

SCRAPES = "Id_Pdv long, Nom_Station string, Marque string, Date_Scraping timestamp_ntz"
START, AS_OF = dt.datetime(2024, 6, 1), dt.date(2025, 1, 15)


def at(day, hour=0):
    return START + dt.timedelta(days=day, hours=hour)


def test_only_real_changes_of_brand_count(spark):
    rows = [(1, "A", "Elan", at(0)), (1, "A", " ELAN ", at(1)), (1, "A", "  ", at(2)), (1, "A", "Avia", at(3)),
            (1, "B", "Elan", at(3)), (1, "A", "Avia", at(4)), (1, "A", None, at(5)), (1, "A", "Elan", at(6)),
            (2, "A", "Café", at(0)), (2, "A", "Cafe\u0301", at(9)), (3, "A", "Avia", at(0))]
    got = brand_changes.brand_changes(spark.createDataFrame(rows, SCRAPES)).orderBy("changed_at").collect()
    # On day 3 the last scrape, by name, still says Elan.
    assert [(r.s_id, r.changed_at, r.old_marque, r.new_marque, r.last_seen) for r in got] == [
        (1, at(4), "Elan", "Avia", at(3).date()), (1, at(6), "Avia", "Elan", at(4).date())]


def test_effect_equals_a_computation_day_by_day(spark):
    rnd = random.Random(4)
    prices = sorted({(s, at(rnd.randrange(220), rnd.randrange(24)), rnd.randrange(120, 200) / 100)
                     for s in range(1, 7) for _ in range(12)})
    scrapes = [(s, "A", brand, at(day)) for s, brand, day in
               [(1, "Elan", 50), (1, "Avia", 90), (2, "Elan", 100), (2, "Avia", 100.5), (3, "Elan", 10), (3, "Avia", 222),
                (4, "Elan", 60), (4, "Elan", 90), (5, "Elan", -200), (5, "Avia", 90), (9, "Elan", 50), (9, "Avia", 90)]]
    got = {r.s_id: (r.relative_before, r.relative_after, r.effect) for r in brand_changes.brand_change_effect(
        spark.createDataFrame([lake_row(*p) for p in prices], LAKE_SCHEMA), spark.createDataFrame(scrapes, SCRAPES),
        AS_OF).collect()}

    def in_force(station, day):
        known = [(when, price) for s, when, price in prices if s == station and when.date() <= day]
        return max(known)[1] if known else None

    def relative(station, first):
        found = []
        for day in (first + dt.timedelta(days=i) for i in range(60)):
            own = in_force(station, day)
            if own is not None and day <= AS_OF:
                found.append(own / mean(p for p in (in_force(s, day) for s in range(1, 7)) if p is not None))
        return mean(found) if found else None

    want = {}
    for station, last, new in ((1, 50, 90), (2, 100, 100.5), (3, 10, 222), (5, -200, 90)):
        before, after = relative(station, at(last - 59).date()), relative(station, at(new).date())
        if before and after:
            want[station] = (before, after, after / before)
    assert got.keys() == want.keys() and {1, 2} <= got.keys() and 5 not in got
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_effects_over_all_tables(spark, data_root):
    rows = brand_changes.run_brand_change_effect(spark, os.path.join(data_root, "odd")).collect()
    assert len({(r.s_id, r.changed_at, r.p_carburant) for r in rows}) == len(rows)
