"""Run settings shared by the jobs.

``as_of`` replaces every clock read: all date windows, resume points and
scrape stamps derive from it, so a run is reproducible.  The defaults below
describe the snapshot of tables the library ships its examples against; a
scheduled run passes its own date, or sets the Spark conf ``pumpline.asOf``
(and ``pumpline.runTime`` for the scrape stamp).
"""

from __future__ import annotations

import datetime as dt

# Snapshot date of the example tables, and the time of day the nightly run starts.
SNAPSHOT_AS_OF = dt.date(2025, 1, 15)
NIGHTLY_START = dt.time(6, 0)

# Feed server: base address, then the paths of the daily files (followed by
# the date as YYYYMMDD), of the live snapshot, and of the yearly archives
# (followed by the year).
FEED_BASE_URL = "https://feeds.example.org/opendata"
DAILY_FEED_PATH = "/jour/"
LIVE_FEED_PATH = "/instantane"
YEARLY_FEED_PATH = "/annee/"

# Fuels shown as columns of the price table, in display order.
DISPLAYED_FUELS = ["E10", "E85", "GPLc", "Gazole", "SP95", "SP98"]

# Prices outside this band (euro per litre) cannot be real pump prices.
PLAUSIBLE_MIN = 0.3
PLAUSIBLE_MAX = 4.0

# Ticker kept by the quote job and its history length.
QUOTE_TICKERS = ["BZ=F"]
QUOTE_HISTORY_MONTHS = 60


def _parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_as_of(spark=None, as_of=None) -> dt.date:
    """Explicit value first, then the ``pumpline.asOf`` conf, then the snapshot date."""
    if as_of is not None:
        return _parse_date(as_of)
    if spark is not None:
        conf = spark.conf.get("pumpline.asOf", None)
        if conf:
            return _parse_date(conf)
    return SNAPSHOT_AS_OF


def resolve_run_time(spark=None, run_time=None, as_of=None) -> dt.datetime:
    """Explicit value first, then the ``pumpline.runTime`` conf, then 06:00 on the run's date."""
    if run_time is not None:
        if isinstance(run_time, dt.datetime):
            return run_time
        return dt.datetime.fromisoformat(str(run_time))
    if spark is not None:
        conf = spark.conf.get("pumpline.runTime", None)
        if conf:
            return dt.datetime.fromisoformat(conf)
    return dt.datetime.combine(resolve_as_of(spark, as_of), NIGHTLY_START)
