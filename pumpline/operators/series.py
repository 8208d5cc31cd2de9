"""Ordered per-key series without funnelling a hot key into one task.

A window over (station, fuel) ordered by time would send every row of a
station into one task; a station that floods the feed would then hold a
large share of the data in a single sort.  Instead each key's series is cut
into buckets (hours or days): the window runs per (key, bucket), and the first row of
each bucket takes its predecessor from a small per-(key, bucket) summary,
a partial aggregate that shuffles one row per (key, bucket) per task.  The
window and the join share the (key, bucket) partitioning, so the big side
is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: str, summary_source: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous
    row of the same key in ``order``; null on a key's first row.

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example the date of a timestamp that leads ``order``).  Rows that tie on
    every ``order`` column keep an arbitrary relative order.

    ``summary_source`` may name the rows ``df`` was derived from by removing
    duplicates; the per-bucket last rows are the same, and taking them from
    the source lets the summary aggregate map-side before its shuffle.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = df.select("*", F.row_number().over(w).alias("_pos"),
                      *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last = ((summary_source if summary_source is not None else df).groupBy(*keys, bucket)
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                *[F.col(c).alias(c) for c in carry])).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    before = last.select(*keys, bucket, F.lag("_last").over(wb).alias("_before"))
    joined = inner.join(before, [*keys, bucket], "left")
    prev = [F.when(F.col("_pos") == 1, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}"))
            .alias(f"prev_{c}") for c in carry]
    return joined.select(*df.columns, *prev)


def distinct_by_series(df: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Distinct rows, hash-partitioned by (key, bucket).

    Identical rows share their key and bucket, so one shuffle on
    (key, bucket) serves both the de-duplication and a later window or
    join on (key, bucket)."""
    return df.repartition(*keys, bucket).distinct()


def hour_bucket(ts: str = "p_maj"):
    """Bucket of an update time: its hour.  A station flooding the feed on
    one day is still spread over many (key, bucket) groups."""
    return F.date_trunc("hour", F.col(ts))
