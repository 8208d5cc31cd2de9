"""Day partition folder names of the lake, both ways."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_path(year, month, day) -> Column:
    """``year=YYYY/month=MM/day=DD`` with zero-padded month and day."""
    return F.concat(
        F.lit("year="), _col(year).cast("string"),
        F.lit("/month="), F.lpad(_col(month).cast("string"), 2, "0"),
        F.lit("/day="), F.lpad(_col(day).cast("string"), 2, "0"),
    )


def parse_partition_path(path) -> Column:
    """The day a partition path stands for; also finds it inside a file path."""
    p = _col(path)
    pattern = r"year=([0-9]+)/month=([0-9]+)/day=([0-9]+)"
    return F.make_date(
        F.regexp_extract(p, pattern, 1).cast("int"),
        F.regexp_extract(p, pattern, 2).cast("int"),
        F.regexp_extract(p, pattern, 3).cast("int"),
    )


def stored_since(start, end=None) -> Column:
    """Rows whose partition values name ``start`` or a later day, up to ``end`` if given, so that a scan skips folders."""
    days = partition_day() >= F.lit(start)
    return days if end is None else days & (partition_day() <= F.lit(end))


def partition_day() -> Column:
    """The day a row's ``year``, ``month`` and ``day`` partition values name."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
