"""Display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_price(c) -> Column:
    """Render a euro price as ``#,##0.00€``.

    ``round`` works on the shortest decimal form of the double, half away
    from zero (1.745 -> 1.75); ``format_number`` then only adds separators,
    so its half-even rounding never applies.  Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.format_number(F.round(c, 2), 2), F.lit("€"))
