"""The commune table: a header CSV, read as text except for eleven numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.schemas import COMMUNE_NUMERIC_COLUMNS

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def csv_schema(header: str, numeric=COMMUNE_NUMERIC_COLUMNS) -> str:
    """DDL for a header line: the numeric columns as double, the rest as string."""
    names = [n.strip() for n in header.split(",")]
    return ", ".join(f"`{n}` {'double' if n in numeric else 'string'}" for n in names)


def parse_csv_lines(lines: DataFrame, header: str | None = None,
                    numeric=COMMUNE_NUMERIC_COLUMNS) -> DataFrame:
    """Typed rows from a table of CSV lines ``(line_no, line)``; line 1 is the header.

    Each line is parsed where it lies with ``from_csv`` (quoted fields may
    hold commas and doubled quotes), so the file never passes through one
    task.  Empty lines are skipped, repeated lines kept, empty cells null.
    """
    if header is None:
        header = lines.where(F.col("line_no") == 1).select("line").first()[0]
    ddl = csv_schema(header, numeric)
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.select(F.from_csv("line", ddl, CSV_OPTIONS).alias("r"))
    return parsed.select("r.*")


def read_csv_file(spark, path: str, numeric=COMMUNE_NUMERIC_COLUMNS) -> DataFrame:
    """The same typing for a CSV file on storage: strings, then casts."""
    raw = spark.read.options(header=True, **{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)
    return raw.select(*[F.col(f"`{c}`").cast("double").alias(c) if c in numeric else F.col(f"`{c}`")
                        for c in raw.columns])
