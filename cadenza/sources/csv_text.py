"""Parsing event CSV text into fields.

The CSV export quotes fields that hold a comma or a double quote and doubles inner quotes, so
the parser uses the double quote as its escape character (Spark's default backslash escape
would misread ``""``). An empty field is NULL. Every field stays text; callers convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.specs import CSV_FIELDS

CSV_TEXT_DDL = ", ".join(f"`{c}` string" for c in CSV_FIELDS)

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def parse_lines(lines: DataFrame, skip: int = 1, delimiter: str = ",",
                keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse a table of physical CSV lines (``file_name``, ``line_no``, ``line``) into the 17
    event fields as text, skipping the first ``skip`` lines of every file.

    Each line is parsed on its own with the built-in CSV parser, so the work is split across
    tasks however large a single file is.
    """
    opts = dict(CSV_OPTIONS, sep=delimiter)
    body = lines.where(F.col("line_no") >= F.lit(skip))
    parsed = body.select(*keep, F.from_csv(F.col("line"), CSV_TEXT_DDL, opts).alias("_r"))
    return parsed.select(*keep, *[F.col(f"_r.{c}").alias(c) for c in CSV_FIELDS])


def event_records(lines: DataFrame) -> DataFrame:
    """Parsed event records in file order columns (file_name, line_no) plus the 17 fields."""
    return parse_lines(lines)
