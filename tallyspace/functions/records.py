"""Parsing of labelled-record lines ``<record id> <class>``.

The line is split as in :func:`tallyspace.functions.text.space_tokens`. Token 1 must be a signed
64-bit decimal integer and token 2 is the class (possibly empty); later tokens are ignored, so
``"3 Science Fiction"`` has class ``Science``. The tokens are computed once per line in a first
projection and reused by the tests that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.functions.text import space_tokens

# A record id: optional sign, then decimal digits; leading zeros are allowed.
RECORD_ID_PATTERN = r"^[+-]?[0-9]+\z"

# Reasons a record line is rejected, in the order they are tested.
RECORD_REASONS = ("null", "no_class", "bad_id")


def parse_record_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the line, ``record_id``, ``label`` and ``reason`` for every line.

    For an invalid line ``record_id`` and ``label`` are null and ``reason`` is ``null`` (null
    line), ``no_class`` (fewer than two tokens) or ``bad_id`` (token 1 is not a signed 64-bit
    decimal integer); for a valid line ``reason`` is null.
    """
    keep = [c for c in keep if c != line_col]
    tokens = lines.select(*keep, line_col, space_tokens(F.col(line_col)).alias("_t"))
    parts = tokens.select(
        *keep, line_col, F.size("_t").alias("_n"), F.get(F.col("_t"), 0).alias("_first"),
        F.get(F.col("_t"), 1).alias("_label"),
    )
    parsed = parts.select(
        *keep, line_col, "_n", "_label",
        F.when(F.col("_first").rlike(RECORD_ID_PATTERN), F.col("_first").try_cast("bigint")).alias("_id"),
    )
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null"))
        .when(F.col("_n") < 2, F.lit("no_class"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
    )
    out = parsed.select(*keep, line_col, "_id", "_label", reason.alias("reason"))
    return out.select(
        *keep, line_col,
        F.when(F.col("reason").isNull(), F.col("_id")).alias("record_id"),
        F.when(F.col("reason").isNull(), F.col("_label")).alias("label"),
        "reason",
    )
