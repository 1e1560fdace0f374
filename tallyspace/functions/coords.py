"""Parsing of comma-separated coordinate lines ``<first>,<second>``.

A line is split at commas with empty trailing fields dropped and must have exactly two fields,
each a finite decimal number once white space and control characters are trimmed from its ends
(so ``" 45.1 , 9.2 "``, ``"45.1,9.2,"`` and a final carriage return are fine). The work is done
in staged projections: the split, the trimmed fields and the pattern tests are each computed
once per line and then reused, which keeps every stage inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space and control characters trimmed from both ends of a field.
FIELD_TRIM_PATTERN = r"^[\s\p{Cntrl}\p{Z}]+|[\s\p{Cntrl}\p{Z}]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of values that parse but are not finite.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"

# Reasons a coordinate line is rejected, in the order they are tested.
COORDINATE_REASONS = ("null", "field_count", "not_finite", "not_number")

_INF = float("inf")


def trimmed_field(value: Column) -> Column:
    """A field with white space and control characters removed from both ends."""
    return F.regexp_replace(value, FIELD_TRIM_PATTERN, "")


def parse_coordinates(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the line, ``vec ARRAY<DOUBLE>`` and ``reason`` for every line.

    ``reason`` is null for a valid line, else ``null``, ``field_count``, ``not_finite`` (a NaN
    or infinite value) or ``not_number``; ``vec`` is null for an invalid line.
    """
    keep = [c for c in keep if c != line_col]
    line = F.col(line_col)
    split = lines.select(*keep, line_col, F.split(F.regexp_replace(line, r",+\z", ""), ",", -1).alias("_f"))
    fields = split.select(
        *keep, line_col, F.size("_f").alias("_n"),
        trimmed_field(F.get(F.col("_f"), 0)).alias("_a"), trimmed_field(F.get(F.col("_f"), 1)).alias("_b"),
    )
    tested = fields.select(
        *keep, line_col, "_n",
        F.when(F.col("_a").rlike(DECIMAL_PATTERN), F.col("_a").try_cast("double")).alias("_x"),
        F.when(F.col("_b").rlike(DECIMAL_PATTERN), F.col("_b").try_cast("double")).alias("_y"),
        (F.col("_a").rlike(NON_FINITE_PATTERN) | F.col("_b").rlike(NON_FINITE_PATTERN)).alias("_nf"),
    )
    infinite = (F.abs("_x") == F.lit(_INF)) | (F.abs("_y") == F.lit(_INF))
    reasoned = tested.select(
        *keep, line_col, "_x", "_y",
        F.when(line.isNull(), F.lit("null"))
        .when(F.col("_n") != 2, F.lit("field_count"))
        .when(F.col("_nf") | F.coalesce(infinite, F.lit(False)), F.lit("not_finite"))
        .when(F.col("_x").isNull() | F.col("_y").isNull(), F.lit("not_number"))
        .alias("reason"),
    )
    return reasoned.select(
        *keep, line_col, F.when(F.col("reason").isNull(), F.array("_x", "_y")).alias("vec"), "reason"
    )


def parse_vectors(lines: DataFrame, line_col: str = "line", dim_col: str = "dim", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the line, its dimension and ``vec``, null for an invalid line.

    A line is valid if it has exactly as many fields as ``dim_col`` says, each a finite decimal
    number by the rules of :func:`parse_coordinates`.
    """
    keep = [c for c in keep if c not in (line_col, dim_col)]
    split = F.split(F.regexp_replace(line_col, r",+\z", ""), ",", -1)
    fields = lines.select(*keep, line_col, dim_col, F.transform(split, trimmed_field).alias("_f"))
    number = lambda field: F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    parsed = fields.select(*keep, line_col, dim_col, F.transform("_f", number).alias("_v"))
    finite = F.forall("_v", lambda x: x.isNotNull() & (F.abs(x) < _INF))
    return parsed.select(
        *keep, line_col, dim_col, F.when((F.size("_v") == F.col(dim_col)) & finite, F.col("_v")).alias("vec")
    )
