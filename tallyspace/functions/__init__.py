"""Column expressions shared by the operators. All of them stay inside the JVM."""

from tallyspace.functions.coords import parse_coordinates
from tallyspace.functions.records import parse_record_lines
from tallyspace.functions.text import space_tokens
from tallyspace.functions.vectors import (
    distance,
    seeded_rank,
    sq_distance,
    sq_distance_to,
    valid_vector,
)

__all__ = [
    "distance",
    "parse_coordinates",
    "parse_record_lines",
    "rows_where",
    "seeded_rank",
    "space_tokens",
    "sq_distance",
    "sq_distance_to",
    "valid_vector",
]


def rows_where(df, condition, columns):
    """Rows of ``df`` where ``condition`` holds, with the given columns.

    A plain filter on a column computed by staged projections is pushed below them with every
    stage's expression copied into it, so a parser would run several times per row. Selecting
    the rows through a generator over a zero- or one-element array keeps the filter above the
    parsing stages, which then run once.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
