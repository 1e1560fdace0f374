"""Tokenization of document and record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Split a line at every space character U+0020, the way a Java ``String.split(" ")`` does.

    * empty pieces between and before spaces are kept (``"a  b"`` gives ``a``, ``""``, ``b``),
    * empty pieces at the end are dropped (``"a b  "`` gives ``a``, ``b``),
    * an empty line gives one empty token and a line of spaces gives none,
    * tabs and other white space do not separate; case and punctuation are kept,
    * a null line gives a null array, which explodes to no rows.

    ``rtrim`` removes only U+0020, so trimming and splitting stay on the space character.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
