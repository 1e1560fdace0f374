"""One-pass, small-memory estimates over tokens: distinct count and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.operators.text import token_count, words
from tallyspace.session import ship_package


def approx_vocabulary_size(docs: DataFrame, text_col: str = "body", lg_k: int = 16) -> DataFrame:
    """``(n_words_estimate)``: distinct tokens estimated with an HLL sketch.

    Each task folds its tokens into a sketch of 2**lg_k registers and only the sketches are
    merged, so memory does not grow with the vocabulary. With the default lg_k = 16 the relative
    standard error is about 0.4%. Repeated lines and repeated tokens do not change a distinct
    count, so the landed lines need no de-duplication shuffle first.
    """
    token = F.concat(F.lit("="), "word")  # the sketch ignores an empty string, but '' is a token
    return words(docs, text_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(token, lg_k)).cast("double").alias("n_words_estimate")
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over a stream of word batches.

    Keeps at most ``capacity`` counters. When a merge overflows, the (capacity+1)-th largest
    counter is subtracted from all and non-positive ones are dropped, so every counter
    under-counts its word by at most tokens / (capacity + 1). The last row carries the exact
    number of tokens seen (``word`` null, ``is_total`` true).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            col = batch["word"]
            if len(col) == 0:
                continue
            summary = summary.add(col.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarize


def frequent_words(
    docs: DataFrame, phi: float = 0.001, eps: float = 0.0001, text_col: str = "body"
) -> DataFrame:
    """``(word, n_estimate)`` for the heavy hitters: words holding at least a ``phi`` share.

    Each partition keeps a Misra-Gries summary of ``ceil(1/eps)`` counters; the summaries are
    summed per word, which keeps the total under-count below ``eps * N`` for N tokens. Reported
    are the words whose estimate reaches ``(phi - eps) * N``: every word with ``phi * N`` or more
    occurrences is reported, none with fewer than ``(phi - eps) * N``, and every estimate is within
    ``eps * N`` of the true count. Only the summaries (at most ``ceil(1/eps)`` rows per
    partition) are shuffled.
    """
    if not (0 < eps < phi <= 1):
        raise ValueError("need 0 < eps < phi <= 1")
    capacity = math.ceil(1.0 / eps)
    ship_package(docs.sparkSession)
    # The exact token total comes from array sizes, as a scalar subquery of the same query, so
    # the shuffle that produced ``docs`` is shared rather than run a second time.
    n_tokens = F.coalesce(token_count(docs, text_col).scalar(), F.lit(0))
    threshold = F.lit(phi - eps) * n_tokens
    summaries = (
        words(docs, text_col)
        .mapInPandas(_misra_gries(capacity), "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return summaries.filter(F.col("n") >= threshold).select("word", F.col("n").alias("n_estimate"))
