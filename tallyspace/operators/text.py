"""Word statistics over a documents DataFrame ``(doc_id, body)``.

Tokens are the pieces of the body split at the space character (see
:func:`tallyspace.functions.space_tokens`). Every aggregation below is a hash aggregation with a
map-side partial step, so a very common word costs one row per map task, not one row per
occurrence, on its way through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspace.operators.partitioning import share_of
from tallyspace.functions.text import space_tokens

WORD_COUNT_STRATEGIES = ("hash", "salted", "partition")


def tokenize(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "body",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per token occurrence: ``(doc_id, position, word)``, position 1-based."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        *keep,
        F.posexplode(space_tokens(F.col(text_col))).alias("_pos", "word"),
    ).select("doc_id", *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def words(docs: DataFrame, text_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence with only the word (and ``keep`` columns)."""
    return docs.select(*keep, F.explode(space_tokens(F.col(text_col))).alias("word"))


def term_frequencies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(doc_id, word, n)``: occurrences of each distinct token within each document.

    When ``docs`` is already hash-partitioned by ``doc_id`` (as de-duplicated documents are),
    grouping by ``(doc_id, word)`` needs no further shuffle.
    """
    return (
        docs.select(
            F.col(id_col).alias("doc_id"), F.explode(space_tokens(F.col(text_col))).alias("word")
        )
        .groupBy("doc_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count(
    docs: DataFrame,
    strategy: str = "hash",
    k: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "body",
    copies_col: str | None = None,
) -> DataFrame:
    """``(word, n)``: occurrences of every distinct token.

    With ``copies_col`` the rows may hold a document several times, that column telling how often; its
    words still count once.

    ``strategy`` picks the route; all give the same table:

    * ``hash``: one aggregation by word.
    * ``salted``: each (document, word) pair draws a salt in ``[0, k)`` from a hash, counts are
      summed per (salt, word) and then per word; the hash makes the salt stable under retries.
    * ``partition``: documents fall into k shares by a hash of their id; counts per (share, word),
      then per word. The shares are logical, so k doesn't limit the number of tasks.
    """
    if strategy not in WORD_COUNT_STRATEGIES:
        raise ValueError(f"strategy must be one of {WORD_COUNT_STRATEGIES}")
    if k < 1:
        raise ValueError("k must be at least 1")
    keep = () if copies_col is None else (copies_col,)
    if strategy == "hash":
        return _tally(words(docs, text_col, keep), ["word"], copies_col)
    if strategy == "salted":
        tokens = docs.select(
            F.col(id_col).alias("_doc"), *keep, F.explode(space_tokens(F.col(text_col))).alias("word")
        )
        salt = F.pmod(F.xxhash64(F.col("_doc"), F.col("word"), F.lit(seed)), F.lit(k))
        partial = _tally(tokens.withColumn("salt", salt.cast("int")), ["salt", "word"], copies_col)
    else:
        tokens = docs.select(
            share_of(id_col, k).alias("part"), *keep, F.explode(space_tokens(F.col(text_col))).alias("word")
        )
        partial = _tally(tokens, ["part", "word"], copies_col)
    return partial.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def _tally(tokens: DataFrame, keys: list[str], copies_col: str | None) -> DataFrame:
    """``(keys..., n)``: token occurrences; those of a document that is there m times count once.

    Occurrences are summed per number of copies, so each sum is a multiple of it.
    """
    if copies_col is None:
        return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    sums = tokens.groupBy(*keys, copies_col).agg(F.count(F.lit(1)).alias("_all"))
    return sums.groupBy(*keys).agg(F.sum(F.expr(f"_all div `{copies_col}`")).cast("long").alias("n"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """``(n_words)`` from a word-count table: the number of distinct tokens."""
    return counts.agg(F.count(F.lit(1)).alias("n_words"))


def average_word_length(counts: DataFrame) -> DataFrame:
    """``(avg_len, avg_len_exact)`` over the distinct words of a word-count table.

    Lengths are in Unicode code points and summed in 64 bits; ``avg_len`` is the quotient
    truncated toward zero. Both are null when there are no words.
    """
    totals = counts.agg(
        F.sum(F.length("word").cast("long")).alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    return totals.select(
        F.when(F.col("_n") > 0, F.expr("_total div _n")).cast("long").alias("avg_len"),
        F.when(F.col("_n") > 0, F.col("_total") / F.col("_n")).cast("double").alias("avg_len_exact"),
    )


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, n)`` for the k most frequent words, ties broken by word in byte order.

    The limit is planned as a per-partition top-k merged into one, so only k rows per partition
    ever move; ranking those k rows is then trivial.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int").alias("rank"),
        "word",
        F.col("n").cast("long").alias("n"),
    )


def document_frequency(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(word, n_documents, n)``: documents containing each word and its total occurrences."""
    return (
        term_frequencies(docs, id_col, text_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.sum("n").cast("long").alias("n"))
    )


def document_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(doc_id, n_tokens, n_distinct)`` per document; both 0 for a null or all-space body.

    A projection over the token array: no explode and no shuffle.
    """
    tokens = space_tokens(F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), tokens.alias("_t")).select(
        "doc_id",
        F.when(F.col("_t").isNull(), 0).otherwise(F.size("_t")).cast("long").alias("n_tokens"),
        F.when(F.col("_t").isNull(), 0)
        .otherwise(F.size(F.array_distinct("_t")))
        .cast("long")
        .alias("n_distinct"),
    )


def word_count_by(docs: DataFrame, key: str, parts: int, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(key, word, n)``: word counts within each value of ``key`` (a file, a day, ...).

    Equal rows are one document. Documents are dealt to ``parts`` tasks by their ids, which count their own
    words, and then the counts to as many tasks by key and word: there can be nearly as many counts as words,
    so both need tasks in proportion to the text.
    """
    placed = docs.select(id_col, key, text_col, share_of(id_col, parts).alias("_share")).repartitionById(parts, F.col("_share"))
    counts = words(placed.distinct(), text_col, ("_share", key)).groupBy("_share", key, "word").agg(F.count("*").alias("n"))
    return counts.repartition(parts, key, "word").groupBy(key, "word").agg(F.sum("n").alias("n"))


def document_count(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(n_documents)``: documents whose body is not null."""
    return docs.agg(F.count(F.col(text_col)).alias("n_documents"))


def token_count(docs: DataFrame, text_col: str = "body") -> DataFrame:
    """``(n_tokens)``: all token occurrences, summed from array sizes without exploding."""
    tokens = space_tokens(F.col(text_col))
    return docs.agg(
        F.coalesce(F.sum(F.when(tokens.isNotNull(), F.size(tokens))), F.lit(0))
        .cast("long")
        .alias("n_tokens")
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """``(length, n_words, n_occurrences)`` from a word-count table.

    How many distinct words have each length in code points, and how often words of that length
    occur; the length-weighted mean of ``n_words`` is the exact average word length.
    """
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").cast("long").alias("n_occurrences")
    )


def _documents_with_tokens(docs: DataFrame, text_col: str) -> Column:
    """The number of documents with at least one token, as a scalar subquery."""
    return docs.agg(F.count_if(F.size(space_tokens(F.col(text_col))) > 0)).scalar()


def document_keywords(docs: DataFrame, k: int = 5, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(doc_id, rank, word, n, score)``: the k words that set each document apart.

    The score is the word's occurrences in the document times ``ln(N / df)``, with N documents that
    have tokens and df of them containing the word, rounded to 9 decimals; ties go to the smaller
    word. Documents keep only their best k rows on the way into the final shuffle. Document frequencies
    are dealt anew before the join, as Spark splits a word of very many documents only if both sides come
    straight from a shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms = term_frequencies(docs, id_col, text_col)
    spread = terms.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).repartition(F.xxhash64("word"))
    rarity = F.ln(_documents_with_tokens(docs, text_col) / F.col("_df"))
    scored = terms.join(spread, "word").withColumn("score", F.round(F.col("n") * rarity, 9))
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("doc_id", "rank", "word", "n", "score")


def word_associations(docs: DataFrame, share: float = 0.02, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``(word_a, word_b, n_both, n_a, n_b, lift)`` for words that share at least ``share`` of the documents.

    Both words of such a pair are in that many documents themselves, so all other words are dropped
    before pairs are formed. At most (distinct words per document) / ``share`` words remain however
    many documents there are, and pairs are counted in every map task before they are shuffled.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = _documents_with_tokens(docs, text_col)
    terms = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.array_distinct(space_tokens(F.col(text_col)))).alias("word"))
    common = terms.groupBy("word").agg(F.count(F.lit(1)).alias("_df")).where(F.col("_df") / total >= share)
    held = terms.join(common, "word").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "_df"))).alias("_w"))
    firsts = held.select("_w", F.posexplode("_w").alias("_i", "_a"))
    pairs = firsts.select("_a", F.explode(F.slice("_w", F.col("_i") + 2, F.size("_w"))).alias("_b"))
    met = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") / total >= share)
    lift = F.col("n_both") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return met.select(
        F.col("_a.word").alias("word_a"), F.col("_b.word").alias("word_b"), "n_both",
        F.col("_a._df").alias("n_a"), F.col("_b._df").alias("n_b"),
    ).withColumn("lift", lift)
