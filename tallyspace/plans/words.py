"""Word-statistics jobs over ``doc_lines``.

A document is a distinct ``doc_id``. Jobs that count words over many documents leave lines delivered
twice in place and count them once together; the others drop them by one shuffle on ``doc_id``
that carries only the columns a job needs. Tokens are the space-separated pieces of
the body (see :func:`tallyspace.functions.space_tokens`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.operators import sketches, text
from tallyspace.operators.documents import distinct_documents, even_parts, with_copies
from tallyspace.sources.tables import doc_lines

DEFAULT_K = 4
DEFAULT_TOP = 20


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def documents(spark: SparkSession, data_dir: str, columns=("doc_id", "body"), n_partitions=None) -> DataFrame:
    """Distinct documents of the landed lines with the given columns, by default in parts of bounded size."""
    lines = doc_lines(spark, data_dir)
    return distinct_documents(lines, columns, even_parts(lines) if n_partitions is None else n_partitions)


def counted_lines(spark: SparkSession, data_dir: str, columns=("doc_id", "body")) -> DataFrame:
    """All landed lines with the given columns and the number of ``copies`` of their document."""
    return with_copies(doc_lines(spark, data_dir), columns)


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_documents)``: documents with a non-null body.

    Copies are identical, so counting distinct ids of non-null lines shuffles only the ids.
    """
    lines = doc_lines(spark, data_dir).filter(F.col("body").isNotNull())
    return lines.agg(F.count_distinct("doc_id").cast("long").alias("n_documents"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, position, word)``: one row per token occurrence."""
    return text.tokenize(documents(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, word, n)``: occurrences of each token within each document."""
    return text.term_frequencies(documents(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)``: occurrences of every token over all documents."""
    return text.word_count(counted_lines(spark, data_dir), copies_col="copies")


def word_count_salted(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(word, n)`` in two rounds: per (salt in [0, k), word), then per word."""
    return text.word_count(counted_lines(spark, data_dir), "salted", k, copies_col="copies")


def word_count_partitioned(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``(word, n)`` in two rounds: per (one of k partitions, word), then per word."""
    return text.word_count(counted_lines(spark, data_dir), "partition", k, copies_col="copies")


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_words)``: distinct tokens over all documents."""
    return text.vocabulary_size(word_count(spark, data_dir))


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(avg_len, avg_len_exact)``: mean length of the distinct tokens, truncated and exact."""
    return text.average_word_length(word_count(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """``(rank, word, n)``: the k most frequent tokens."""
    return text.top_words(word_count(spark, data_dir), k)


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(length, n_words, n_occurrences)`` over the distinct tokens."""
    return text.word_length_histogram(word_count(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n_documents, n)``: documents containing each token and its occurrences."""
    return text.document_frequency(documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, n_distinct)`` for every document, null bodies included."""
    return text.document_token_counts(documents(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``(doc_id, rank, word, n, score)``: the k words that characterize each document most."""
    return text.document_keywords(documents(spark, data_dir), k)


def word_associations(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """``(word_a, word_b, n_both, n_a, n_b, lift)``: words that often occur in the same documents."""
    return text.word_associations(documents(spark, data_dir), share)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file_name, word, n)``: word counts within each source file."""
    lines = doc_lines(spark, data_dir)
    return text.word_count_by(lines, "file_name", even_parts(lines))


def word_count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, word, n)``: word counts per UTC day on which the documents were written."""
    lines = doc_lines(spark, data_dir).withColumn("day", utc_day(F.col("written_at")))
    return text.word_count_by(lines, "day", even_parts(lines))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_words_estimate)``: distinct tokens from an HLL sketch, in one pass."""
    lines = doc_lines(spark, data_dir).select("body")
    return sketches.approx_vocabulary_size(lines)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0001
) -> DataFrame:
    """``(word, n_estimate)``: tokens holding at least a ``phi`` share, counts within eps*N."""
    return sketches.frequent_words(documents(spark, data_dir), phi, eps)


def corpus_word_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The whole word-statistics job in one row.

    Documents are counted in one round, with k salts and in k shares. Vocabulary size, token total
    and a checksum of all counts must agree; the row fails with an error if they do not. Columns: ``n_documents, n_tokens, vocabulary_size,
    avg_word_length, avg_word_length_exact``.
    """
    docs = documents(spark, data_dir)
    plain = text.word_count(docs, "hash")
    salted = text.word_count(docs, "salted", k=k)
    parted = text.word_count(docs, "partition", k=k)
    count = F.col("n").cast("long")
    proof = F.struct(F.count("*").alias("words"), F.sum(count).alias("tokens"), F.bit_xor(F.xxhash64("word", count)).alias("sum"))
    proofs = [c.agg(proof).scalar() for c in (plain, salted, parted)]
    lengths = text.average_word_length(plain)
    row = spark.range(1).select(
        text.document_count(docs).scalar().cast("long").alias("n_documents"),
        text.token_count(docs).scalar().cast("long").alias("n_tokens"),
        proofs[0].alias("_plain"),
        proofs[1].alias("_salted"),
        proofs[2].alias("_parted"),
        lengths.select("avg_len").scalar().alias("avg_word_length"),
        lengths.select("avg_len_exact").scalar().alias("avg_word_length_exact"),
    )
    agree = F.col("_plain").eqNullSafe(F.col("_salted")) & F.col("_plain").eqNullSafe(F.col("_parted"))
    return row.select(
        F.when(agree, F.col("n_documents"))
        .otherwise(F.raise_error(F.lit("word counts by different routes disagree")))
        .cast("long")
        .alias("n_documents"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.col("_plain.words").cast("long").alias("vocabulary_size"),
        F.col("avg_word_length").cast("long").alias("avg_word_length"),
        F.col("avg_word_length_exact").cast("double").alias("avg_word_length_exact"),
    )
