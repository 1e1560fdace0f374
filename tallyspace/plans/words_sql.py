"""DuckDB statements that state what the word-statistics jobs return.

They run over views named like the landed tables and are used to test the jobs. Parameters are
the jobs' defaults.
"""

# Tokens of a body: split at U+0020, trailing empty pieces dropped, '' gives one empty token.
TOKENS = (
    "CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(body, ' '), ' ') END"
)

# One row per distinct doc_id; copies are identical, so any body stands for the document.
DOCS = "docs AS (SELECT doc_id, any_value(body) AS body, any_value(file_name) AS file_name, " \
       "any_value(written_at) AS written_at FROM doc_lines GROUP BY doc_id)"

WORDS = f"{DOCS}, toks AS (SELECT doc_id, file_name, written_at, unnest({TOKENS}) AS word FROM docs WHERE body IS NOT NULL)"

DOCUMENT_COUNT_SQL = "SELECT count(DISTINCT doc_id)::BIGINT AS n_documents FROM doc_lines WHERE body IS NOT NULL"

TOKENIZE_DOCUMENTS_SQL = f"""
WITH {DOCS}, t AS (SELECT doc_id, {TOKENS} AS tk FROM docs WHERE body IS NOT NULL)
SELECT doc_id, unnest(generate_series(1, len(tk)))::INT AS position, unnest(tk) AS word FROM t
"""

TERM_FREQUENCIES_SQL = f"WITH {WORDS} SELECT doc_id, word, count(*)::BIGINT AS n FROM toks GROUP BY doc_id, word"

WORD_COUNT_SQL = f"WITH {WORDS} SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word"

VOCABULARY_SIZE_SQL = f"WITH {WORDS} SELECT count(DISTINCT word)::BIGINT AS n_words FROM toks"

AVERAGE_WORD_LENGTH_SQL = f"""
WITH {WORDS}, w AS (SELECT DISTINCT word FROM toks)
SELECT CASE WHEN count(*) > 0 THEN (sum(length(word))::BIGINT // count(*))::BIGINT END AS avg_len,
       CASE WHEN count(*) > 0 THEN sum(length(word))::DOUBLE / count(*) END AS avg_len_exact
FROM w
"""

TOP_WORDS_SQL = f"""
WITH {WORDS}, c AS (SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT 20
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {WORDS}
SELECT word, count(DISTINCT doc_id)::BIGINT AS n_documents, count(*)::BIGINT AS n FROM toks GROUP BY word
"""

DOCUMENT_TOKEN_COUNTS_SQL = f"""
WITH {DOCS}
SELECT doc_id,
       coalesce(len({TOKENS}), 0)::BIGINT AS n_tokens,
       coalesce(len(list_distinct({TOKENS})), 0)::BIGINT AS n_distinct
FROM docs
"""

WORD_COUNT_PER_FILE_SQL = f"WITH {WORDS} SELECT file_name, word, count(*)::BIGINT AS n FROM toks GROUP BY file_name, word"

WORD_COUNT_PER_DAY_SQL = f"""
WITH {WORDS}
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, count(*)::BIGINT AS n FROM toks GROUP BY 1, 2
"""

CORPUS_WORD_REPORT_SQL = f"""
WITH {WORDS}, w AS (SELECT DISTINCT word FROM toks)
SELECT (SELECT count(*) FROM docs WHERE body IS NOT NULL)::BIGINT AS n_documents,
       (SELECT count(*) FROM toks)::BIGINT AS n_tokens,
       count(*)::BIGINT AS vocabulary_size,
       CASE WHEN count(*) > 0 THEN (sum(length(word))::BIGINT // count(*))::BIGINT END AS avg_word_length,
       CASE WHEN count(*) > 0 THEN sum(length(word))::DOUBLE / count(*) END AS avg_word_length_exact
FROM w
"""

LOAD_DOCUMENTS_SQL = """
SELECT doc_id, any_value(body) AS text, any_value(file_name) AS file_name, any_value(line_no) AS line_no,
       any_value(written_at) AS written_at
FROM doc_lines GROUP BY doc_id HAVING any_value(body) IS NOT NULL
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH {WORDS}, c AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT length(word)::INT AS length, count(*)::BIGINT AS n_words, sum(n)::BIGINT AS n_occurrences FROM c GROUP BY 1
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH {WORDS}, tf AS (SELECT doc_id, word, count(*)::BIGINT AS n FROM toks GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (SELECT doc_id, word, n, round(n * ln((SELECT count(DISTINCT doc_id) FROM tf) / df), 9) AS score FROM tf JOIN df USING (word))
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word))::INT AS rank, word, n, score
FROM scored QUALIFY rank <= 5
"""

WORD_ASSOCIATIONS_SQL = f"""
WITH {WORDS}, t AS (SELECT DISTINCT doc_id, word FROM toks), total AS (SELECT count(DISTINCT doc_id) AS docs FROM t),
df AS (SELECT word, count(*)::BIGINT AS n FROM t GROUP BY word HAVING n >= (SELECT docs / 50 FROM total)),
f AS (SELECT doc_id, word, n FROM t JOIN df USING (word))
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT docs FROM total) / (a.n::DOUBLE * b.n) AS lift
FROM f a JOIN f b ON a.doc_id = b.doc_id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= (SELECT docs / 50 FROM total)
"""

REFERENCE_SQL = {
    "word_length_histogram": WORD_LENGTH_HISTOGRAM_SQL,
    "load_documents": LOAD_DOCUMENTS_SQL,
    "word_count_merge": WORD_COUNT_SQL,
    "streaming_word_count": WORD_COUNT_SQL,
    "document_count": DOCUMENT_COUNT_SQL,
    "tokenize_documents": TOKENIZE_DOCUMENTS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "word_count": WORD_COUNT_SQL,
    "word_count_salted": WORD_COUNT_SQL,
    "word_count_partitioned": WORD_COUNT_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "average_word_length": AVERAGE_WORD_LENGTH_SQL,
    "top_words": TOP_WORDS_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "document_token_counts": DOCUMENT_TOKEN_COUNTS_SQL,
    "word_count_per_file": WORD_COUNT_PER_FILE_SQL,
    "word_count_per_day": WORD_COUNT_PER_DAY_SQL,
    "corpus_word_report": CORPUS_WORD_REPORT_SQL,
    "document_keywords": DOCUMENT_KEYWORDS_SQL,
    "word_associations": WORD_ASSOCIATIONS_SQL,
}
