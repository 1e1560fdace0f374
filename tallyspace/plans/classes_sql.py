"""DuckDB statements that state what the class-statistics jobs return (K = 4)."""

# Tokens of a line, split at U+0020 as for documents.
TOKENS = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

PARSED = f"""p AS (
  SELECT line_id, line, file_name, arrived_at, t,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS rid
  FROM (SELECT *, {TOKENS} AS t FROM record_lines)
),
recs AS (
  SELECT line_id, rid AS record_id, t[2] AS label, file_name, arrived_at
  FROM p WHERE line IS NOT NULL AND len(t) >= 2 AND rid IS NOT NULL
),
counts AS (SELECT label, count(*)::BIGINT AS n FROM recs GROUP BY label)"""

PARSE_LABELED_RECORDS_SQL = f"WITH {PARSED} SELECT line_id, record_id, label FROM recs"

CLASS_COUNT_SQL = f"WITH {PARSED} SELECT label, n FROM counts"

BUCKET_SIZES_SQL = f"""
WITH {PARSED}, b AS (SELECT ((record_id % 4) + 4) % 4 AS bucket, count(*) AS n FROM recs GROUP BY 1)
SELECT g.bucket::INT AS bucket, coalesce(b.n, 0)::BIGINT AS n
FROM range(4) g(bucket) LEFT JOIN b ON b.bucket = g.bucket
"""

CLASS_COUNT_SORTED_SQL = f"WITH {PARSED} SELECT (row_number() OVER (ORDER BY label))::INT AS position, label, n FROM counts"

MOST_FREQUENT_CLASS_SQL = f"WITH {PARSED} SELECT label, n FROM counts ORDER BY n DESC, label LIMIT 1"

CLASS_COUNT_EXCLUDING_SQL = f"WITH {PARSED} SELECT label, n FROM counts WHERE label <> ''"

CLASS_COUNT_PER_BUCKET_SQL = f"""
WITH {PARSED}
SELECT (((record_id % 4) + 4) % 4)::INT AS bucket, label, count(*)::BIGINT AS n FROM recs GROUP BY 1, 2
"""

CLASS_COUNT_PER_FILE_SQL = f"WITH {PARSED} SELECT file_name, label, count(*)::BIGINT AS n FROM recs GROUP BY 1, 2"

CLASS_COUNT_PER_DAY_SQL = f"""
WITH {PARSED}
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, label, count(*)::BIGINT AS n FROM recs GROUP BY 1, 2
"""

CLASS_SHARE_SQL = f"WITH {PARSED} SELECT label, n, n / sum(n) OVER () AS share FROM counts"

RECORD_ID_CONFLICTS_SQL = f"""
WITH {PARSED}
SELECT record_id, count(*)::BIGINT AS n_lines, list_sort(list_distinct(list(label))) AS labels
FROM recs GROUP BY record_id HAVING count(DISTINCT label) >= 2
"""

INVALID_RECORD_LINES_SQL = f"""
WITH {PARSED}, r AS (
  SELECT line_id, CASE WHEN line IS NULL THEN 'null' WHEN len(t) < 2 THEN 'no_class'
                       WHEN rid IS NULL THEN 'bad_id' END AS reason FROM p)
SELECT reason, count(*)::BIGINT AS n, min(line_id) AS example_line_id FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

CLASS_COUNT_REPORT_SQL = f"""
WITH {PARSED}
SELECT label, n, (row_number() OVER (ORDER BY label))::INT AS position,
       label = (SELECT label FROM counts ORDER BY n DESC, label LIMIT 1) AS is_most_frequent
FROM counts
"""

LOAD_LABELED_RECORDS_SQL = f"WITH {PARSED} SELECT line_id, record_id, label, file_name, arrived_at FROM recs"

CLASS_LABEL_VARIANTS_SQL = f"""
WITH {PARSED}
SELECT min(label) AS label_key, list_sort(list(label)) AS variants, sum(n)::BIGINT AS n
FROM counts GROUP BY lower(strip_accents(label)) HAVING count(*) >= 2
"""

RECORD_CLASS_HISTORY_SQL = f"""
WITH {PARSED}, o AS (
  SELECT *, (label IS DISTINCT FROM lag(label) OVER w)::INT AS opens FROM recs
  WINDOW w AS (PARTITION BY record_id ORDER BY arrived_at, line_id)
),
v AS (SELECT *, (sum(opens) OVER (PARTITION BY record_id ORDER BY arrived_at, line_id))::INT AS version FROM o),
g AS (SELECT record_id, version, any_value(label) AS label, min(arrived_at) AS valid_from, count(*)::BIGINT AS n_lines FROM v GROUP BY ALL)
SELECT record_id, version, label, valid_from, lead(valid_from) OVER r AS valid_to, lead(version) OVER r IS NULL AS is_current, n_lines
FROM g WINDOW r AS (PARTITION BY record_id ORDER BY version)
"""

REFERENCE_SQL = {
    "class_label_variants": CLASS_LABEL_VARIANTS_SQL,
    "load_labeled_records": LOAD_LABELED_RECORDS_SQL,
    "class_count_merge": CLASS_COUNT_SQL,
    "streaming_class_count": CLASS_COUNT_SQL,
    "parse_labeled_records": PARSE_LABELED_RECORDS_SQL,
    "class_count": CLASS_COUNT_SQL,
    "class_count_bucketed": CLASS_COUNT_SQL,
    "class_count_partitioned": CLASS_COUNT_SQL,
    "bucket_sizes": BUCKET_SIZES_SQL,
    "class_count_sorted": CLASS_COUNT_SORTED_SQL,
    "most_frequent_class": MOST_FREQUENT_CLASS_SQL,
    "class_count_excluding": CLASS_COUNT_EXCLUDING_SQL,
    "class_count_per_bucket": CLASS_COUNT_PER_BUCKET_SQL,
    "class_count_per_file": CLASS_COUNT_PER_FILE_SQL,
    "class_count_per_day": CLASS_COUNT_PER_DAY_SQL,
    "class_share": CLASS_SHARE_SQL,
    "record_id_conflicts": RECORD_ID_CONFLICTS_SQL,
    "invalid_record_lines": INVALID_RECORD_LINES_SQL,
    "class_count_report": CLASS_COUNT_REPORT_SQL,
    "record_class_history": RECORD_CLASS_HISTORY_SQL,
}
