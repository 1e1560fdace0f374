"""DuckDB statements that state what the point-set jobs return (set 'pickups', k 8, L 4, seed 42).

Farthest-first traversal and greedy matching are written as recursive queries that carry each
point's distance to its nearest center (or the list of used points) from one step to the next.
"""

SET = "pickups"
K = 8
L = 4
SEED = 42


def sq(a: str, b: str) -> str:
    """Squared distance of two DOUBLE[] expressions, summed left to right."""
    return (
        f"list_reduce(list_transform(range(1, len({a}) + 1), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])), "
        "lambda s, x: s + x)"
    )


def rank(id_expr: str) -> str:
    """The seeded rank of an id: md5 of '<seed>:<id>'."""
    return f"md5('{SEED}:' || CAST({id_expr} AS VARCHAR))"


VALID = "vec IS NOT NULL AND len(vec) = dim AND coalesce(list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x))), false)"

SET_POINTS = f"pts AS (SELECT vec_id AS id, vec FROM point_sets WHERE set_name = '{SET}' AND {VALID})"

# Trim white space and control characters from both ends of a field.
_TRIM = r"'^[\s\p{{Cc}}\p{{Z}}]+|[\s\p{{Cc}}\p{{Z}}]+$'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NON_FINITE = r"'(?i)[+-]?(nan|inf|infinity)'"

PARSED_LINES = f"""pl AS (
  SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM point_lines
),
pf AS (
  SELECT line_id, line, f,
         regexp_replace(f[1], {_TRIM.format()}, '', 'g') AS a, regexp_replace(f[2], {_TRIM.format()}, '', 'g') AS b
  FROM pl
),
pv AS (
  SELECT line_id, line, f, a, b,
         CASE WHEN regexp_full_match(a, {_DECIMAL}) THEN TRY_CAST(a AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(b, {_DECIMAL}) THEN TRY_CAST(b AS DOUBLE) END AS y
  FROM pf
),
pr AS (
  SELECT line_id, x, y,
         CASE WHEN line IS NULL THEN 'null'
              WHEN len(f) <> 2 THEN 'field_count'
              WHEN regexp_full_match(a, {_NON_FINITE}) OR regexp_full_match(b, {_NON_FINITE})
                   OR (x IS NOT NULL AND NOT isfinite(x)) OR (y IS NOT NULL AND NOT isfinite(y)) THEN 'not_finite'
              WHEN x IS NULL OR y IS NULL THEN 'not_number' END AS reason
  FROM pv
)"""

LINE_POINTS = f"{PARSED_LINES}, pts AS (SELECT line_id AS id, [x, y] AS vec FROM pr WHERE reason IS NULL)"


def centers_walk(points_cte: str, k: int = K, start: str | None = None) -> str:
    """CTEs ``first`` and ``walk``: farthest-first steps; rows of ``walk`` carry the center ``cid``."""
    first = start or f"SELECT id, vec FROM pts ORDER BY {rank('id')}, id LIMIT 1"
    return f"""{points_cte},
first AS ({first}),
walk AS (
  SELECT 1 AS step, p.id, p.vec, {sq('p.vec', 'f.vec')} AS sq, f.id AS cid, NULL::DOUBLE AS pick
  FROM pts p, first f
  UNION ALL
  SELECT step + 1, id, vec, least(sq, {sq('vec', 'nvec')}), nid, sqrt(maxsq)
  FROM (SELECT *, max(sq) OVER () AS maxsq,
               first_value(id) OVER (ORDER BY sq DESC, id) AS nid,
               first_value(vec) OVER (ORDER BY sq DESC, id) AS nvec
        FROM walk)
  WHERE step < {k} AND maxsq > 0
),
centers AS (SELECT DISTINCT step, cid AS id, pick FROM walk),
cvecs AS (SELECT c.step, c.id, p.vec FROM centers c JOIN pts p ON p.id = c.id)"""


def coreset_walk(points_cte: str, k: int = K, buckets: int = L) -> str:
    """CTEs ending in ``core(bucket, step, id)``: farthest-first within each bucket id mod L."""
    return f"""{points_cte},
bp AS (SELECT (((id % {buckets}) + {buckets}) % {buckets})::INT AS bucket, id, vec FROM pts),
first AS (SELECT bucket, id, vec FROM bp QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY {rank('id')}, id) = 1),
cwalk AS (
  SELECT 1 AS step, p.bucket, p.id, p.vec, {sq('p.vec', 'f.vec')} AS sq, f.id AS cid
  FROM bp p JOIN first f ON f.bucket = p.bucket
  UNION ALL
  SELECT step + 1, bucket, id, vec, least(sq, {sq('vec', 'nvec')}), nid
  FROM (SELECT *, max(sq) OVER (PARTITION BY bucket) AS maxsq,
               first_value(id) OVER (PARTITION BY bucket ORDER BY sq DESC, id) AS nid,
               first_value(vec) OVER (PARTITION BY bucket ORDER BY sq DESC, id) AS nvec
        FROM cwalk)
  WHERE step < {k} AND maxsq > 0
),
core AS (SELECT DISTINCT bucket, step::INT AS step, cid AS id FROM cwalk)"""


def greedy(points_cte: str, k: int = K) -> str:
    """CTEs ending in ``picked(step, id)``: greedy farthest-pair matching (n > k, k even)."""
    return f"""{points_cte},
pairs AS (SELECT a.id AS a, b.id AS b, {sq('a.vec', 'b.vec')} AS sq FROM pts a JOIN pts b ON a.id < b.id),
g AS (
  SELECT 0 AS rounds, []::BIGINT[] AS used
  UNION ALL
  SELECT rounds + 1, list_concat(used, [x.a, x.b])
  FROM g, LATERAL (SELECT a, b FROM pairs
                   WHERE NOT list_contains(g.used, a) AND NOT list_contains(g.used, b)
                   ORDER BY sq DESC, a, b LIMIT 1) x
  WHERE rounds < {k // 2}
),
last AS (SELECT used FROM g ORDER BY rounds DESC LIMIT 1),
picked AS (SELECT i::INT AS step, used[i] AS id FROM last, range(1, len(used) + 1) r(i))"""


PARSE_POINTS_SQL = f"WITH {PARSED_LINES} SELECT line_id AS id, [x, y] AS vec FROM pr WHERE reason IS NULL"

INVALID_POINT_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT reason, count(*)::BIGINT AS n, min(line_id) AS example_line_id FROM pr WHERE reason IS NOT NULL GROUP BY reason
"""

POINT_COUNTS_SQL = f"""
SELECT set_name, min(dim) AS dim, count(*) FILTER (WHERE {VALID})::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT ({VALID}))::BIGINT AS n_invalid
FROM point_sets GROUP BY set_name
"""

DUPLICATE_POINTS_SQL = f"""
WITH {SET_POINTS}
SELECT list_transform(vec, lambda x: x + 0.0) AS vec, count(*)::BIGINT AS n_points, min(id) AS min_id
FROM pts GROUP BY list_transform(vec, lambda x: x + 0.0) HAVING count(*) >= 2
"""

SAMPLE_POINTS_SQL = f"WITH {SET_POINTS} SELECT id, vec FROM pts ORDER BY {rank('id')}, id LIMIT {K}"

VECTOR_DISTANCE_SQL = f"""
WITH {SET_POINTS}, r AS (SELECT vec FROM pts ORDER BY id LIMIT 1)
SELECT p.id, {sq('p.vec', 'r.vec')} AS sqdist, sqrt({sq('p.vec', 'r.vec')}) AS dist FROM pts p, r
"""

PROBE_DISTANCES_SQL = f"""
WITH {SET_POINTS}, probes AS (SELECT id, vec FROM pts ORDER BY {rank('id')}, id LIMIT {K})
SELECT p.id, q.id AS probe_id, sqrt({sq('p.vec', 'q.vec')}) AS dist FROM pts p, probes q
"""

PAIRWISE_DISTANCES_SQL = f"""
WITH {SET_POINTS}
SELECT a.id AS id_a, b.id AS id_b, sqrt({sq('a.vec', 'b.vec')}) AS dist FROM pts a JOIN pts b ON a.id < b.id
"""

DIAMETER_EXACT_SQL = f"""
WITH {SET_POINTS}
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points,
       coalesce(sqrt(max({sq('a.vec', 'b.vec')})), 0.0) AS diameter
FROM pts a JOIN pts b ON a.id < b.id
"""

FARTHEST_PAIR_SQL = f"""
WITH {SET_POINTS}
SELECT a.id AS id_a, b.id AS id_b, sqrt({sq('a.vec', 'b.vec')}) AS dist
FROM pts a JOIN pts b ON a.id < b.id ORDER BY {sq('a.vec', 'b.vec')} DESC, a.id, b.id LIMIT 1
"""

MEAN_PAIRWISE_DISTANCE_SQL = f"""
WITH {SET_POINTS}
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points, avg(sqrt({sq('a.vec', 'b.vec')})) AS avg_distance
FROM pts a JOIN pts b ON a.id < b.id
"""

DIAMETER_PER_SET_SQL = f"""
WITH v AS (SELECT set_name, vec_id AS id, vec FROM point_sets WHERE {VALID}),
d AS (SELECT a.set_name, sqrt(max({sq('a.vec', 'b.vec')})) AS diameter
      FROM v a JOIN v b ON a.set_name = b.set_name AND a.id < b.id GROUP BY a.set_name),
s AS (SELECT set_name, count(*) FILTER (WHERE {VALID})::BIGINT AS n_points FROM point_sets GROUP BY set_name)
SELECT s.set_name, s.n_points, coalesce(d.diameter, 0.0) AS diameter FROM s LEFT JOIN d USING (set_name)
"""

DIAMETER_PER_HOUR_SQL = f"""
WITH v AS (SELECT vec_id AS id, vec, date_trunc('hour', timezone('UTC', captured_at)) AS hour
           FROM point_sets WHERE set_name = '{SET}' AND {VALID}),
d AS (SELECT a.hour, sqrt(max({sq('a.vec', 'b.vec')})) AS diameter
      FROM v a JOIN v b ON a.hour = b.hour AND a.id < b.id GROUP BY a.hour),
s AS (SELECT hour, count(*)::BIGINT AS n_points FROM v GROUP BY hour)
SELECT s.hour, s.n_points, coalesce(d.diameter, 0.0) AS diameter FROM s LEFT JOIN d USING (hour)
"""

DIAMETER_SAMPLED_SQL = f"""
WITH {SET_POINTS}, probes AS (SELECT id, vec FROM pts ORDER BY {rank('id')}, id LIMIT {K})
SELECT coalesce(sqrt(max({sq('p.vec', 'q.vec')})), 0.0) AS diameter_estimate FROM pts p, probes q
"""

K_CENTER_SQL = f"""
WITH RECURSIVE {centers_walk(SET_POINTS)}
SELECT step::INT AS step, id, pick AS pick_distance FROM centers
"""

DIAMETER_K_CENTER_SQL = f"""
WITH RECURSIVE {centers_walk(SET_POINTS)}
SELECT (SELECT count(*) FROM centers)::BIGINT AS n_centers,
       coalesce((SELECT sqrt(max({sq('a.vec', 'b.vec')})) FROM cvecs a JOIN cvecs b ON a.id < b.id), 0.0)
         AS diameter_estimate
"""

NEAREST_CENTER_DISTANCE_SQL = f"""
WITH RECURSIVE {centers_walk(SET_POINTS)}
SELECT p.id, c.id AS center_id, sqrt({sq('p.vec', 'c.vec')}) AS dist FROM pts p, cvecs c
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {sq('p.vec', 'c.vec')}, c.id) = 1
"""

COVERING_RADIUS_SQL = f"""
WITH RECURSIVE {centers_walk(SET_POINTS)},
near AS (SELECT p.id, min({sq('p.vec', 'c.vec')}) AS d FROM pts p, cvecs c GROUP BY p.id)
SELECT (SELECT count(*) FROM centers)::BIGINT AS n_centers, coalesce(sqrt(max(d)), 0.0) AS radius FROM near
"""

K_CENTER_ASSIGNMENT_SQL = f"""
WITH RECURSIVE {centers_walk(SET_POINTS)},
near AS (SELECT p.id, c.step, sqrt({sq('p.vec', 'c.vec')}) AS dist FROM pts p, cvecs c
         QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {sq('p.vec', 'c.vec')}, c.step) = 1)
SELECT c.step::INT AS step, c.id AS center_id, count(n.id)::BIGINT AS n_points, coalesce(max(n.dist), 0.0) AS radius
FROM centers c LEFT JOIN near n ON n.step = c.step GROUP BY c.step, c.id
"""

CORESET_SQL = f"WITH RECURSIVE {coreset_walk(SET_POINTS)} SELECT bucket, step, id FROM core"

CORESET_DIAMETER_SQL = f"""
WITH RECURSIVE {coreset_walk(SET_POINTS)},
cv AS (SELECT c.bucket, c.id, p.vec FROM core c JOIN pts p ON p.id = c.id),
near AS (SELECT p.id, min({sq('p.vec', 'c.vec')}) AS d FROM bp p JOIN cv c ON c.bucket = p.bucket GROUP BY p.id)
SELECT coalesce((SELECT sqrt(max({sq('a.vec', 'b.vec')})) FROM cv a JOIN cv b ON a.id < b.id), 0.0) AS diameter_estimate,
       coalesce(sqrt(max(d)), 0.0) AS max_radius FROM near
"""

CORESET_RADIUS_SQL = f"""
WITH RECURSIVE {coreset_walk(SET_POINTS)},
cv AS (SELECT c.bucket, c.id, p.vec FROM core c JOIN pts p ON p.id = c.id),
near AS (SELECT p.bucket, p.id, min({sq('p.vec', 'c.vec')}) AS d FROM bp p JOIN cv c ON c.bucket = p.bucket
         GROUP BY p.bucket, p.id)
SELECT n.bucket, count(*)::BIGINT AS n_points, (SELECT count(*) FROM core c WHERE c.bucket = n.bucket)::BIGINT AS n_centers,
       sqrt(max(d)) AS radius
FROM near n GROUP BY n.bucket
"""

GREEDY_MATCHING_SQL = f"WITH RECURSIVE {greedy(SET_POINTS)} SELECT step, id FROM picked"

# Greedy matching over the coreset, in coreset order: positions stand in for ids.
_CORE_POINTS = f"""{coreset_walk(SET_POINTS)},
cpos AS (SELECT row_number() OVER (ORDER BY bucket, step) AS pos, id FROM core),
mpts AS (SELECT c.pos AS id, p.vec FROM cpos c JOIN pts p ON p.id = c.id)"""

MAXIMIZE_DIVERSITY_SQL = f"""
WITH RECURSIVE {greedy(_CORE_POINTS).replace('FROM pts a JOIN pts b', 'FROM mpts a JOIN mpts b', 1)}
SELECT k.step, c.id FROM picked k JOIN cpos c ON c.pos = k.id
"""

DIAMETER_REPORT_SQL = f"""
WITH RECURSIVE {centers_walk(LINE_POINTS)},
probes AS (SELECT id, vec FROM pts ORDER BY {rank('id')}, id LIMIT {K})
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points,
       coalesce((SELECT sqrt(max({sq('a.vec', 'b.vec')})) FROM pts a JOIN pts b ON a.id < b.id), 0.0) AS diameter,
       coalesce((SELECT sqrt(max({sq('p.vec', 'q.vec')})) FROM pts p, probes q), 0.0) AS diameter_sampled,
       coalesce((SELECT sqrt(max({sq('a.vec', 'b.vec')})) FROM cvecs a JOIN cvecs b ON a.id < b.id), 0.0)
         AS diameter_k_center
"""

LOAD_POINTS_SQL = f"""
WITH {PARSED_LINES}
SELECT pr.line_id, [x, y] AS vec, l.file_name, l.arrived_at
FROM pr JOIN point_lines l USING (line_id) WHERE reason IS NULL
"""

STREAMING_POINT_LOAD_SQL = f"""
WITH {PARSED_LINES}
SELECT pr.line_id, [x, y] AS vec, l.arrived_at FROM pr JOIN point_lines l USING (line_id) WHERE reason IS NULL
"""

REFERENCE_SQL = {
    "load_points": LOAD_POINTS_SQL,
    "streaming_point_load": STREAMING_POINT_LOAD_SQL,
    "parse_points": PARSE_POINTS_SQL,
    "invalid_point_lines": INVALID_POINT_LINES_SQL,
    "point_counts": POINT_COUNTS_SQL,
    "duplicate_points": DUPLICATE_POINTS_SQL,
    "sample_points": SAMPLE_POINTS_SQL,
    "vector_distance": VECTOR_DISTANCE_SQL,
    "probe_distances": PROBE_DISTANCES_SQL,
    "pairwise_distances": PAIRWISE_DISTANCES_SQL,
    "diameter_exact": DIAMETER_EXACT_SQL,
    "farthest_pair": FARTHEST_PAIR_SQL,
    "mean_pairwise_distance": MEAN_PAIRWISE_DISTANCE_SQL,
    "diameter_per_set": DIAMETER_PER_SET_SQL,
    "diameter_per_hour": DIAMETER_PER_HOUR_SQL,
    "diameter_sampled": DIAMETER_SAMPLED_SQL,
    "k_center": K_CENTER_SQL,
    "diameter_k_center": DIAMETER_K_CENTER_SQL,
    "nearest_center_distance": NEAREST_CENTER_DISTANCE_SQL,
    "covering_radius": COVERING_RADIUS_SQL,
    "k_center_assignment": K_CENTER_ASSIGNMENT_SQL,
    "coreset": CORESET_SQL,
    "coreset_diameter": CORESET_DIAMETER_SQL,
    "coreset_radius": CORESET_RADIUS_SQL,
    "greedy_matching": GREEDY_MATCHING_SQL,
    "maximize_diversity": MAXIMIZE_DIVERSITY_SQL,
    "diameter_report": DIAMETER_REPORT_SQL,
}
