"""Equivalent DuckDB queries for the jobs in ``fitloom.plans.points``."""

from fitloom.plans.inputs_sql import PARSED_POINT_LINES_CTE, USABLE_POINTS_CTE

_WEIGHTED_CTE = f"""{USABLE_POINTS_CTE},
weighted AS (
    SELECT point_id, source_id, weight, unnest(range(8))::INT AS dim, unnest(features) AS x
    FROM usable_points WHERE weight > 0 AND isfinite(weight))"""

_Z_SCORE_TEMPLATE = "(features[{0} + 1] - avg(features[{0} + 1]) OVER ()) / nullif(stddev(features[{0} + 1]) OVER (), 0) AS z{0}"

POINT_CSV_LOAD = f"""
WITH {PARSED_POINT_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'blank') AS n_blank,
       count(*) FILTER (outcome = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (outcome = 'not_numeric') AS n_not_numeric,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       sum(list_sum(list_transform(numbers, lambda x: abs(x)))) FILTER (outcome = 'loaded') AS sum_abs
FROM parsed_point_lines GROUP BY ALL"""

POINTS_WRITE_PARTITIONED = """
SELECT point_id, observed_at::DATE AS observed_day, source_id, observed_at, weight, len(features)::INT AS n_features,
       len(list_filter(features, lambda x: isfinite(x)))::INT AS n_finite
FROM points"""

POINTS_STANDARDIZE = f"""
WITH {USABLE_POINTS_CTE} SELECT point_id, {", ".join(map(_Z_SCORE_TEMPLATE.format, range(8)))} FROM usable_points"""

POINTS_COVARIANCE = f"""
WITH {USABLE_POINTS_CTE},
entries AS (SELECT features, unnest(range(64)) AS entry FROM usable_points)
SELECT (entry // 8)::INT AS i, (entry % 8)::INT AS j, count(features) AS n_points,
       covar_samp(features[entry // 8 + 1], features[entry % 8 + 1]) AS cov
FROM range(64) AS matrix(entry) LEFT JOIN entries USING (entry) GROUP BY entry"""

POINTS_WEIGHTED_MEAN = f"""
WITH {_WEIGHTED_CTE}
SELECT source_id, dim, count(*) AS n_points, sum(weight) AS total_weight, sum(weight * x) / sum(weight) AS mean
FROM weighted WHERE source_id IS NOT NULL GROUP BY ALL"""

POINTS_WEIGHTED_COVARIANCE = f"""
WITH {_WEIGHTED_CTE},
centred AS (
    SELECT *, x - sum(weight * x) OVER (PARTITION BY dim) / sum(weight) OVER (PARTITION BY dim) AS gap FROM weighted)
SELECT a.dim AS i, b.dim AS j, sum(a.weight) AS total_weight, sum(a.weight * a.gap * b.gap) / sum(a.weight) AS cov
FROM centred AS a JOIN centred AS b USING (point_id) GROUP BY ALL"""

POINTS_SOURCE_COVARIANCE = f"""
WITH {_WEIGHTED_CTE},
centred AS (
    SELECT *, x - sum(weight * x) OVER own / sum(weight) OVER own AS gap
    FROM weighted WHERE source_id IS NOT NULL WINDOW own AS (PARTITION BY source_id, dim))
SELECT a.source_id, a.dim AS i, b.dim AS j, count(*) AS n_points, sum(a.weight) AS total_weight,
       sum(a.weight * a.gap * b.gap) / sum(a.weight) AS cov
FROM centred AS a JOIN centred AS b USING (point_id) GROUP BY ALL"""

POINTS_WITH_POSITION = """
SELECT point_id, observed_at, row_number() OVER (ORDER BY observed_at NULLS LAST, point_id) - 1 AS pos FROM points"""
