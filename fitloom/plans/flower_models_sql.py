"""Brute-force DuckDB reference queries for ``fitloom.plans.flower_models``."""

from fitloom.plans.inputs_sql import LABELLED_FLOWERS_CTE

FLOWER_NAIVE_BAYES = f"""
WITH {LABELLED_FLOWERS_CTE},
cells AS (SELECT flower_id, species, is_train, unnest(range(4)) AS dim, unnest(features) AS x FROM labelled_flowers),
model AS (
    SELECT species AS candidate, dim, count(*) AS n, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM cells WHERE is_train GROUP BY dim)) AS v
    FROM cells WHERE is_train GROUP BY species, dim),
scores AS (
    SELECT flower_id, species, candidate, ln(n) - sum(ln(2 * pi() * v) + (x - mean) ** 2 / v ORDER BY dim) / 2 AS score
    FROM cells JOIN model USING (dim) WHERE NOT is_train GROUP BY flower_id, species, candidate, n)
SELECT flower_id, species, first(candidate ORDER BY score DESC, candidate) AS prediction,
       1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY flower_id) AS best FROM scores) GROUP BY ALL"""

FLOWER_KNN_CLASSIFY = f"""
WITH {LABELLED_FLOWERS_CTE},
voters AS (
    SELECT q.flower_id,
           unnest(min((round(list_distance(q.features, t.features) ** 2, 6), t.flower_id, t.species), 5)) AS v
    FROM labelled_flowers AS q, labelled_flowers AS t WHERE t.is_train AND NOT q.is_train GROUP BY q.flower_id),
winners AS (
    SELECT flower_id, v[3] AS prediction, count(*)::INT AS votes FROM voters GROUP BY flower_id, v[3]
    QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY count(*) DESC, min(v)) = 1)
SELECT flower_id, species, prediction, votes
FROM labelled_flowers LEFT JOIN winners USING (flower_id) WHERE NOT is_train"""
