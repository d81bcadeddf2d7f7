"""Brute-force DuckDB reference queries for ``fitloom.plans.digits``."""

from fitloom.plans.inputs_sql import LABELLED_DIGITS_CTE

_NEIGHBOR_COUNTS = "[1, 3, 5, 10, 20, 30, 40, 50, 60]"
_TEST_QUERY = "SELECT * FROM labelled_digits WHERE NOT is_train"

ACCURACY_AGGREGATES = """count(digit_id) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_test, 0) AS accuracy"""


def _ranked_ctes(
    query_sql: str = _TEST_QUERY, join_condition: str = "t.is_train"
) -> str:
    return f"""{LABELLED_DIGITS_CTE},
queries AS ({query_sql}),
ranked AS (
    SELECT q.digit_id, q.label, t.digit_id AS neighbor_id, t.label AS neighbor_label,
           list_distance(q.vector, t.vector) AS distance,
           row_number() OVER (PARTITION BY q.digit_id ORDER BY distance, t.digit_id)::INT AS neighbor_rank
    FROM (SELECT *, pixels::DOUBLE[] AS vector FROM queries) AS q,
         (SELECT *, pixels::DOUBLE[] AS vector FROM labelled_digits) AS t
    WHERE {join_condition})"""


def classification_ctes(
    ks: str, query_sql: str = _TEST_QUERY, join_condition: str = "t.is_train"
) -> str:
    """Build the CTEs for ``classified``, which has one prediction per query image and k in the SQL list ``ks``."""
    return f"""{_ranked_ctes(query_sql, join_condition)},
tallies AS (
    SELECT k, digit_id, neighbor_label AS prediction, count(*)::INT AS votes, min(neighbor_rank) AS best_rank
    FROM (SELECT *, unnest({ks}) AS k FROM ranked WHERE neighbor_rank <= list_max({ks}))
    WHERE neighbor_rank <= k GROUP BY ALL),
winners AS (SELECT * FROM tallies QUALIFY row_number() OVER (PARTITION BY k, digit_id ORDER BY -votes, best_rank) = 1),
classified AS (SELECT * FROM (SELECT *, unnest({ks}) AS k FROM queries) LEFT JOIN winners USING (k, digit_id))"""


KNN_ACCURACY_SWEEP = f"""
WITH {classification_ctes(_NEIGHBOR_COUNTS)}
SELECT k, {ACCURACY_AGGREGATES} FROM (SELECT unnest({_NEIGHBOR_COUNTS}) AS k) LEFT JOIN classified USING (k) GROUP BY k"""

KNN_CROSS_VALIDATE = f"""
WITH {classification_ctes(_NEIGHBOR_COUNTS, "SELECT * FROM labelled_digits", "q.pos % 5 <> t.pos % 5")}
SELECT k, (pos % 5)::INT AS fold, {ACCURACY_AGGREGATES} FROM classified GROUP BY k, fold"""

KNN_JOIN = f"""
WITH {_ranked_ctes()}
SELECT digit_id AS query_id, neighbor_rank, neighbor_id, neighbor_label, distance
FROM ranked WHERE neighbor_rank <= 60"""

KNN_CLASSIFY_UNLABELLED = f"""
WITH {classification_ctes("[5]", "SELECT * FROM complete_digits WHERE label IS NULL", "true")}
SELECT digit_id, prediction, votes, neighbor_id AS nearest_id
FROM classified LEFT JOIN (SELECT * FROM ranked WHERE neighbor_rank = 1) USING (digit_id)"""

KNN_CONFUSION_MATRIX = f"""
WITH {classification_ctes("[5]")}
SELECT label, prediction, count(*) AS n_images FROM classified WHERE prediction IS NOT NULL GROUP BY ALL"""

KNN_CLASSIFICATION_REPORT = f"""
WITH {classification_ctes("[3]")},
scored AS (SELECT * FROM classified WHERE prediction IS NOT NULL),
owned AS (SELECT label, count(*) AS n_own, count(*) FILTER (prediction = label) AS n_correct FROM scored GROUP BY ALL),
given AS (SELECT prediction AS label, count(*) AS n_given FROM scored GROUP BY prediction),
classes AS (
    SELECT label, coalesce(n_correct / n_given, 0) AS p, coalesce(n_correct / n_own, 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f, coalesce(n_own, 0) AS n
    FROM owned FULL JOIN given USING (label))
SELECT 'class' AS kind, label, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL
SELECT 'macro', '', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted', '', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes HAVING count(*) > 0"""

KNN_ACCURACY_BY_WRITER = f"WITH {classification_ctes('[1]')} SELECT writer_id, {ACCURACY_AGGREGATES} FROM classified GROUP BY writer_id"

DIGIT_CLASS_DISTANCES = f"""
WITH {_ranked_ctes()}
SELECT label AS test_label, neighbor_label AS train_label, count(*) AS n_pairs,
       min(distance) AS min_distance, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM ranked GROUP BY ALL"""

DIGIT_LABELED_VECTORS = (
    "SELECT digit_id AS id, pixels AS features, label FROM digit_images"
)

DIGIT_SPLIT_TRAIN_TEST = f"""
WITH {LABELLED_DIGITS_CTE} SELECT digit_id, pos, label, if(is_train, 'train', 'test') AS split FROM labelled_digits"""

DIGIT_FIRST_PER_LABEL = f"""
WITH {LABELLED_DIGITS_CTE}
SELECT label, digit_id, pixels FROM labelled_digits QUALIFY digit_id = min(digit_id) OVER (PARTITION BY label)"""

DIGIT_CLASS_MEANS = f"""
WITH {LABELLED_DIGITS_CTE}
SELECT label, pixel, count(*) AS n_images, avg(shade) AS mean
FROM (SELECT label, unnest(range(784))::INT AS pixel, unnest(pixels) AS shade FROM labelled_digits) GROUP BY ALL"""
