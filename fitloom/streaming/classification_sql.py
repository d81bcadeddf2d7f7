"""DuckDB reference queries for the final results of ``fitloom.streaming.classification``."""

from fitloom.plans.digits_sql import ACCURACY_AGGREGATES, classification_ctes
from fitloom.plans.inputs_sql import LABELLED_FLOWERS_CTE

STREAM_KNN_ACCURACY = f"WITH {classification_ctes('[10]')} SELECT label, {ACCURACY_AGGREGATES} FROM classified GROUP BY label"

STREAM_NAIVE_BAYES_FIT = f"""
WITH {LABELLED_FLOWERS_CTE}
SELECT species, measure, count(*) AS n_flowers, count(*) / (SELECT count(*) FROM labelled_flowers) AS prior,
       avg(x) AS mean, var_pop(x) AS variance
FROM (SELECT species, unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
             unnest(features) AS x
      FROM labelled_flowers)
GROUP BY species, measure"""
