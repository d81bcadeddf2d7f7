"""DuckDB reference queries for ``fitloom.plans.flowers``."""

from fitloom.plans.inputs_sql import LOADED_FLOWERS_CTE

_MEASURES = "sepal_length, sepal_width, petal_length, petal_width"

_CELLS_CTE = f"""cells AS MATERIALIZED (
    SELECT row_no, unnest(string_split('{_MEASURES}', ', ')) AS measure, unnest([{_MEASURES}]) AS x
    FROM (SELECT *, row_number() OVER () AS row_no FROM flowers))"""

_BINNED_CTE = f"""{_CELLS_CTE},
ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS least, max(x) + if(min(x) = max(x), 0.5, 0) AS most
    FROM cells WHERE isfinite(x) GROUP BY measure),
binned AS (
    SELECT row_no, measure, least(9, floor(10 * (x - least) / (most - least) + 1e-9))::INT AS bin
    FROM cells JOIN ranges USING (measure) WHERE isfinite(x))"""

FLOWER_CSV_LOAD = f"WITH {LOADED_FLOWERS_CTE} SELECT * FROM loaded_flowers"

FLOWER_UNION_SOURCES = f"""
WITH {LOADED_FLOWERS_CTE}
SELECT origin, flower_id, line_id, file_name, {_MEASURES}, species
FROM (SELECT 'table' AS origin, * FROM flowers UNION ALL BY NAME SELECT 'csv' AS origin, * FROM loaded_flowers)"""

FLOWER_TO_MATRIX = f"""
SELECT flower_id, list_transform([{_MEASURES}], lambda x: if(isnan(x), NULL, x)) AS features, species AS label
FROM flowers"""

FLOWER_SPLIT_TAIL = """
SELECT flower_id, row_number() OVER (ORDER BY flower_id) - 1 AS pos, species,
       if(pos < 4 * count(*) OVER () // 5, 'train', 'validation') AS split
FROM (SELECT DISTINCT flower_id, species FROM flowers)"""

FLOWER_COLUMN_STATS = f"""
WITH {_CELLS_CTE}
SELECT measure, count(x) AS n_values, (SELECT count(*) FROM flowers) - count(x) AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT unnest(string_split('{_MEASURES}', ', ')) AS measure)
LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (measure)
GROUP BY measure"""

FLOWER_BOX_STATS = f"""
WITH {_CELLS_CTE},
boxes AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM cells WHERE isfinite(x) GROUP BY measure)
SELECT measure, count(*) AS n_values, q1, median, q3,
       min(x) FILTER (x >= low_fence) AS whisker_low, max(x) FILTER (x <= high_fence) AS whisker_high,
       count(*) FILTER (x < low_fence) AS n_low, count(*) FILTER (x > high_fence) AS n_high
FROM cells JOIN boxes USING (measure) WHERE isfinite(x) GROUP BY ALL"""

FLOWER_HISTOGRAMS = f"""
WITH {_BINNED_CTE}
SELECT measure, bin, least + bin * (most - least) / 10 AS low, least + (bin + 1) * (most - least) / 10 AS high,
       count(row_no) AS n_values
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN binned USING (measure, bin) GROUP BY ALL"""

FLOWER_SCATTER_MATRIX = f"""
WITH {_BINNED_CTE}
SELECT a.measure AS x_measure, b.measure AS y_measure, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n_rows
FROM binned AS a JOIN binned AS b USING (row_no) GROUP BY ALL"""
