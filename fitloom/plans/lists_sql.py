"""Equivalent DuckDB queries for the jobs in ``fitloom.plans.lists``."""

NUMBER_LISTS_MAP_FILTER = """
SELECT list_id,
       list_transform(numbers, lambda n: n::DOUBLE * (n::DOUBLE - 1) / 2) AS pair_counts,
       list_filter(numbers, lambda n: n > 25) AS above_25
FROM number_lists"""

NUMBER_LISTS_TO_TABLE = f"""
SELECT list_id, 's' || (r + 1) AS row_key, {", ".join(f"numbers[7 * r + {c}] AS f{c}" for c in range(1, 8))}
FROM (SELECT *, unnest(range(5)) AS r FROM number_lists WHERE len(numbers) = 35)"""

DIGIT_RESHAPE_FLATTEN = """
SELECT digit_id, list_transform(range(28), lambda r: pixels[28 * r + 1:28 * r + 28]) AS grid, pixels AS flat
FROM digit_images WHERE len(pixels) = 784"""

TABLE_SHAPES = """
SELECT table_name, coalesce(len(items), -1)::INT AS width, count(*) AS n_rows,
       count(*) FILTER (len(list_filter(items, lambda x: isfinite(x))) < len(items)) AS n_incomplete
FROM (SELECT 'points' AS table_name, features AS items FROM points
      UNION ALL SELECT 'digit_images', pixels::DOUBLE[] FROM digit_images
      UNION ALL SELECT 'number_lists', numbers::DOUBLE[] FROM number_lists)
GROUP BY ALL"""
