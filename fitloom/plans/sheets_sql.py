"""DuckDB reference queries for the jobs in ``fitloom.plans.sheets``."""

_DERIVED_CTE = """derived AS (
    SELECT row_id, row_key, f6, f7,
           TRY_CAST(f1::HUGEINT + f2 AS BIGINT) AS f9,
           CASE WHEN f3 = 0 THEN '-infinity'::DOUBLE WHEN f3 > 0 THEN ln(f3) END AS f10,
           (f4 - avg(f4) OVER ()) / nullif(stddev_samp(f4) OVER (), 0) AS f11,
           CASE WHEN f5 > 50 THEN 1 ELSE 0 END AS f12
    FROM sheet_rows)"""

_TAGS_SUBQUERY = (
    "(SELECT *, row_number() OVER (ORDER BY tag_id) - 1 AS pos FROM sheet_tags)"
)

_TAGGED_CTE = f"""{_DERIVED_CTE},
tagged AS (
    SELECT * FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM derived) JOIN {_TAGS_SUBQUERY} USING (pos)
    WHERE f8 IS NOT NULL)"""

_MEAN_AGGREGATES = "avg(f9) FILTER (f12 = 0) AS mean_flag_0, avg(f9) FILTER (f12 = 1) AS mean_flag_1, avg(f9) AS mean_all"

SHEET_REPORT = f"WITH {_TAGGED_CTE} SELECT f8, f12, avg(f9) AS mean_f9, count(*) AS n_rows FROM tagged GROUP BY ALL"

SHEET_DERIVED_COLUMNS = f"WITH {_DERIVED_CTE} SELECT * FROM derived"

SHEET_MASK_ANY = f"WITH {_DERIVED_CTE} SELECT row_id, row_key, f6, f7, f11 FROM derived WHERE f6 < f7 OR f11 > 0"

SHEET_MASK_ALL = f"WITH {_DERIVED_CTE} SELECT row_id, row_key, f6, f7, f11 FROM derived WHERE f6 > f7 AND f11 > 0"

SHEET_PIVOT_MARGINS = f"""
WITH {_TAGGED_CTE}
SELECT false AS is_total, f8, {_MEAN_AGGREGATES} FROM tagged GROUP BY f8
UNION ALL
SELECT true, 'All', {_MEAN_AGGREGATES} FROM tagged"""

SHEET_SELECT_COLUMN = "SELECT row_id, row_key, f1 FROM sheet_rows"

SHEET_LOOKUP_ROW = "SELECT * FROM sheet_rows WHERE row_key = 's3'"

SHEET_LOOKUP_CELL = "SELECT row_id, f6 FROM sheet_rows WHERE row_key = 's4'"

SHEET_SLICE_LABELS = """
SELECT row_id, row_key, f5, f6 FROM sheet_rows
WHERE row_id >= (SELECT min(row_id) FROM sheet_rows WHERE row_key = 's2')
  AND row_id <= (SELECT max(row_id) FROM sheet_rows WHERE row_key = 's3')"""

SHEET_FILTER_THRESHOLD = "SELECT * FROM sheet_rows WHERE f1 > 25"

SHEET_ATTACH_BY_POSITION = f"""
SELECT pos, row_id, row_key, tag_id, f8
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM sheet_rows) FULL JOIN {_TAGS_SUBQUERY} USING (pos)"""

SHEET_APPLY_FUNCTION = """
SELECT row_id, f7::DOUBLE * (f7::DOUBLE - 1) / 2 AS pair_count, CASE WHEN f5 > 50 THEN 1 ELSE 0 END AS flag
FROM sheet_rows"""
