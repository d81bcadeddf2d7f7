"""Equivalent DuckDB queries for the jobs in ``fitloom.plans.scans`` that do not decode images."""

from fitloom.plans.inputs_sql import csv_cells, parse_double, parse_bigint

_PICTURES_CTE = """pictures AS (
    SELECT file_id, folder AS patient, file_name, content FROM scan_files
    WHERE regexp_full_match(folder, 'Patient_[0-9]+') AND ends_with(file_name, '_thresh.png'))"""

_RECORDS_CTE = rf"""records AS (
    SELECT *, list_transform({csv_cells("record")}, lambda cell: trim(cell, ' ')) AS cells
    FROM (SELECT *, regexp_replace(line_text, '\A\x{{FEFF}}|\r\z', '', 'g') AS record FROM label_lines)
    WHERE trim(record, ' ') <> ''),
headers AS (SELECT file_name, sent_at, arg_min(cells, line_id) AS header FROM records WHERE line_no = 1 GROUP BY ALL),
body AS (SELECT * FROM records WHERE line_no > 1)"""

_MERGED_CTE = rf"""{_RECORDS_CTE},
merged AS (
    SELECT line_id, file_name, sent_at, line_no, replace(file_name, '_Labels.csv', '') AS patient,
           {parse_bigint("cells[list_position(header, 'IC')]")} AS ic, 'IC_' || ic || '_thresh.png' AS image_name,
           {parse_bigint("cells[list_position(header, 'Label')]")} AS given, if(given >= 1, 1, given) AS label
    FROM body JOIN headers USING (file_name, sent_at)
    WHERE regexp_full_match(file_name, 'Patient_[0-9]+_Labels\.csv') AND len(cells) = len(header) AND ic IS NOT NULL
      AND list_sort(list_filter(header, lambda name: name IN ('IC', 'Label'))) = ['IC', 'Label'])"""

LABEL_CSV_SCHEMAS = f"""
WITH {_RECORDS_CTE},
cells AS (
    SELECT file_name, sent_at, column_no, column_name, line_id, nullif(cells[column_no + 1], '') AS cell
    FROM (SELECT *, unnest(range(len(header)))::INT AS column_no, unnest(header) AS column_name FROM headers)
    LEFT JOIN body USING (file_name, sent_at))
SELECT file_name, sent_at, column_no, column_name,
       CASE count(cell) WHEN 0 THEN NULL
                        WHEN count({parse_bigint("cell")}) THEN 'bigint'
                        WHEN count({parse_double("cell")}) THEN 'double'
                        ELSE 'string' END AS inferred_type,
       count(line_id) AS n_rows, count(line_id) - count(cell) AS n_missing
FROM cells GROUP BY ALL"""

SCAN_LABELS_MERGE = f"""
WITH {_MERGED_CTE}
SELECT line_id, row_number() OVER (ORDER BY file_name, sent_at, line_no, line_id) - 1 AS pos,
       patient, ic, image_name, label
FROM merged"""

SCAN_LABELS_UPSERT = f"""
WITH {_MERGED_CTE}
SELECT patient, ic, image_name, label, sent_at FROM merged WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient, ic ORDER BY sent_at DESC, line_no DESC, line_id DESC) = 1"""

SCAN_LABEL_AUDIT = f"""
WITH {_PICTURES_CTE}, {_MERGED_CTE},
audit AS (
    SELECT patient, image_name, min(file_id) AS file_id, count(DISTINCT line_id) AS n_labels,
           min(label) AS lowest, max(label) AS highest
    FROM (SELECT file_id, patient, file_name AS image_name FROM pictures)
    FULL JOIN (SELECT * FROM merged WHERE label IN (0, 1)) USING (patient, image_name)
    GROUP BY ALL)
SELECT patient, image_name, file_id, n_labels,
       CASE WHEN file_id IS NULL THEN 'no_picture' WHEN n_labels = 0 THEN 'no_label'
            WHEN lowest < highest THEN 'conflict' ELSE 'ok' END AS status,
       if(status = 'ok', lowest, NULL)::INT AS label
FROM audit"""

SCAN_LIST_IMAGES = f"""
WITH {_PICTURES_CTE}
SELECT file_id, patient, file_name, patient || '/' || file_name AS path, octet_length(content) AS n_bytes
FROM pictures"""

SCAN_SPLIT_BY_PATIENT = f"""
WITH {_PICTURES_CTE}
SELECT file_id, patient, file_name, if(patient = 'Patient_5', 'test', 'train') AS split FROM pictures"""
