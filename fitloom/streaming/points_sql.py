"""DuckDB reference queries for the final results of ``fitloom.streaming.points``."""

from fitloom.plans.clustering_sql import nearest_centers_ctes
from fitloom.plans.inputs_sql import PARSED_POINT_LINES_CTE

STREAM_POINT_CSV_INGEST = f"""
WITH {PARSED_POINT_LINES_CTE}
SELECT line_id, file_name, {", ".join(f"numbers[{i + 1}] AS x{i}" for i in range(8))}
FROM parsed_point_lines WHERE outcome = 'loaded'"""

STREAM_CLUSTER_WINDOWS = f"""
WITH {nearest_centers_ctes(2)}
SELECT date_trunc('hour', observed_at) AS window_start, cluster, count(*) AS n_points, sum(sq_distance) AS sse
FROM nearest WHERE observed_at IS NOT NULL GROUP BY ALL"""
