"""DuckDB reference queries for the scoring jobs in ``fitloom.plans.clustering``."""

from fitloom.plans.inputs_sql import USABLE_POINTS_CTE, squared_distance


def nearest_centers_ctes(k: int) -> str:
    """Build the ``distances`` (every valid point to every center for ``k``) and ``nearest`` CTEs."""
    return f"""{USABLE_POINTS_CTE},
distances AS (
    SELECT point_id, observed_at, component AS cluster, {squared_distance("features", "center")} AS sq_distance
    FROM usable_points, cluster_starts WHERE k = {k}),
nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq_distance, cluster) = 1)"""


KMEANS_ASSIGN = f"""
WITH {nearest_centers_ctes(9)} SELECT point_id, cluster, sq_distance FROM points LEFT JOIN nearest USING (point_id)"""

POINTS_CENTER_DISTANCES = f"""
WITH {nearest_centers_ctes(9)} SELECT point_id, cluster, sqrt(sq_distance) AS distance FROM distances"""
