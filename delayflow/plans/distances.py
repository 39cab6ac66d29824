"""Plans for route distances and shortest paths in the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayflow.jobs import distances as jobs
from delayflow.operators import distances, network
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table


def export_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mean distance of every directed route, and read it back."""
    workspace = scratch_workspace(spark, data_dir)
    jobs.export_distances(workspace)
    return jobs.read_exported_distances(workspace)


EXPORT_ROUTE_DISTANCES_SQL = f"""
SELECT origin, dest, avg({sql.finite_or_null("distance")}) AS distance FROM flights GROUP BY 1, 2
"""


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by mean distance, using an ad hoc Spark SQL query."""
    return scratch_workspace(spark, data_dir).sql("""
        SELECT origin, dest, count(*) AS flight_count, avg(distance) AS distance
        FROM {flights}
        WHERE origin <> '' AND dest <> '' AND abs(distance) < double('Infinity')
        GROUP BY origin, dest
        ORDER BY distance DESC, origin, dest
        LIMIT 20
        """)


LONGEST_ROUTES_SQL = """
SELECT origin, dest, count(*) AS flight_count, avg(distance) AS distance FROM flights
WHERE origin <> '' AND dest <> '' AND isfinite(distance) GROUP BY 1, 2 ORDER BY 4 DESC, 1, 2 LIMIT 20
"""


def import_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending revisions into the distance lookup table and return its contents."""
    workspace = scratch_workspace(spark, data_dir)
    jobs.import_revisions(workspace, workspace.table_path("distance_lines"))
    return jobs.distance_table(workspace).read().drop("flight_count")


IMPORT_DISTANCES_SQL = f"""
WITH revisions AS (
    SELECT line_no,
        coalesce(nullif({sql.json_text("origin")}, ''), {sql.json_text("Origin")}, '') AS origin,
        coalesce(nullif({sql.json_text("dest")}, ''), {sql.json_text("Dest")}, '') AS dest,
        CASE
            WHEN json_type(doc, '$.distance') <> 'NULL'
            THEN coalesce({sql.json_number("distance")}, {sql.parse_decimal(sql.json_text("distance"))})
            WHEN list_contains(json_keys(doc), 'Distance')
            THEN coalesce({sql.json_number("Distance")}, {sql.parse_decimal(sql.json_text("Distance"))})
            ELSE 0
        END AS distance
    FROM {sql.documents("distance_lines", "line_text")} WHERE doc IS NOT NULL
)
SELECT DISTINCT ON (origin, dest) origin, dest, distance
FROM (SELECT * FROM revisions WHERE isfinite(distance) UNION ALL BY NAME SELECT * FROM stored_distances)
ORDER BY origin, dest, line_no DESC NULLS LAST
"""


def load_distance_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revisions into the document collection twice, overwriting it each time, and return its contents."""
    workspace = scratch_workspace(spark, data_dir)
    for _ in range(2):
        jobs.load_collection(
            workspace, workspace.table_path("distance_lines"), replace=True
        )
    return jobs.distance_collection(workspace).read()


LOAD_DISTANCE_COLLECTION_SQL = rf"""
SELECT line_no, {sql.json_text("Origin")} AS origin, {sql.json_text("Dest")} AS dest,
    {sql.json_number("Distance")} AS distance, regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS document
FROM {sql.documents("distance_lines", "line_text")} WHERE doc IS NOT NULL
"""


def reconcile_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lookup table with the flight history to find missing, unused and mismatched routes."""
    return distances.reconcile_distances(
        table(spark, data_dir, "flights"), table(spark, data_dir, "stored_distances")
    )


RECONCILE_ROUTE_DISTANCES_SQL = f"""
SELECT origin, dest, coalesce(flights, 0) AS flight_count, flown_distance, {sql.finite_or_null("distance")} AS stored_distance,
    CASE
        WHEN s.origin IS NULL THEN 'not_stored'
        WHEN flights IS NULL THEN 'not_flown'
        WHEN flown_distance IS NULL OR stored_distance IS NULL THEN 'unknown'
        WHEN abs(flown_distance - stored_distance) > 10 THEN 'differs'
        ELSE 'agrees'
    END AS status
FROM (
    SELECT origin, dest, count(*) AS flights, avg({sql.finite_or_null("distance")}) AS flown_distance FROM flights GROUP BY 1, 2
) f
FULL JOIN stored_distances s USING (origin, dest)
WHERE origin <> '' AND dest <> ''
"""


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance over flown routes for every pair of connected airports."""
    return network.shortest_distances(table(spark, data_dir, "flights"))


SHORTEST_ROUTE_DISTANCES_SQL = """
WITH RECURSIVE routes AS (
    SELECT origin, dest, min(distance) AS miles FROM flights
    WHERE origin <> '' AND dest <> '' AND origin <> dest AND isfinite(distance) AND distance > 0 GROUP BY 1, 2
), trips(origin, dest, miles) USING KEY (origin, dest) AS (
    SELECT * FROM routes
    UNION ALL (
        SELECT t.origin, r.dest, min(t.miles + r.miles)
        FROM trips t JOIN routes r ON r.origin = t.dest AND r.dest <> t.origin
        LEFT JOIN recurring.trips known ON known.origin = t.origin AND known.dest = r.dest
        WHERE known.miles IS NULL OR t.miles + r.miles < known.miles GROUP BY 1, 2
    )
)
SELECT origin, dest, trips.miles AS path_distance, routes.miles AS direct_distance
FROM trips LEFT JOIN routes USING (origin, dest)
"""


def fewest_legs_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum leg count for each requested carrier and route, or null if it is unreachable."""
    return network.fewest_legs(
        table(spark, data_dir, "request_forms"), table(spark, data_dir, "flights")
    )


FEWEST_LEGS_FOR_REQUESTS_SQL = """
WITH RECURSIVE routes AS (
    SELECT DISTINCT carrier, origin, dest FROM flights WHERE origin <> '' AND dest <> ''
), asked AS (
    SELECT carrier, origin, dest, count(*) AS form_count FROM request_forms
    WHERE carrier <> '' AND origin <> '' AND dest <> '' GROUP BY ALL
), reached(carrier, origin, dest, leg_count) USING KEY (carrier, origin, dest) AS (
    SELECT DISTINCT carrier, origin, origin, 0 FROM asked
    UNION ALL (
        SELECT DISTINCT t.carrier, t.origin, r.dest, t.leg_count + 1
        FROM reached t JOIN routes r ON r.carrier = t.carrier AND r.origin = t.dest
        ANTI JOIN recurring.reached known
            ON known.carrier = t.carrier AND known.origin = t.origin AND known.dest = r.dest
    )
)
SELECT * FROM asked LEFT JOIN reached USING (carrier, origin, dest)
"""
