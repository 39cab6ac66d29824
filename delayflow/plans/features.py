"""Plans for extracting, sampling and encoding features for the classifier."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from delayflow.functions.values import finite
from delayflow.jobs import features as jobs
from delayflow.jobs import training
from delayflow.models.classifier import CLASSIFIER_FEATURES, prepare_training_rows
from delayflow.models.encoding import Encoder
from delayflow.operators import features
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table
from delayflow.schemas import REQUEST_MONDAY
from delayflow.sources.scratch import materialize

REFRESHED_FROM = datetime(2025, 1, 1, tzinfo=UTC)


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted, compressed feature export for the full flight history, and read it back."""
    workspace = scratch_workspace(spark, data_dir)
    jobs.export_features(workspace)
    return jobs.read_exported_features(workspace)


EXTRACT_FEATURES_SQL = f"""
SELECT flight_num, typed AS flight_date, day_of_month, day_of_week, dayofyear(typed)::INTEGER AS day_of_year,
    carrier, origin, dest, distance, dep_delay, arr_delay, departs AS crs_dep_time,
    CASE WHEN arrives < departs THEN arrives + INTERVAL 1 DAY ELSE arrives END AS crs_arr_time
FROM (
    SELECT *, {sql.parse_date("flight_date")} AS typed,
        typed + {sql.parse_clock_time("crs_dep_time")} AS departs, typed + {sql.parse_clock_time("crs_arr_time")} AS arrives
    FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
)
"""


def first_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the feature table in export order."""
    return features.preview(features.flight_features(table(spark, data_dir, "flights")))


FIRST_FEATURE_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY
    day_of_year NULLS FIRST, carrier NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST, flight_num NULLS FIRST,
    crs_dep_time NULLS FIRST, crs_arr_time NULLS FIRST, flight_date NULLS FIRST, dep_delay, arr_delay,
    distance NULLS FIRST, day_of_month NULLS FIRST, day_of_week NULLS FIRST
)::INTEGER AS position, *
FROM ({EXTRACT_FEATURES_SQL}) QUALIFY position <= 20
"""


def sample_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% sample of the flight history to reduce training cost."""
    columns = [
        "flight_date",
        "flight_month",
        "carrier",
        "flight_num",
        "origin",
        "dest",
        "crs_dep_time",
        "distance",
    ]
    return features.training_sample(table(spark, data_dir, "flights")).select(
        *columns, "dep_delay", "arr_delay"
    )


def earliest_sampled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six earliest departures in a 0.1% sample of the features, as a spot check."""
    earliest = features.preview_sampled_features(table(spark, data_dir, "flights"))
    columns = [
        "crs_dep_time",
        "carrier",
        "flight_num",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
    ]
    return earliest.select("position", *columns)


def refresh_features_by_delivery(
    spark: SparkSession, data_dir: str, since: datetime = REFRESHED_FROM
) -> DataFrame:
    """Build the feature table from batches loaded before ``since``, refresh it twice, and aggregate by month."""
    workspace = scratch_workspace(spark, data_dir)
    is_new = col("loaded_at") >= since
    jobs.refresh_features(workspace, workspace.table("flights").filter(~is_new))
    jobs.refresh_features(workspace)
    jobs.refresh_features(workspace)
    by_month = jobs.read_feature_table(workspace).groupBy("month_start")
    return by_month.agg(
        count("*").alias("row_count"),
        count_if(is_new).alias("added_count"),
        avg(finite("arr_delay")).alias("mean_arr_delay"),
    )


REFRESH_FEATURES_BY_DELIVERY_SQL = f"""
SELECT date_trunc('month', {sql.parse_date("flight_date")})::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER ({sql.to_utc("loaded_at")} >= TIMESTAMP '2025-01-01') AS added_count,
    avg({sql.finite_or_null("arr_delay")}) AS mean_arr_delay
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND month_start IS NOT NULL GROUP BY 1
"""


def read_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feature export into typed rows, preserving dates regardless of the writer's UTC offset."""
    feature_rows, _ = jobs.parse_export(table(spark, data_dir, "feature_lines"))
    return feature_rows


READ_FEATURE_EXPORT_SQL = f"""
SELECT line_no, flight_num, coalesce(flight_date, ({sql.parse_timestamp("date_text")})::DATE) AS flight_date,
    day_of_month, day_of_week, day_of_year, carrier, origin, dest, distance, dep_delay, arr_delay,
    {sql.parse_timestamp(sql.json_text("CRSDepTime"))} AS crs_dep_time,
    {sql.parse_timestamp(sql.json_text("CRSArrTime"))} AS crs_arr_time
FROM {sql.FEATURE_OBJECTS}
"""


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each feature export field that contains nulls."""
    return features.null_profile(
        features.decode_all_lines(table(spark, data_dir, "feature_lines"))
    )


FEATURE_NULL_PROFILE_SQL = rf"""
SELECT field_name, row_count - known AS null_count, row_count
FROM (
    SELECT (SELECT count(*) FROM feature_lines WHERE regexp_matches(line_text, '\S')) AS row_count,
        count(arr_delay) AS ArrDelay, count(crs_arr_time) AS CRSArrTime, count(crs_dep_time) AS CRSDepTime,
        count(carrier) AS Carrier, count(day_of_month) AS DayOfMonth, count(day_of_week) AS DayOfWeek,
        count(day_of_year) AS DayOfYear, count(dep_delay) AS DepDelay, count(dest) AS Dest,
        count(distance) AS Distance, count(flight_date) AS FlightDate, count(flight_num) AS FlightNum,
        count(origin) AS Origin
    FROM ({READ_FEATURE_EXPORT_SQL})
) UNPIVOT (known FOR field_name IN (COLUMNS(* EXCLUDE row_count)))
WHERE known < row_count
"""


def bucketize_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's route and arrival delay bucket, which is the classifier's label."""
    feature_rows = features.decode_features(
        table(spark, data_dir, "feature_lines"), ["origin", "dest", "arr_delay"]
    )
    return features.with_label(feature_rows).select(
        "line_no", "route", "arr_delay", col("label").alias("arr_delay_bucket")
    )


BUCKETIZE_ARRIVAL_DELAY_SQL = f"""
SELECT line_no, origin || '-' || dest AS route, {sql.finite_or_null("f.arr_delay")} AS arr_delay,
    ({sql.delay_class("f.arr_delay")})::DOUBLE AS arr_delay_bucket
FROM {sql.FEATURE_OBJECTS} f
"""


def fit_category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the vocabularies of carrier, origin, destination and route, and read them back."""
    return training.fit_vocabularies(
        scratch_workspace(spark, data_dir)
    ).vocabulary.table


FIT_CATEGORY_VOCABULARIES_SQL = f"""
SELECT field_name, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM {sql.categories(sql.FEATURE_OBJECTS)} GROUP BY field_name, category
"""


def _with_indexes_sql(rows: str) -> str:
    """Build SQL that adds lists of category ``indexes`` (null for unseen values) and vocabulary ``sizes``."""
    field_exprs = {
        "Carrier": "r.carrier",
        "Origin": "r.origin",
        "Dest": "r.dest",
        "Route": "r.origin || '-' || r.dest",
    }
    indexes = (
        f"(SELECT category_index FROM v WHERE field_name = '{field_name}' AND category = {expr})"
        for field_name, expr in field_exprs.items()
    )
    sizes = (
        f"(SELECT count(*) FROM v WHERE field_name = '{field_name}')"
        for field_name in field_exprs
    )
    return f"""(
        WITH v AS MATERIALIZED ({FIT_CATEGORY_VOCABULARIES_SQL})
        SELECT *, [{", ".join(indexes)}] AS indexes, [{", ".join(sizes)}] AS sizes FROM {rows} r
    )"""


def assemble_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training row as a label and a nine-element feature vector."""
    columns = ["arr_delay", *CLASSIFIER_FEATURES.columns]
    feature_rows = materialize(
        features.decode_features(table(spark, data_dir, "feature_lines"), columns)
    )
    return (
        Encoder.fit(feature_rows, CLASSIFIER_FEATURES)
        .vectors(prepare_training_rows(feature_rows))
        .select("line_no", "label", "features")
    )


ASSEMBLE_TRAINING_VECTORS_SQL = f"""
SELECT line_no, ({sql.delay_class("arr_delay")})::DOUBLE AS label,
    [dep_delay, distance, day_of_month, day_of_week, day_of_year] || indexes::DOUBLE[] AS features
FROM {_with_indexes_sql(sql.FEATURE_OBJECTS)}
WHERE isfinite(arr_delay) AND isfinite(dep_delay) AND isfinite(distance) AND list_count(features) = 9
"""


def assemble_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each queued request as a feature vector, counting missing numeric values and unseen categories."""
    feature_rows = features.decode_features(
        table(spark, data_dir, "feature_lines"), CLASSIFIER_FEATURES.categories
    )
    vectors = Encoder.fit(feature_rows, CLASSIFIER_FEATURES).vectors(
        table(spark, data_dir, "prediction_tasks"), REQUEST_MONDAY
    )
    return vectors.select("task_id", "features", "missing_count", "unseen_count")


ASSEMBLE_REQUEST_VECTORS_SQL = f"""
SELECT task_id, numbers || [coalesce(indexes[i], sizes[i])::DOUBLE FOR i IN [1, 2, 3, 4]] AS features,
    len([n FOR n IN numbers IF isnan(n)])::INTEGER AS missing_count, (4 - list_count(indexes))::INTEGER AS unseen_count
FROM (
    SELECT *, [dep_delay, distance, day_of_month, day_of_week + 1.0, day_of_year] AS given,
        [coalesce(n, 'NaN') FOR n IN given] AS numbers
    FROM {_with_indexes_sql("prediction_tasks")}
)
"""
