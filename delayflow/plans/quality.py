"""Plans for production model monitoring: feature drift and prediction accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayflow.models import drift, evaluation
from delayflow.models.classifier import CLASSIFIER_FEATURES
from delayflow.operators.features import decode_features
from delayflow.plans import sql
from delayflow.plans.context import table


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the carriers, airports and routes in queued requests that are absent from the training data."""
    training_features = decode_features(
        table(spark, data_dir, "feature_lines"), CLASSIFIER_FEATURES.categories
    )
    return drift.find_unseen_categories(
        table(spark, data_dir, "prediction_tasks"), training_features
    )


UNSEEN_CATEGORY_REPORT_SQL = f"""
SELECT field_name, category, count(*) AS task_count, count(*) / (SELECT count(*) FROM prediction_tasks) AS task_share
FROM {sql.categories("prediction_tasks")} asked
ANTI JOIN {sql.categories(sql.FEATURE_OBJECTS)} seen USING (field_name, category)
GROUP BY 1, 2
"""


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the departure delay and distance distributions of queued requests with the training data."""
    training_features = decode_features(
        table(spark, data_dir, "feature_lines"), list(drift.DRIFT_EDGES)
    )
    return drift.compute_numeric_drift(
        table(spark, data_dir, "prediction_tasks"), training_features
    )


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT true AS trains, dep_delay, distance FROM {sql.FEATURE_OBJECTS}
    UNION ALL SELECT false, dep_delay, distance FROM prediction_tasks
), numbers AS (
    SELECT trains, 'DepDelay' AS field_name, dep_delay AS number, [-15, 0, 30, 120] AS edges FROM sides
    UNION ALL SELECT trains, 'Distance', distance, [250, 500, 1000, 2000] FROM sides
), binned AS (
    SELECT *, CASE WHEN isfinite(number) THEN len([e FOR e IN edges IF e <= number]) ELSE -1 END AS bin_no FROM numbers
), bins AS (
    SELECT field_name, unnest([-1, 0, 1, 2, 3, 4]) AS bin_no FROM (VALUES ('DepDelay'), ('Distance')) v(field_name)
)
SELECT bins.field_name, bins.bin_no,
    count(*) FILTER (trains) AS train_count, count(*) FILTER (NOT trains) AS request_count,
    train_count / (SELECT nullif(count(*), 0) FROM sides WHERE trains) AS train_share,
    request_count / (SELECT nullif(count(*), 0) FROM prediction_tasks) AS request_share
FROM bins LEFT JOIN binned USING (field_name, bin_no) GROUP BY 1, 2
"""

_OUTCOMES = f"""(
    SELECT result_day, prediction, actual
    FROM {sql.RESULTS} r
    LEFT JOIN (
        SELECT carrier, flight_date AS date_text, flight_num, origin, dest,
            {sql.delay_class("avg(arr_delay)")} AS actual
        FROM flights WHERE isfinite(arr_delay) GROUP BY 1, 2, 3, 4, 5
    ) f USING (carrier, date_text, flight_num, origin, dest)
    WHERE prediction IN (0, 1, 2, 3)
)"""


def prediction_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of batch predictions against actual arrival delay classes."""
    results = evaluation.decode_classified_results(
        table(spark, data_dir, "result_lines")
    )
    return evaluation.daily_accuracy(results, table(spark, data_dir, "flights"))


PREDICTION_ACCURACY_BY_DAY_SQL = f"""
SELECT result_day, count(*) AS result_count, count(actual) AS matched_count,
    count(*) FILTER (actual = prediction) AS correct_count, correct_count / nullif(matched_count, 0) AS accuracy
FROM {_OUTCOMES} GROUP BY 1
"""


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of batch predictions, with recall and precision."""
    results = evaluation.decode_classified_results(
        table(spark, data_dir, "result_lines")
    )
    return evaluation.confusion_matrix(results, table(spark, data_dir, "flights"))


PREDICTION_CONFUSION_MATRIX_SQL = f"""
SELECT actual_class, predicted_class, count(actual) AS result_count,
    result_count / nullif(sum(result_count) OVER (PARTITION BY actual_class), 0) AS share_of_actual,
    result_count / nullif(sum(result_count) OVER (PARTITION BY predicted_class), 0) AS share_of_predicted
FROM (SELECT (cell // 4)::INTEGER AS actual_class, (cell % 4)::INTEGER AS predicted_class FROM range(16) r(cell)) cells
LEFT JOIN {_OUTCOMES} o ON actual = actual_class AND prediction = predicted_class
GROUP BY 1, 2
"""
