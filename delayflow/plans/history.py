"""Plans for flight history maintenance and delay analytics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delayflow.jobs import history as jobs
from delayflow.operators import chains, fleets, history, punctuality
from delayflow.operators.layout import distinct_rows
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table

MERGED_FROM = datetime(2024, 7, 1, tzinfo=UTC)


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight history with exact duplicates removed from each load batch."""
    return distinct_rows(table(spark, data_dir, "flights"))


DISTINCT_FLIGHTS_SQL = (
    f"SELECT DISTINCT * REPLACE ({sql.to_utc('loaded_at')} AS loaded_at) FROM flights"
)


def merge_flight_deliveries(
    spark: SparkSession, data_dir: str, since: datetime = MERGED_FROM
) -> DataFrame:
    """Store the batches loaded before ``since``, upsert the rest, and return the latest record per flight."""
    workspace = scratch_workspace(spark, data_dir)
    flights = workspace.table("flights")
    jobs.merge_deliveries(workspace, flights.filter(col("loaded_at") < since))
    jobs.merge_deliveries(workspace, flights.filter(col("loaded_at") >= since))
    merged = jobs.flight_history(workspace).read()
    return merged.select(
        *history.FLIGHT_KEYS, "tail_num", "dep_delay", "arr_delay", "loaded_at"
    )


MERGE_FLIGHT_DELIVERIES_SQL = f"""
SELECT DISTINCT ON (flight_date, carrier, flight_num, origin, dest)
    flight_date, carrier, flight_num, origin, dest, tail_num, dep_delay, arr_delay, {sql.to_utc("loaded_at")} AS loaded_at
FROM flights WHERE flight_date <> '' AND carrier <> '' AND flight_num <> '' AND origin <> '' AND dest <> ''
ORDER BY loaded_at DESC, arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST, tail_num DESC NULLS LAST
"""


def flight_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid and duplicate rows per load batch that would break or distort feature extraction."""
    return history.audit_data_quality(table(spark, data_dir, "flights"))


FLIGHT_QUALITY_AUDIT_SQL = f"""
SELECT {sql.to_utc("f.loaded_at")} AS loaded_at, count(*) AS row_count,
    count(*) - count({sql.parse_date("flight_date")}) AS bad_date,
    count(*) FILTER (
        {sql.parse_clock_time("crs_dep_time")} IS NULL OR {sql.parse_clock_time("crs_arr_time")} IS NULL
    ) AS bad_schedule,
    count(*) - count(*) FILTER (carrier <> '' AND origin <> '' AND dest <> '') AS missing_code,
    count(*) - count(*) FILTER (isfinite(dep_delay) AND isfinite(arr_delay)) AS missing_delay,
    count(*) - count(*) FILTER (isfinite(distance) AND distance > 0) AS bad_distance,
    count(*) - count(DISTINCT f) AS repeated_rows
FROM flights f GROUP BY 1
"""


def delays_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure and arrival delays per calendar day across all years."""
    return punctuality.delays_by_day(table(spark, data_dir, "flights"))


DELAYS_BY_CALENDAR_DAY_SQL = f"""
SELECT flight_month || '-' || day_of_month AS month_day, count(*) AS flight_count,
    avg({sql.finite_or_null("dep_delay")}) AS mean_dep_delay, avg({sql.finite_or_null("arr_delay")}) AS mean_arr_delay
FROM flights GROUP BY 1
"""


def carrier_monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by carrier and month, with counts for the four delay classes."""
    return punctuality.delays_by_carrier_and_month(
        table(spark, data_dir, "flights"), table(spark, data_dir, "airlines")
    )


CARRIER_MONTHLY_DELAYS_SQL = f"""
SELECT f.carrier, flight_year, flight_month, airline_name, count(*) AS flight_count,
    {sql.class_counts(sql.delay_class("arr_delay"))},
    count(*) - count({sql.finite_or_null("arr_delay")}) AS no_arrival, avg({sql.finite_or_null("arr_delay")}) AS mean_arr_delay
FROM flights f LEFT JOIN {sql.DEDUPLICATED_AIRLINES} a USING (carrier) GROUP BY 1, 2, 3, 4
"""


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics per route as a historical baseline for predictions."""
    return punctuality.route_profiles(table(spark, data_dir, "flights"))


ROUTE_DELAY_PROFILE_SQL = f"""
SELECT origin, dest, count(*) AS flight_count, median(arr_delay) AS median_arr_delay,
    avg(dep_delay - arr_delay) AS mean_recovery, first(class ORDER BY class_size DESC, class) AS usual_class,
    avg((class = 3)::INTEGER) AS very_late_share
FROM (
    SELECT *, {sql.delay_class("arr_delay")} AS class, count(*) OVER (PARTITION BY origin, dest, class) AS class_size
    FROM flights WHERE origin <> '' AND dest <> '' AND isfinite(dep_delay) AND isfinite(arr_delay)
)
GROUP BY 1, 2
"""


def airport_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by origin airport and scheduled departure hour."""
    return punctuality.delays_by_airport_and_hour(table(spark, data_dir, "flights"))


AIRPORT_HOURLY_DELAYS_SQL = f"""
SELECT origin, hour({sql.parse_clock_time("crs_dep_time")})::INTEGER AS dep_hour, count(*) AS flight_count,
    count(delay) AS departed_count, count(*) FILTER (delay >= 30) AS very_late_count, avg(delay) AS mean_dep_delay
FROM (SELECT *, {sql.finite_or_null("dep_delay")} AS delay FROM flights)
WHERE origin <> '' AND dep_hour IS NOT NULL GROUP BY 1, 2
"""


def fleet_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airplane count, flight count and fleet share by carrier and manufacturer."""
    return fleets.compute_fleet_composition(
        table(spark, data_dir, "flights"), table(spark, data_dir, "airplanes")
    )


FLEET_COMPOSITION_SQL = f"""
SELECT carrier, manufacturer, count(DISTINCT f.tail_num) AS airplane_count, count(*) AS flight_count,
    airplane_count / sum(airplane_count) OVER (PARTITION BY carrier) AS fleet_share
FROM flights f LEFT JOIN {sql.DEDUPLICATED_AIRPLANES} a USING (tail_num) WHERE carrier <> '' AND f.tail_num <> '' GROUP BY 1, 2
"""


def delays_by_airplane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrival delays by airplane age in years."""
    return fleets.delays_by_age(
        table(spark, data_dir, "flights"), table(spark, data_dir, "airplanes")
    )


DELAYS_BY_AIRPLANE_AGE_SQL = rf"""
SELECT
    CASE WHEN regexp_full_match(manufacturer_year, '\d{{4}}') AND age BETWEEN 0 AND 100 THEN age::INT END AS age_years,
    count(*) AS flight_count, avg(arr_delay) AS mean_arr_delay, avg((arr_delay >= 30)::INTEGER) AS very_late_share
FROM (
    SELECT arr_delay, manufacturer_year, flight_year - TRY_CAST(manufacturer_year AS BIGINT) AS age
    FROM flights LEFT JOIN {sql.DEDUPLICATED_AIRPLANES} a USING (tail_num) WHERE isfinite(arr_delay)
)
GROUP BY 1
"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delay propagation chains per airplane and day, tracing very late departures to the originating leg."""
    return chains.find_delay_chains(table(spark, data_dir, "flights"))


KNOCK_ON_DELAY_CHAINS_SQL = r"""
WITH legs AS (
    SELECT DISTINCT ON (tail_num, flight_date, departs) *, TRY_CAST(crs_dep_time AS INTEGER) AS departs FROM flights
    WHERE tail_num <> '' AND flight_date <> '' AND origin <> '' AND dest <> ''
        AND isfinite(dep_delay) AND isfinite(arr_delay) AND regexp_full_match(crs_dep_time, '\d{1,4}')
    ORDER BY loaded_at DESC, arr_delay DESC, dep_delay DESC, origin DESC, dest DESC
), marked AS (
    SELECT *, (dep_delay >= 30 AND lag(arr_delay) OVER day >= 30 AND lag(dest) OVER day = origin) IS TRUE AS follows
    FROM legs WINDOW day AS (PARTITION BY tail_num, flight_date ORDER BY departs)
), chained AS (
    SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY tail_num, flight_date ORDER BY departs) AS chain
    FROM marked
)
SELECT tail_num, flight_date, min(departs) AS first_dep_time, first(origin ORDER BY departs) AS first_origin,
    last(dest ORDER BY departs) AS last_dest, count(*)::INTEGER AS leg_count, sum(arr_delay) AS total_arr_delay
FROM chained GROUP BY tail_num, flight_date, chain HAVING count(*) >= 2
"""


def fit_delay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay per carrier, as an interpretable baseline."""
    return punctuality.fit_carrier_delay_regressions(table(spark, data_dir, "flights"))


FIT_DELAY_LINES_SQL = """
SELECT carrier, flight_count, CASE WHEN fits THEN b END AS slope, CASE WHEN fits THEN a END AS intercept,
    CASE WHEN fits AND varies THEN r * r END AS r_squared
FROM (
    SELECT carrier, count(*) AS flight_count, count(*) >= 30 AND count(DISTINCT dep_delay) > 1 AS fits,
        count(DISTINCT arr_delay) > 1 AS varies, covar_pop(arr_delay, dep_delay) / var_pop(dep_delay) AS b,
        avg(arr_delay) - b * avg(dep_delay) AS a, corr(arr_delay, dep_delay) AS r
    FROM flights WHERE carrier <> '' AND isfinite(dep_delay) AND isfinite(arr_delay) GROUP BY 1
)
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay per origin airport."""
    return punctuality.origin_delay_quantiles(table(spark, data_dir, "flights"))


def approx_airplanes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airplanes per origin airport and month."""
    return punctuality.monthly_airplane_estimates(table(spark, data_dir, "flights"))
