"""Query plans for the site's lookups, searches, entity pages and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayflow.jobs.site import publish_summary
from delayflow.operators import (
    airplane_search,
    fleets,
    flight_search,
    lookups,
    punctuality,
)
from delayflow.plans import sql
from delayflow.plans.context import scratch_workspace, table


def _read_search_requests(
    spark: SparkSession, data_dir: str, page_kind: str
) -> DataFrame:
    return lookups.filter_by_page_kind(
        table(spark, data_dir, "search_requests"), page_kind
    )


def _pagination_sql(matches_sql: str, page_kind: str, size: int) -> str:
    """Build SQL that paginates ``matches_sql`` per search. The query must return ``search_id`` and ``position``."""
    return f"""
        WITH matches AS MATERIALIZED ({matches_sql})
        SELECT s.search_id, coalesce(m.position, 0) AS position, coalesce(total, 0) AS total_count,
            m.* EXCLUDE (search_id, position)
        FROM search_requests s
        LEFT JOIN (SELECT search_id, count(*) AS total FROM matches GROUP BY 1) t USING (search_id)
        LEFT JOIN matches m ON m.search_id = s.search_id AND m.position - greatest(page_start, 0) BETWEEN 1 AND {size}
        WHERE page_kind = '{page_kind}'
    """


def flight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested flight by carrier, date and flight number."""
    return lookups.find_flights(
        _read_search_requests(spark, data_dir, "flight"),
        table(spark, data_dir, "flights"),
    )


FLIGHT_LOOKUP_SQL = """
SELECT DISTINCT ON (search_id) search_id, count(loaded_at) OVER (PARTITION BY search_id) AS match_count,
    crs_dep_time, f.origin, f.dest, f.tail_num, air_time, distance
FROM search_requests s LEFT JOIN flights f USING (carrier, flight_date, flight_num)
WHERE page_kind = 'flight' ORDER BY ALL NULLS LAST
"""


def flights_on_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights for each requested route and date, ranked by departure time."""
    return lookups.list_route_flights(
        _read_search_requests(spark, data_dir, "route"),
        table(spark, data_dir, "flights"),
    )


FLIGHTS_ON_ROUTE_SQL = """
SELECT origin, dest, flight_date,
    row_number() OVER (day ORDER BY
        dep_time NULLS FIRST, arr_time NULLS FIRST, carrier NULLS FIRST, flight_num NULLS FIRST,
        tail_num NULLS FIRST, air_time NULLS FIRST, distance NULLS FIRST
    )::INTEGER AS position,
    count(*) OVER day AS flight_count, dep_time, arr_time, carrier, flight_num, tail_num, air_time, distance
FROM flights SEMI JOIN (SELECT * FROM search_requests WHERE page_kind = 'route') s USING (origin, dest, flight_date)
WINDOW day AS (PARTITION BY origin, dest, flight_date)
"""


def airplane_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry record and flight count for each requested airplane."""
    airplanes = table(spark, data_dir, "airplanes")
    flights = table(spark, data_dir, "flights")
    return lookups.find_airplanes(
        _read_search_requests(spark, data_dir, "airplane"), airplanes, flights
    )


AIRPLANE_LOOKUP_SQL = f"""
SELECT search_id, s.tail_num, airplane_id, a.owner_name, a.manufacturer, a.model_name,
    (SELECT count(*) FROM flights f WHERE f.tail_num = s.tail_num AND f.tail_num <> '') AS flight_count
FROM search_requests s LEFT JOIN {sql.DEDUPLICATED_AIRPLANES} a USING (tail_num) WHERE page_kind = 'airplane'
"""


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted page of up to 15 results and the total match count for each flight search."""
    return flight_search.search(
        _read_search_requests(spark, data_dir, "flight_search"),
        table(spark, data_dir, "flights"),
    )


_EVERY_CRITERION_MET = " AND ".join(
    f"(coalesce(s.{name}, '') = '' OR lower(s.{name}) = lower(f.{name}))"
    for name in flight_search.CRITERIA
)
_FLIGHT_HIT = "f.flight_date, dep_time, f.carrier, f.flight_num, f.origin, f.dest, f.tail_num, air_time, distance"

SEARCH_FLIGHTS_SQL = _pagination_sql(
    f"""
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY {_FLIGHT_HIT}) AS position, {_FLIGHT_HIT}
    FROM search_requests s JOIN flights f ON {_EVERY_CRITERION_MET} WHERE page_kind = 'flight_search'
    """,
    "flight_search",
    15,
)


def search_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of up to 5 results, ranked by owner and relevance, and the match count per registry text search."""
    airplanes = table(spark, data_dir, "airplanes", spread=True)
    return airplane_search.search(
        _read_search_requests(spark, data_dir, "airplane_search"), airplanes
    )


_TOKENS = ", ".join(
    rf"[lower(t) FOR t IN regexp_extract_all(coalesce({name}, ''), '[\pL\pN]+')] AS {name}_tokens"
    for name in airplane_search.CRITERIA
)
_SHARED = {
    name: f"len(list_intersect(s.{name}_tokens, a.{name}_tokens))"
    for name in airplane_search.CRITERIA
}

SEARCH_AIRPLANES_SQL = _pagination_sql(
    f"""
    SELECT search_id, ({" + ".join(_SHARED.values())})::INTEGER AS score,
        row_number() OVER (PARTITION BY search_id ORDER BY a.owner_name, score DESC, airplane_id) AS position,
        airplane_id, {", ".join(f"a.{name}" for name in _SHARED)}
    FROM (SELECT *, {_TOKENS} FROM search_requests WHERE page_kind = 'airplane_search') s
    JOIN (SELECT *, {_TOKENS} FROM airplanes) a
        ON {" AND ".join(f"(coalesce(s.{name}, '') = '' OR {overlap} > 0)" for name, overlap in _SHARED.items())}
    """,
    "airplane_search",
    5,
)


def airplanes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the tail numbers of each carrier that has a fleet."""
    return publish_summary(scratch_workspace(spark, data_dir), "fleets")


AIRPLANES_PER_CARRIER_SQL = """
SELECT carrier, list(DISTINCT tail_num ORDER BY tail_num) AS tail_numbers, len(tail_numbers)::INTEGER AS fleet_count
FROM flights WHERE carrier <> '' AND tail_num <> '' GROUP BY 1
"""


def airline_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each airline's profile from its description and fleet."""
    return fleets.build_airline_profiles(
        table(spark, data_dir, "airlines"),
        fleets.fleets(table(spark, data_dir, "flights")),
    )


AIRLINE_PROFILES_SQL = f"""
SELECT carrier, airline_name, site_url, site_domain, logo_url, summary_text,
    coalesce(fleet_count, 0) AS fleet_count, coalesce(tail_numbers, []) AS tail_numbers
FROM {sql.DEDUPLICATED_AIRLINES} a FULL JOIN ({AIRPLANES_PER_CARRIER_SQL}) f USING (carrier) WHERE carrier <> ''
"""


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full flight list for each airplane."""
    return publish_summary(scratch_workspace(spark, data_dir), "flight_lists")


_LEG = "struct_pack(carrier, flight_date, flight_num, origin, dest)"
_LEG_ORDER = ", ".join(f"{name} NULLS FIRST" for name in fleets.LEG_COLUMNS)

FLIGHTS_PER_AIRPLANE_SQL = f"""
SELECT tail_num, count(*) AS flight_count, list({_LEG} ORDER BY {_LEG_ORDER}) AS flight_list
FROM flights WHERE tail_num <> '' GROUP BY 1
"""


def airplane_flight_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each airplane's flights in pages of 100."""
    return publish_summary(scratch_workspace(spark, data_dir), "flight_log_pages")


AIRPLANE_FLIGHT_PAGES_SQL = f"""
SELECT tail_num, page_no, flight_count, list({_LEG} ORDER BY {_LEG_ORDER}) AS flight_list
FROM (
    SELECT *, (row_number() OVER (PARTITION BY tail_num ORDER BY {_LEG_ORDER}) + 99) // 100 AS page_no,
        count(*) OVER (PARTITION BY tail_num) AS flight_count
    FROM flights WHERE tail_num <> ''
)
GROUP BY 1, 2, 3
"""


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly flight counts for the site's table and chart."""
    return publish_summary(scratch_workspace(spark, data_dir), "monthly_totals")


FLIGHTS_BY_MONTH_SQL = """
SELECT flight_year, flight_month, count(*) AS total_flights,
    row_number() OVER (ORDER BY flight_year NULLS FIRST, flight_month NULLS FIRST)::INTEGER AS position
FROM flights GROUP BY 1, 2
"""


def manufacturer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return registered airplane counts per manufacturer for the site's chart."""
    return publish_summary(scratch_workspace(spark, data_dir), "manufacturer_counts")


MANUFACTURER_TOTALS_SQL = (
    "SELECT manufacturer, count(*) AS total FROM airplanes GROUP BY 1"
)


def weather_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of weather-delayed flights by delay duration."""
    return punctuality.weather_histogram(table(spark, data_dir, "flights"))


WEATHER_DELAY_HISTOGRAM_SQL = """
SELECT lower_edge, lower_edge || coalesce('-' || upper_edge, '+') AS label, count(weather_delay) AS value
FROM (
    SELECT lower_edge, lead(lower_edge) OVER (ORDER BY lower_edge) AS upper_edge
    FROM (SELECT unnest([1, 5, 10, 15, 30, 60, 120, 240, 480]) AS lower_edge)
) bins
LEFT JOIN flights
    ON isfinite(weather_delay) AND weather_delay >= lower_edge AND coalesce(weather_delay < upper_edge, true)
GROUP BY 1, 2
"""
