"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from delayflow.schemas import TABLE_SCHEMAS

Row = Mapping[str, object] | Sequence[object]

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 11, 5, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus the given number of seconds."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def _to_arrow_table(schema: str, rows: Iterable[Row]) -> pa.Table:
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in columns
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def append_rows(base_path: Path | str, table_name: str, rows: Iterable[Row]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_path = Path(base_path, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    staging_path = table_path / f".part-{len(list(table_path.iterdir())):05d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_path / staging_path.name.lstrip("."))


def make_message(offset: int, seconds: float = 0, **fields: object) -> tuple:
    return offset, timestamp_at(seconds), json.dumps(fields)


def make_records(
    columns: str, rows: Iterable[Sequence[object]], **common_fields: object
) -> list[dict]:
    """Convert rows to dicts keyed by the space-separated ``columns``, adding ``common_fields`` to each."""
    return [{**dict(zip(columns.split(), row)), **common_fields} for row in rows]


def stop(*_: object) -> None:
    """Raise an error to simulate a failing job step."""
    raise RuntimeError("stopped")


def number_lines(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts, start=1))


def generate_flights(count: int, seed: int = 1) -> list[dict]:
    """Generate synthetic flights whose arrival delay is close to their departure delay."""
    rng = random.Random(seed)
    flights = []
    for _ in range(count):
        day = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=rng.randrange(360))
        origin, dest = rng.sample(["AAA", "BBB", "CCC", "DDD", "EEE"], 2)
        dep_delay = float(rng.choice([-25, -8, 12, 70]) + rng.randint(-3, 3))
        flights.append(
            {
                "flight_date": str(day.date()),
                "flight_year": day.year,
                "flight_month": day.month,
                "day_of_month": day.day,
                "day_of_week": day.isoweekday(),
                "carrier": rng.choice(["K1", "K2", "K3"]),
                "flight_num": str(rng.randint(1, 30)),
                "tail_num": f"T{rng.randint(1, 40)}",
                "origin": origin,
                "dest": dest,
                "crs_dep_time": f"{rng.randrange(24):02d}{rng.randrange(60):02d}",
                "crs_arr_time": f"{rng.randrange(24):02d}{rng.randrange(60):02d}",
                "dep_delay": dep_delay,
                "arr_delay": dep_delay + rng.randint(-3, 3),
                "distance": float(100 * (ord(origin[0]) + ord(dest[0]) - 129)),
                "loaded_at": day.replace(day=1) + timedelta(days=35),
            }
        )
    return flights


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the data files under ``directory``."""
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
