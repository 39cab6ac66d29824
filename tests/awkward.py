"""Small input tables with edge-case values in every column.

All rows are synthetic, and the malformed lines are intentional. Values are drawn from small pools so
that ties, duplicates and matching join keys are common.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from pathlib import Path

from tests.tables import INF, NAN, append_rows, timestamp_at, number_lines

# Maps each kind of column to (typical values, edge-case values).
VALUE_POOLS = {
    "airport": (
        ["AAA", "BBB", "CCC", "DDD"],
        [None, "", "aaa", " AAA", "ÄÖ", "\U0001f6eb", "Ａ", 'A"\\\n', "A-B"],
    ),
    "carrier": (["K1", "K2"], [None, "", "k1", "K1 ", "K9"]),
    "date": (
        ["2024-12-05", "2024-12-06"],
        [
            None,
            "",
            "2024-02-29",
            "2023-02-29",
            "2024-1-5",
            "20241205",
            "2024-12-05T23:30:00-05:00",
            "2024-12-05\n",
            "n/a",
        ],
    ),
    "flight_num": (["99", "100"], [None, "", "0099"]),
    "tail": (["T1", "T2", "T3"], [None, "", "t1", "T9", " T1"]),
    "clock": (
        ["0600", "0800", "1000", "1200", "2330", "0110"],
        [
            None,
            "",
            "5",
            "60",
            "905",
            "2400",
            "2499",
            "2360",
            "9999",
            "7:45",
            "00905",
            " 905",
            "-905",
        ],
    ),
    "delay": (
        [-16.0, -15.0, 0.0, 29.5, 30.0, 45.0, 120.0],
        [None, NAN, INF, -INF, 0.5, 1.0, 480.0],
    ),
    "distance": ([250.0, 260.0, 260.5, 1000.0], [None, NAN, INF, 0.0, -5.0, 99999.0]),
    "year": ([2023, 2024], [None, 0]),
    "small": ([1, 5, 6], [None, 0, -1, 366]),
    "loaded_at": (
        [datetime(2024, 6, 5, 6, tzinfo=UTC), datetime(2025, 1, 5, 6, tzinfo=UTC)],
        [datetime(2024, 7, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC)],
    ),
    "typed_delay": (
        ["5", "-12"],
        [
            None,
            "",
            " 7 ",
            "+15",
            "3e0",
            ".5",
            "5.",
            "12,5",
            "NaN",
            "inf",
            "1e999",
            "5d",
            "0x10",
        ],
    ),
    "uuid": (
        [f"id-{number}" for number in range(25)],
        [None, "", "ID-1", "00000000-0000-4000-8000-00000000c0de"],
    ),
    "seconds": (
        [0, 8, 15, 150, 300, 450],
        [-0.000001, 15.000001, 300.000001, 299.999999, 600, 43_199, 43_201],
    ),
    "stamp": (
        ["2024-12-05T10:00:00.250000", "2024-12-06T00:00:00", "2024-11-05T11:55:00Z"],
        [
            None,
            "",
            "pending",
            "2024-12-05",
            "2024-12-05T23:59:59.999999",
            "2024-12-05T16:00:00.000-08:00",
            "2024-12-05 10:00:00",
            "2024-13-05T10:00:00",
            "2024-12-05T25:00:00",
        ],
    ),
    "prediction": ([0.0, 1.0, 2.0, 3], [None, -1.0, 7.0, 2.5]),
    "words": (
        ["ACME HOLDINGS", "APEX HOLDINGS", "ACME TRUST"],
        [
            None,
            "",
            "--",
            "acme acme",
            "Société Aérienne",
            "SOCIÉTÉ",
            "societe",
            "apex_trust 20-100",
        ],
    ),
    "built": (["1999", "2020"], [None, "", "0000", "unk", "2030", "1924", "19999"]),
    "page_start": ([None, 0], [-3, 1, 5, 15, 2_147_483_647]),
}
WRONG_TYPE_VALUES = ["n/a", "12", 7, True, [1], {"nested": {"UUID": "id-1"}}]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "  ",
    "42",
    "null",
    '"text"',
    "[1, 2]",
    "plain id-1",
    '{"UUID": "id-1"} trailing',
    "{}{}",
]

FLIGHT_SPEC = {
    "flight_date": "date",
    "flight_year": "year",
    "flight_month": "small",
    "day_of_month": "small",
    "day_of_week": "small",
    "carrier": "carrier",
    "flight_num": "flight_num",
    "tail_num": "tail",
    "origin": "airport",
    "dest": "airport",
    "crs_dep_time": "clock",
    "crs_arr_time": "clock",
    "dep_time": "clock",
    "arr_time": "clock",
    "dep_delay": "delay",
    "arr_delay": "delay",
    "weather_delay": "delay",
    "air_time": "delay",
    "distance": "distance",
    "loaded_at": "loaded_at",
}
AIRPLANE_SPEC = {
    "tail_num": "tail",
    "owner_name": "words",
    "owner_state": "carrier",
    "manufacturer": "words",
    "model_name": "words",
    "manufacturer_year": "built",
    "serial_number": "flight_num",
    "engine_manufacturer": "words",
    "engine_model": "words",
}
TRIP_SPEC = {
    "carrier": "carrier",
    "flight_date": "date",
    "flight_num": "flight_num",
    "origin": "airport",
    "dest": "airport",
}
DOCUMENT_SPEC = {
    "UUID": "uuid",
    "Timestamp": "stamp",
    "Carrier": "carrier",
    "FlightDate": "date",
    "FlightNum": "flight_num",
    "Origin": "airport",
    "Dest": "airport",
    "Route": "airport",
    "DepDelay": "delay",
    "ArrDelay": "delay",
    "Distance": "distance",
    "DayOfMonth": "small",
    "DayOfWeek": "small",
    "DayOfYear": "small",
    "CRSDepTime": "stamp",
    "CRSArrTime": "stamp",
    "Prediction": "prediction",
}
REVISION_SPEC = {
    "Origin": "airport",
    "origin": "airport",
    "Dest": "airport",
    "dest": "airport",
    "Distance": "distance",
    "distance": "typed_delay",
}


class RandomDataGenerator(random.Random):
    def value(self, pool_name: str) -> object:
        typical_values, edge_cases = VALUE_POOLS[pool_name]
        return self.choice(edge_cases if self.random() < 0.2 else typical_values)

    def row(
        self, spec: dict[str, str], fill_rate: float = 1.0, **overrides: object
    ) -> dict:
        return {
            **{
                name: self.value(pool_name)
                for name, pool_name in spec.items()
                if self.random() < fill_rate
            },
            **overrides,
        }

    def line(
        self, spec: dict[str, str], fill_rate: float = 0.97, **overrides: object
    ) -> str | None:
        fields = {
            key: (
                self.choice(WRONG_TYPE_VALUES)
                if self.random() < 0.03 or value in (NAN, INF, -INF)
                else value
            )
            for key, value in self.row(spec, fill_rate).items()
        }
        payload = json.dumps({**fields, **overrides}, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.85:
            return payload
        return self.choice(
            [
                *NON_OBJECT_PAYLOADS,
                payload[: self.randrange(len(payload))],
                f" {payload}\t",
            ]
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = RandomDataGenerator(seed)

    def make_messages() -> list[tuple]:
        lines = rng.with_repeats([rng.line(DOCUMENT_SPEC) for _ in range(200)])
        return [
            (offset, timestamp_at(rng.value("seconds")), line)
            for offset, line in number_lines(lines)
        ]

    def make_result_line() -> str | None:
        timestamp = rng.choice(
            [
                rng.value("stamp"),
                {"$date": rng.value("stamp")},
                {"$date": 1_733_443_199_999},
            ]
        )
        return rng.line(
            DOCUMENT_SPEC,
            Timestamp=timestamp,
            _id=rng.choice([None, "bare", {"$oid": "a" * 24}, {"$oid": 5}]),
        )

    def make_task(index: int) -> dict:
        numeric_spec = {
            "dep_delay": "delay",
            "distance": "distance",
            "day_of_month": "small",
            "day_of_week": "small",
        }
        task_id = (
            rng.choice(["67523e7f", "67523e80", "67523E80", "not-hex!"])
            + f"{index:016x}"
        )
        return rng.row(
            {
                **TRIP_SPEC,
                **numeric_spec,
                "day_of_year": "small",
                "requested_at": "stamp",
            },
            task_id=task_id,
        )

    def make_search_request(search_id: int) -> dict:
        page_kind = rng.choice(
            ["flight", "route", "airplane", "flight_search", "airplane_search"]
        )
        overrides = {
            "search_id": search_id,
            "page_kind": page_kind,
            "page_start": rng.value("page_start"),
        }
        return rng.row(
            {**TRIP_SPEC, **AIRPLANE_SPEC},
            0.25 if page_kind.endswith("search") else 1.0,
            **overrides,
        )

    def make_form(form_id: int) -> dict:
        spec = {**TRIP_SPEC, "request_uuid": "uuid", "dep_delay": "typed_delay"}
        return rng.row(
            spec, form_id=form_id, received_at=timestamp_at(rng.value("seconds"))
        )

    routes = sorted(
        {(rng.value("airport") or "", rng.value("airport") or "") for _ in range(40)}
    )
    result_lines = number_lines(
        rng.with_repeats([make_result_line() for _ in range(200)])
    )
    return {
        "flights": rng.with_repeats([rng.row(FLIGHT_SPEC) for _ in range(600)]),
        "airplanes": [
            rng.row(AIRPLANE_SPEC, airplane_id=airplane_id)
            for airplane_id in rng.sample(range(500), 80)
        ],
        "airlines": [
            rng.row({"carrier_code": "carrier", "airline_name": "words"}, airline_id=-i)
            for i in range(15)
        ],
        "stored_distances": [(*route, rng.value("distance")) for route in routes],
        "request_forms": [make_form(i) for i in range(200)],
        "prediction_tasks": [make_task(i) for i in range(200)],
        "search_requests": [make_search_request(i) for i in range(400)],
        "feature_lines": number_lines(
            rng.with_repeats([rng.line(DOCUMENT_SPEC) for _ in range(300)])
        ),
        "distance_lines": number_lines(
            rng.with_repeats([rng.line(REVISION_SPEC, 0.55) for _ in range(200)])
        ),
        "result_lines": [
            (line_number, date(2024, 10, rng.randint(1, 2)), line)
            for line_number, line in result_lines
        ],
        "request_messages": make_messages(),
        "response_messages": make_messages(),
    }


def write_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every table as two files."""
    for name, rows in generate_tables(seed).items():
        append_rows(output_dir, name, rows[::2])
        append_rows(output_dir, name, rows[1::2])
