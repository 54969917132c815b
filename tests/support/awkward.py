"""Generate a small snapshot of edge-case data that satisfies the declared constraints.

Nearly every column is skewed, with one value in a third or more of the rows. The other values cluster around
limits, cut-offs and rounding ties. All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from typing import Any

from haulbook.sources import schemas
from tests.support.builders import SATURDAY, Record, Records

SITES = [7, -1, 2, 3, 2**40, 9]
MACHINES = list(range(100, 112))
CREWS = list(range(200, 209))
EVENT_IDS = [2**53 + 3 * step for step in range(900)]
HOLIDAYS = [
    "2025-05-07",
    "2025-06-21",
    "2025-07-01",
    "2025-07-05",
    "2025-07-06",
    "2025-07-12",
]

EDGE_TIMES = [
    "2025-02-28 23:59:59",
    "2025-03-01 00:00:00",
    "2025-03-09 01:30:00",
    "2025-03-09 02:30:00",
    "2025-03-09 03:30:00",
    "2025-05-28 23:59:59",
    "2025-05-29 00:00:00",
    "2025-05-29 11:59:59",
    "2025-05-29 12:00:00",
    "2025-06-14 00:00:00",
    "2025-06-20 23:59:59",
    "2025-06-21 00:00:00",
    "2025-06-27 23:59:59",
    "2025-06-28 00:00:00",
    "2025-06-28 12:00:00",
]
TEXTS = [None, "ore", " Ore ", "ORE", " ", "\tore", "Équipe", "équipe", "é" * 25]
INVALID_TEXTS = ["", "é" * 26, "矿" * 34]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    '[{"event_id": 1}]',
    '{"event_id": 1',
    '{"event_id": 1} and more',
    '{"event_id": 1}{"event_id": 2}',
    '{"event_id": 1},{"event_id": 2}',
    '{"event_id": 1}]',
    "{'event_id': 1}",
    '{"event_id": NaN}',
    " {}\n",
]
INVALID_VALUES = [
    None,
    "",
    "12",
    "n/a",
    True,
    [1],
    {"a": 1},
    1.5,
    12,
    -0.00004,
    -1,
    2**70,
    1e400,
    99.99995,
    "矿" * 70,
]
INVALID_TIMES = [
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06-01T10:00:00",
    "2025-06-01",
    "2025-6-1 10:00:00",
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list) -> Any:
        """Return a random value, choosing the first more than a third of the time."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def mostly(
        self, default: Any, edge_cases: list, edge_case_rate: float = 0.1
    ) -> Any:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def past(self) -> datetime:
        hourly_time = SATURDAY - timedelta(
            hours=self.randrange(24 * self.choice([10, 45, 119]))
        )
        boundary_time = datetime.fromisoformat(self.choice(EDGE_TIMES))
        return self.skewed(
            [datetime(2025, 6, 24, 6), *[hourly_time] * 6, boundary_time]
        )

    def ahead(self) -> datetime:
        return SATURDAY + timedelta(
            days=self.skewed([0, 1, 1, 2, 7, 15, 15]), minutes=self.randrange(3)
        )

    def with_repeats(self, records: list[Record]) -> list[Record]:
        with_duplicates = (
            records
            + self.choices(records, k=len(records) // 10)
            + records[:1] * (len(records) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def tonnes(self) -> Any:
        return self.mostly(
            self.skewed([100, 70, 130, self.randrange(200_000) / 1000]),
            [None, 0, "0.001"],
        )

    def load(self) -> Record:
        return {
            "site_id": self.skewed(SITES[:-1]),
            "equip_id": self.skewed(MACHINES[:-1]),
            "crew_id": self.skewed(CREWS[:-1]),
            "event_time": self.mostly(
                self.past(), [None, datetime(2025, 7, 3, 9), datetime(2026, 1, 1)], 0.06
            ),
            "quantity_tonnes": self.tonnes(),
            "material_type": self.choice(TEXTS),
            "recorded_by": self.choice(TEXTS),
        }

    def unchecked_load(self, edge_case_quantities: list) -> Record:
        overrides = [
            {self.choice(["site_id", "equip_id", "crew_id"]): self.choice([None, 999])},
            {self.choice(["material_type", "recorded_by"]): self.choice(INVALID_TEXTS)},
            {"quantity_tonnes": self.choice(edge_case_quantities)},
        ]
        return self.load() | self.mostly({}, overrides, 0.2)


def _generate_events(rng: _RandomDataGenerator) -> list[Record]:
    events = []
    for event_id in rng.sample(EVENT_IDS, len(EVENT_IDS)):
        load = rng.load()
        delay = timedelta(hours=rng.skewed([0, 0, 1, 18, 24 * 7, 24 * 8, -30]))
        base_time = (
            load["event_time"]
            if load["event_time"] and load["event_time"] <= SATURDAY
            else rng.past()
        )
        events.append(
            load
            | {"event_id": event_id, "recorded_at": min(base_time + delay, SATURDAY)}
        )
    return events


def _generate_assay(rng: _RandomDataGenerator) -> Record:
    return {
        "event_id": rng.skewed(EVENT_IDS[:150]),
        "assay_grade": rng.mostly(
            rng.randrange(50_000) / 10_000, [None, 0, "99.9999"], 0.2
        ),
        "moisture_pct": rng.mostly(
            rng.randrange(1500) / 100, [None, -1, 0, 100, "999.99"], 0.3
        ),
        "received_time": rng.mostly(rng.past(), [None]),
        "lab_technician": rng.skewed(["first bench", *TEXTS]),
    }


def _generate_deliveries(rng: _RandomDataGenerator) -> list[Record]:
    overrides = [
        *({"event_id": event_id} for event_id in (None, 5)),
        *(
            {"assay_grade": grade}
            for grade in (
                "-0.00004",
                "-0.00005",
                "1.00005",
                "99.99994",
                "99.99995",
                100,
                101,
            )
        ),
        *(
            {"moisture_pct": moisture}
            for moisture in ("-1.005", "999.9949", "999.995", "-999.995")
        ),
        *({"lab_technician": name} for name in INVALID_TEXTS),
    ]
    return [
        _generate_assay(rng) | rng.mostly({}, overrides, 0.5) | {"delivery_id": i}
        for i in range(160)
    ]


def _generate_requests(rng: _RandomDataGenerator) -> list[Record]:
    quantities = [
        "-0.00001",
        -5,
        "130.0005",
        "999999999.99949",
        "999999999.9995",
        "-999999999.9995",
    ]
    return [
        rng.unchecked_load(quantities)
        | {
            "request_id": request_id,
            "submitted_at": rng.ahead(),
            "username": rng.skewed(["ana", "Ana", "bo"]),
        }
        for request_id in range(300)
    ]


def _generate_changes(rng: _RandomDataGenerator) -> list[Record]:
    """Generate conflicting statements on a few events, including a chain of inserts with overlapping keys."""
    hot_keys = [1, *range(2, 14), *EVENT_IDS[:3], *EVENT_IDS[-14:], None]
    operations = [
        "INSERT",
        "INSERT",
        "UPDATE",
        "UPDATE",
        "DELETE",
        "DELETE",
        "DELETE",
        "update",
        None,
    ]
    changes = []
    for statement_id in range(240):
        if statement_id % 8 == 0:
            rows = [
                rng.load() | {"op": "INSERT", "event_id": 1000 + statement_id + offset}
                for offset in (0, 8)
            ]
            op_times = [SATURDAY, SATURDAY]
        else:
            rows = [
                rng.unchecked_load([-1])
                | {"op": rng.choice(operations), "event_id": rng.skewed(hot_keys)}
                for _ in range(rng.skewed([1, 2, 2, 3, 5]))
            ]
            op_times = [rng.ahead() for _ in rows]
        for row, op_time in zip(rows, op_times):
            username = rng.choice(["ana", "bo"])
            changes.append(
                row
                | {
                    "statement_id": statement_id,
                    "op_time": op_time,
                    "username": username,
                }
            )
    return [
        row | {"change_id": change_id}
        for row, change_id in zip(changes, rng.sample(range(5000), len(changes)))
    ]


def _generate_alerts(rng: _RandomDataGenerator) -> list[Record]:
    return [
        {
            "alert_id": alert_id,
            "raised_at": rng.past(),
            "site_id": rng.skewed([*SITES, None, 999]),
            "alert_type": rng.choice(["VOLUME_DEVIATION", *TEXTS, *INVALID_TEXTS]),
            "message": rng.choice(
                [None, "", "100% 'sure'\nof it", "x" * 3992, "x" * 3993]
            ),
        }
        for alert_id in range(90)
    ]


def _generate_audit_entries(rng: _RandomDataGenerator) -> list[Record]:
    midnight = datetime(2025, 3, 9)
    return [
        {
            "entry_id": entry_id,
            "audit_time": midnight
            + timedelta(
                seconds=600 * rng.skewed(list(range(9, 70))) + rng.randrange(2)
            ),
            "username": rng.skewed(["ana", "Ana", "bo", "", "矿" * 34]),
            "operation": rng.mostly("EDIT", [None, "", "x" * 20, "x" * 21]),
            "table_name": rng.choice([None, "", "CREW", "crew"]),
            "row_id": rng.choice(TEXTS),
            "status": rng.skewed(["DENIED", "DENIED", "ALLOWED", "denied", None]),
            "details": rng.mostly("note", ["", "x" * 4000, "x" * 4001]),
        }
        for entry_id in range(260)
    ]


def _generate_load_lines(rng: _RandomDataGenerator) -> list[Record]:
    """Generate load lines from a small key pool, so primary keys often collide and foreign keys often match."""
    lines = []
    numeric_columns = [
        "quantity_tonnes",
        "capacity_tonnes",
        "assay_grade",
        "moisture_pct",
    ]
    for line_id in range(700):
        row = {
            "site_id": rng.choice([7, 7, *range(20, 60, 4)]),
            "equip_id": rng.choice([100, 100, *range(20, 60, 2)]),
            "crew_id": rng.choice([200, 200, *range(20, 60, 4)]),
            "event_id": rng.choice([EVENT_IDS[0], *range(40)]),
            "sample_id": rng.randrange(300, 420),
            "holiday_date": rng.choice(
                [HOLIDAYS[0], "2026-01-01", "2026-01-02", "2026-02-30"]
            ),
            "event_time": rng.mostly(
                "2025-03-09 02:30:00", [None, *INVALID_TIMES], 0.3
            ),
            "received_time": rng.mostly("2025-06-01 10:00:00", INVALID_TIMES),
            "recorded_at": "never sent",
            **dict.fromkeys(numeric_columns, rng.choice([7, 1.0005, 2.5e-7])),
            **dict.fromkeys(
                [
                    "site_name",
                    "equip_name",
                    "crew_name",
                    "material_type",
                    "lab_technician",
                ],
                ' "é" ',
            ),
        }
        for _ in range(2):
            row[rng.choice(list(row))] = rng.choice(INVALID_VALUES)
        del row[rng.skewed(["event_time", *row])]
        payload = rng.mostly(
            json.dumps(row).replace("Infinity", "1e400"), MALFORMED_PAYLOADS, 0.15
        )
        table_name = rng.skewed(
            [
                "extraction_event",
                "lab_sample",
                *(table.name for table in schemas.RECORD_TABLES),
            ]
        )
        table_name = rng.mostly(table_name, [None, "CREW"], 0.02)
        lines.append({"line_id": line_id, "table_name": table_name, "payload": payload})
    return lines


def generate_edge_case_records(seed: int) -> Records:
    rng = _RandomDataGenerator(seed)
    return {
        schemas.MINE_SITE: [
            {"site_id": site_id, "site_name": "pit", "location": location}
            for site_id, location in zip(
                SITES, ["north", "north", "North ", None, None, "south"]
            )
        ],
        schemas.PUBLIC_HOLIDAYS: [{"holiday_date": day} for day in HOLIDAYS],
        schemas.EQUIPMENT: [
            {
                "equip_id": equip_id,
                "equip_name": "shovel",
                "site_id": rng.skewed(SITES),
                "capacity_tonnes": capacity,
            }
            for equip_id, capacity in zip(MACHINES, [100, None, 0, "0.001"] * 3)
        ],
        schemas.CREW: [
            {"crew_id": crew_id, "crew_name": "gang", "shift": rng.choice(TEXTS[:6])}
            for crew_id in CREWS
        ],
        schemas.EXTRACTION_EVENT: _generate_events(rng),
        schemas.LAB_SAMPLE: [
            _generate_assay(rng) | {"sample_id": sample_id} for sample_id in range(330)
        ],
        schemas.EXTRACTION_REQUEST: rng.with_repeats(_generate_requests(rng)),
        schemas.SAMPLE_DELIVERY: rng.with_repeats(_generate_deliveries(rng)),
        schemas.EVENT_CHANGE: rng.with_repeats(_generate_changes(rng)),
        schemas.ALERT_REQUEST: rng.with_repeats(_generate_alerts(rng)),
        schemas.AUDIT_ENTRY: rng.with_repeats(_generate_audit_entries(rng)),
        schemas.LOAD_LINE: _generate_load_lines(rng),
    }
