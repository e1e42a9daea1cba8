"""Randomly generated tables that satisfy only the storage-level invariants. Much of the data is deliberately invalid.

Values are sampled from small sets of edge cases, so ties, duplicates and key collisions are common.
"""

import json
import math
import random
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

from tests.rows import at, write_tables

TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "soon",
        "2026-02-30T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
        "2026-03-31T23:30:00-02:00",
    ),
    *(
        "2026-03-02T12:00:00Z",
        "2026-03-02T13:00:00+01:00",
        "2026-03-08T11:59:59.999999Z",
        "2200-01-01T00:00:00Z",
    ),
]
FIELD_CHOICES = {
    "cell_name": [
        "a_v1",
        "a_v01",
        "a_v10",
        "a_v9",
        "A_v1",
        " ",
        "_v2",
        'é"\\',
        "\U0001f9ea_v1",
        "～_v1",
    ],
    "tool": ["Quorvane"] * 3 + ["Other"] * 2 + ["quorvane ", "", None],
    "tool_version": ["7.4", "7.04", "7.10", "7.9", "v7.2", "", None],
    "metric": ["heater_power_mw", "cutoff_ghz", "footprint_kum2"] * 3 + ["", None],
    "value": [0.0, -0.0, 0.5, -0.25, 1.0, 1.0, 1.5, 2.0, 2.0, 3.0] * 2 + [99.5, -99.5],
    "timestamp": TIMESTAMP_STRINGS,
    "run_id": ["run_7c41e9b2", " ", "RUN_1", *(f"run_{n}" for n in range(14))],
    "git_sha": ["e5b70c4", "aaaaaaa", "bbbbbbb", "fffffff", "unknown", "", None],
    "ingested_at": TIMESTAMP_STRINGS,
}
INVALID_FIELD_OVERRIDES = [
    *(
        {"value": value}
        for value in (None, math.nan, math.inf, -100.0, 999.0, 1000.0, 2.5e20)
    ),
    *({field: text} for field in ("cell_name", "run_id") for text in ("", None)),
    dict.fromkeys(FIELD_CHOICES),
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "[]",
    "null",
    "{}",
    '{"value": 1} x',
    '{"cell_name": "a',
    '{"value": "1", "extra": {"tool": 1}}',
]
ERROR_MESSAGES = [
    "missing value",
    "missing value, missing value",
    "",
    "odd, , value 1e+16 out of expected range",
]
VERSIONS = [0, 1, 2, 5, 6, 70_000, 2**40]
POSITIONS = list(product([0, 1, 2**33], [*range(150), 2**50]))
COMMIT_PARENTS = {
    "aaaaaaa": ["e5b70c4", "bbbbbbb", None],
    "bbbbbbb": ["aaaaaaa", "missing"],
    "ccccccc": [],
    "e5b70c4": ["ccccccc"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def make_record(overrides=({},)):
        return {
            field: rng.choice(choices) for field, choices in FIELD_CHOICES.items()
        } | rng.choice(overrides)

    def make_payload():
        return rng.choice(
            [
                *[json.dumps(rng.choice(record_pool))] * 4,
                json.dumps(make_record(INVALID_FIELD_OVERRIDES)),
                rng.choice(MALFORMED_PAYLOADS),
            ]
        )

    def make_lineage_row(index):
        lineage_key = (
            rng.choice([*VERSIONS, 3]),
            rng.choice([*FIELD_CHOICES["run_id"], "stray"]),
        )
        batch_fields = {
            name: str(rng.randrange(8, 12)) for name in ("batch_id", "processed_at")
        }
        row_count = sum(
            row["delta_version"] == lineage_key[0] for row in records
        ) + rng.choice([0, 0, 1])
        key_fields = {
            "id": 3 * index,
            "delta_version": lineage_key[0],
            "run_id": lineage_key[1],
        }
        return (
            key_fields
            | batch_fields
            | {"git_sha": rng.choice(["aaaaaaa", "unknown"]), "row_count": row_count}
        )

    record_pool = [make_record() for _ in range(900)]
    record_pool += [
        row | {"run_id": f"copy_{n % 3}", "git_sha": None}
        for n, row in enumerate(record_pool[:5] * 9)
    ]
    versioned_positions = rng.sample(list(product(VERSIONS, POSITIONS)), 1300)
    records = [
        rng.choice(record_pool)
        | {"delta_version": version, "msg_partition": partition, "msg_offset": offset}
        for version, (partition, offset) in versioned_positions
    ]
    records += [
        row | {"delta_version": 7} for row in records if row["delta_version"] == 2
    ]
    dead_letters = [
        (
            *rng.choice(POSITIONS),
            make_record(INVALID_FIELD_OVERRIDES),
            rng.choice(ERROR_MESSAGES),
            "1",
            f"2026-03-0{n % 3} 00:00:00.{n:06d}",
        )
        for n in range(200)
    ]
    commit_times = [
        at(-9e6),
        at(5),
        at(0),
        datetime(2026, 4, 1, tzinfo=UTC),
        at(9e6),
        at(9e6),
    ]
    broker_times = [
        at(seconds)
        for seconds in (0, 14.999999, 15, 75, 135.000001, 300, 90_000, 1.1e7, -1.8e9)
    ]
    limits = [None, -0.25, 0.0, 1.0, 2.0]
    offset_bounds = [0, 0, 5, 63, 64, 100, 2**50, 2**51]
    return write_tables(
        output_dir,
        dataset_records=records,
        dataset_commits=[
            (version, time, "WRITE")
            for version, time in zip([0, 1, 2, 4, 6, 70_000], commit_times)
        ],
        dead_letters=dead_letters + dead_letters[:20],
        lineage_index=map(make_lineage_row, range(150)),
        lineage_log=map(make_lineage_row, range(150)),
        topic_messages=[
            (
                *position,
                rng.choice(broker_times),
                rng.choice([make_payload().encode()] * 20 + [None, b"\xff"]),
            )
            for position in rng.sample(list(product([0, 1, 4], range(100, 400))), 700)
        ],
        checkpoint_offsets=[
            (
                batch_id,
                partition,
                rng.choice(offset_bounds),
                rng.choice(offset_bounds[: 6 + partition]),
                at(0),
                rng.random() < 0.7,
            )
            for batch_id, partition in product(range(8), [0, 1, 3])
        ],
        landed_files=[
            (
                f"{n}{suffix}",
                at(n % 3),
                "".join(
                    make_payload() + rng.choice(["\n", "\r", "\r\n", ""])
                    for _ in range(n)
                ),
            )
            for n, suffix in product(
                range(8), [".json", " .json", ".JSON", "/inner.json"]
            )
        ],
        spec_limits=[
            (cell, metric, rng.choice(limits), rng.choice(limits))
            for cell, metric in product(
                [*FIELD_CHOICES["cell_name"][1:], "unused"],
                ["cutoff_ghz", "footprint_kum2", ""],
            )
        ],
        code_commits=[
            (git_sha, parents, at(0)) for git_sha, parents in COMMIT_PARENTS.items()
        ],
    )
