"""Small input tables covering the edge cases that the table contracts allow.

All data, including the malformed text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import (
    INF,
    NAN,
    NOON,
    make_response_body,
    listed,
    make_market,
    month,
    monthly,
    record,
    response,
    update,
    yearly,
)

# The second sorts first by UTF-16 code unit, but last by code point.
WIDE_CODE, EMOJI_CODE = "Ａ", "\U0001f6e2"
TEXTS = [
    None,
    "",
    " ",
    ' padded, "quoted" ',
    "two\nlines",
    "return\r\nand\rmore",
    "back\\slash\\",
    "#hash",
    "盆地",
]
PERIOD_TEXTS = [
    None,
    "",
    "2020-1",
    "2027-13",
    "2020-00",
    " 2020-01",
    "2020-01\n",
    "2020-01-15",
    "２０２０-０１",
]
VALUE_TEXTS = [
    None,
    "",
    " ",
    "NaN",
    " NaN ",
    "nan",
    "1e999",
    "1.5d",
    "0x1p3",
    "1,204.5",
    "--",
    ".",
    "1.5\n",
    "１.５",
]
EDGE_CASE_NUMBERS = ["+2", " 3.5 ", "1.", ".5", "2E-1", "-0.75", "0"]
EDGE_CASE_LINES = [
    None,
    "",
    "\t ",
    "{}",
    "{}",
    "[{}]",
    "null",
    '{"a": 1',
    "{} x",
    '{}],"x":[{}',
    "{},{}",
]
BAD_BODIES = [
    None,
    " ",
    "17",
    "null",
    "[]",
    "<html></html>",
    '{"response": {"data": null}}',
    '{"response": {"data": "withheld"}}',
    '{"response": {"data": {"period": "2020-01"}}}',
    '{"response": {"data": [null]}}',
    '{"response": {"data": [{}, 1]}}',
    '{"Response": {"data": []}}',
    make_response_body([record("A", "2020-01", "1")])[:-1],
    make_response_body([record("A", "2020-01", "1")]) + " and more",
    make_response_body([]) + '],"more":[',
    make_response_body([]) + ',null],"more":[1',
]


def _generate_random_walk(
    rng: random.Random, months: int, start: float = 5.0, gaps: float = 0.0
) -> list[float | None]:
    values = []
    for _ in range(months):
        start *= rng.lognormvariate(0.002, 0.04) * (1.8 if rng.random() < 0.01 else 1)
        values.append(None if rng.random() < gaps else round(start, 6))
    return values


def _generate_observations(rng: random.Random) -> list[dict]:
    shared_values = _generate_random_walk(rng, 260)
    rows = [
        *monthly("A", "2004-03", _generate_random_walk(rng, 260, gaps=0.03)),
        *monthly(
            "B",
            "2009-01",
            _generate_random_walk(rng, 60)
            + [None] * 30
            + _generate_random_walk(rng, 110),
        ),
        *monthly("T", "1998-01", _generate_random_walk(rng, 330, start=30)),
        *monthly("TWIN", "2004-01", shared_values),
        *monthly(WIDE_CODE, "2004-01", shared_values),
        *monthly(EMOJI_CODE, "2004-01", shared_values),
        *monthly("FLAT", "2005-06", [0.1] * 230),
        *monthly(
            "ZERO",
            "2006-01",
            [0] * 40
            + _generate_random_walk(rng, 80)
            + [0] * 50
            + _generate_random_walk(rng, 60),
        ),
        *monthly("MINUS", "2010-01", _generate_random_walk(rng, 180, start=-2)),
        *monthly("ONE", "2021-05", [4]),
        *yearly("", 2001, [3, None, 4.5, 4.25, None, None, 9, 2, 2.5, 2.25, 7]),
        *monthly("a", "2020-01", [1, 2, 5]),
        *monthly(" A ", "2020-01", [7, 8]),
        *monthly("P", "2000-01", _generate_random_walk(rng, 310, start=60, gaps=0.02)),
        *monthly("PFLAT", "2000-01", [61.7] * 310),
        *monthly(
            "PDIP",
            "2015-01",
            _generate_random_walk(rng, 60, start=50)
            + [-3.41, 0]
            + _generate_random_walk(rng, 60, start=40),
        ),
    ]
    for row in list(rows):
        random_draw = rng.random()
        if random_draw < 0.1:
            rows += [row, row]
        elif random_draw < 0.16:
            rows.append(row | {"value": rng.choice([None, NAN, INF, -INF])})
        elif random_draw < 0.2 and row["series_id"] in ("A", "B", "T", "P"):
            rows.append(row | {"value": round(row["value"] * 1.1, 6)})
    rows += monthly("VOID", "2020-01", [NAN, INF]) + monthly("A", "1995-01", [NAN])
    load_times = [
        NOON,
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
        datetime(2026, 3, 8, 23, 30),
    ]
    units = ["kb/d"] * 5 + [None, "", " KB/D ", "b/d", "Kb/d", "kb/d\t"]
    return [
        row
        | {
            "loaded_at": rng.choice(load_times),
            "unit": rng.choice(units),
            "description": rng.choice(TEXTS),
        }
        for row in rows
    ]


def _generate_mis_scaled_series() -> list[dict]:
    """Generate a constant series with one date range reported in a unit 1,000 times smaller."""
    return [
        *monthly("SCALED", "2010-01", [0.3] * 53, unit="million b/d"),
        *monthly("SCALED", "2014-05", [300] * 11, unit=" Thousand b/d"),
        *monthly("SCALED", "2015-04", [0.3] * 50, unit=None),
    ]


def _generate_text_records(rng: random.Random, observations: list[dict]) -> list[dict]:
    records = []
    for row in observations:
        raw_record = record(
            row["series_id"], f"{row['period']:%Y-%m}", str(row["value"])
        )
        raw_record |= {"seriesDescription": row["description"], "unit": row["unit"]}
        random_draw = rng.random()
        if random_draw < 0.03:
            raw_record["period"] = rng.choice(PERIOD_TEXTS)
        elif random_draw < 0.08:
            raw_record["value"] = rng.choice(
                VALUE_TEXTS + EDGE_CASE_NUMBERS * (row["series_id"] in ("A", "T"))
            )
        elif random_draw < 0.1:
            del raw_record[rng.choice(list(raw_record))]
        records.append(raw_record)
    return records


def _generate_responses(
    rng: random.Random, markets: list[dict], records: list[dict]
) -> list[dict]:
    calls = []
    for market in markets[:-1]:
        production_ids = [market["basin_a"], market["basin_b"], market["total_series"]]
        for kind, series_ids in (
            ("production", production_ids),
            ("price", [market["price_series"]]),
        ):
            call = {
                "market_id": market["market_id"],
                "request_kind": kind,
                "requested_series": series_ids,
            }
            matching_records = [
                raw_record
                for raw_record in records
                if raw_record.get("seriesId") in (*series_ids, "a", None)
            ]
            for _ in range(rng.randint(1, 3)):
                sampled_records = [
                    raw_record for raw_record in matching_records if rng.random() < 0.9
                ]
                calls.append(
                    call
                    | {
                        "body": make_response_body(sampled_records),
                        "status": rng.choice([200, 200, 200, 399, 400]),
                    }
                )
    calls += [
        calls[index % len(calls)] | {"body": body, "status": 200}
        for index, body in enumerate(BAD_BODIES)
    ]
    calls += [
        calls[0] | {"status": None},
        calls[1] | {"status": 429},
        calls[-1] | {"body": make_response_body([])},
    ]
    calls.append(calls[0] | {"market_id": 99, "status": 200})
    rng.shuffle(calls)
    rows = [
        response(
            response_id,
            **call,
            fetched_at=NOON + timedelta(hours=11 * rng.randint(0, 4)),
        )
        for response_id, call in enumerate(calls)
    ]
    capped_body = make_response_body([record("P", "2020-01", 61.5)] * 5000)
    price_records = [
        record("PXVLMR", f"{month('2018-06', offset):%Y-%m}", 50 + offset)
        for offset in range(80)
        if offset % 7
    ]
    rows.append(
        response(
            998,
            make_response_body(price_records),
            market_id=98,
            request_kind="price",
            requested_series=["PXVLMR"],
        )
    )
    return [
        *rows,
        response(
            999,
            capped_body,
            market_id=5,
            request_kind="price",
            fetched_at=datetime(2026, 1, 1),
        ),
    ]


def _generate_releases(rng: random.Random) -> list[dict]:
    update_ids = iter(rng.sample(range(10_000), 2_000))
    rows = []
    for release_date in (
        "2024-12-08",
        "2025-01-14",
        "2025-01-15",
        "2025-02-28",
        "2025-03-31",
        "2026-01-01",
        "2026-03-08",
    ):
        for series_id in ("A", "B", "T", "P", "FLAT", "UNLISTED", ""):
            for offset in range(-3, 20):
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    value = rng.choice(
                        [
                            None,
                            NAN,
                            INF,
                            0.0,
                            2.5,
                            2.5,
                            2.5,
                            -1.0,
                            round(rng.uniform(2, 3), 6),
                        ]
                    )
                    rows.append(
                        update(
                            next(update_ids),
                            release_date,
                            value,
                            series_id,
                            f"{month(release_date, offset):%Y-%m}",
                        )
                    )
    return rows + rng.sample(rows, 50)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(7)
    markets = [
        make_market(1),
        make_market(2, "A", "A", "T", "PDIP"),
        make_market(3, "FLAT", "MINUS", "ZERO", "P"),
        make_market(4, WIDE_CODE, "", "TWIN", "PFLAT"),
        make_market(5, "VOID", "ONE", "T", "T"),
        make_market(6, "GONE", "LOST", "NEVER", "UNPRICED"),
    ]
    catalog = [
        listed("T", 1, "total", series_alias="All <of> it & more", unit=" kb/D"),
        listed("A", 1, parent_id="T", series_alias="", unit="kb/d"),
        listed("B", 1, parent_id="T", unit=" "),
        listed("VOID", 1, "field", parent_id="A"),
        listed("ONE", 1, "field", parent_id="VOID", unit="kb/d"),
        listed("ZERO", 3, "total", parent_id="MINUS"),
        listed("FLAT", 3, parent_id="ZERO"),
        listed("MINUS", 3, parent_id="FLAT"),
        listed("", 3, "field", parent_id="FLAT"),
        listed("TWIN", 4, "total", parent_id="TWIN"),
        listed(EMOJI_CODE, 2, parent_id="UNLISTED"),
        listed(WIDE_CODE, 2, parent_id="ONE"),
        listed("GONE", 6),
        listed("a", 77),
        listed("SCALED", 77, "field", unit="million b/d"),
    ]
    observations = _generate_observations(rng)
    records = _generate_text_records(rng, observations)
    lines = [json.dumps(raw_record) for raw_record in records[:300]] + EDGE_CASE_LINES
    column_mapping = {
        "seriesId": "series_id",
        "seriesDescription": "series_description",
    }
    return {
        "markets": markets,
        "series_catalog": catalog,
        "price_catalog": [
            {"series_id": series_id}
            for series_id in ("P", "PFLAT", "PDIP", "UNPRICED", "T")
        ],
        "observations": observations + _generate_mis_scaled_series(),
        "raw_records": [
            {column_mapping.get(key, key): value for key, value in raw_record.items()}
            | {
                "record_id": record_id,
                "fetched_at": NOON + timedelta(days=rng.randint(0, 2)),
            }
            for record_id, raw_record in enumerate(records)
        ],
        "api_responses": _generate_responses(rng, markets, records),
        "record_lines": [
            {"line_id": line_id, "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        "release_values": _generate_releases(rng),
    }
