"""Small synthetic input tables with a much higher rate of invalid data than real ones."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotelake.queries.arrivals import MAIN_BUCKET
from quotelake.schemas import MEASURES, VENDOR_FIELDS
from tests.builders import (
    arrow_table,
    raw_object_key,
    march_datetime,
    parquet_bytes,
    notice_payload,
    record,
)

SKEWED_TICKER = "AAAA3.SA"
TICKERS = [
    SKEWED_TICKER,
    "BBBB4.SA",
    "CCCC3.SA",
    "DDDD3.SA",
    "AÇÃO3.SA",
    "EEEE3.SA",
    "FFFF11.SA",
]
INVALID_TICKERS = [None, "", "aaaa3.sa", "BBBB4.SA ", "NOLIST3.SA"]
BAD_PARTITION_VALUES = [None, "", " ", "NaT", "2026-13-45", "a/b c", "it's {50%*}"]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]

# Over a year of Mondays, then about three weeks of daily dates that span a DST transition.
WEEKLY_DATES = [datetime(2024, 9, 2) + timedelta(weeks=week) for week in range(77)]
DAILY_DATES = [datetime(2026, 2, 23) + timedelta(days=day) for day in range(18)]


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.04
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_bar(rng: random.Random, ticker: str, day: datetime, close: float) -> dict:
    values = [close * rng.choice([0.9, 1, 1.1]), close * 1.1, close * 0.9, close]
    values += [
        close * (0.5 if day.year < 2025 else 1),
        rng.choice([0, 100, 100, 200, 900]),
    ]
    return {
        "ticker": _maybe_replace(rng, ticker, INVALID_TICKERS, 0.02),
        "date": _maybe_replace(
            rng, day, [None, *[day + timedelta(hours=2, minutes=30)] * 5], 0.06
        ),
        **{
            name: _maybe_replace(rng, value, BAD_NUMBERS)
            for name, value in zip(MEASURES, values)
        },
    }


def _assign_ids_and_shuffle(
    rng: random.Random, rows: list[dict], id_column: str, copies: int = 0
) -> list[dict]:
    """Assign random unique IDs (some negative), then add exact duplicates and shuffle."""
    ids = rng.sample(range(-(10**12), 10**12), len(rows))
    rows = [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
    rows += rng.choices(rows, k=copies) + [rows[0]] * copies
    rng.shuffle(rows)
    return rows


def _generate_raw_quotes(rng: random.Random) -> list[dict]:
    rows, closes = [], dict.fromkeys(TICKERS, 40.0)
    for step, day in enumerate(WEEKLY_DATES + DAILY_DATES):
        correlated_move = rng.choice([-2, 0, 2])
        for i, ticker in enumerate(TICKERS):
            closes[ticker] = max(
                5, closes[ticker] + correlated_move * (i < 4) + rng.choice([-1, 0, 1])
            )
            for duplicate_index in range(_maybe_replace(rng, 1, [0, 2, 3], 0.08)):
                rows.append(
                    _generate_bar(rng, ticker, day, closes[ticker] + duplicate_index)
                )
        rows.append({"ticker": "FLAT3.SA", "date": day, "close": 7.0, "volume": 10.0})
        rows.append({"ticker": "FLAT4.SA", "date": day, "close": 7.0, "volume": 10.0})
        rows.append(
            {"ticker": "HALF3.SA", "date": day, "close": 0.5**step, "volume": 10.0}
        )
    rows += [
        _generate_bar(
            rng, SKEWED_TICKER, rng.choice(DAILY_DATES[-3:-1]), rng.randint(30, 50)
        )
        for _ in range(400)
    ]
    for row in rows:
        day = row["date"] or march_datetime(1)
        wrong_partitions = [
            f"{day + timedelta(offset):%Y-%m-%d}" for offset in (-7, 7, 14)
        ]
        row["dt"] = _maybe_replace(rng, f"{day:%Y-%m-%d}", BAD_PARTITION_VALUES, 0.05)
        row["dt"] = _maybe_replace(rng, row["dt"], wrong_partitions, 0.03)
        row["year"] = _maybe_replace(rng, day.year, [None, 1999])
    return _assign_ids_and_shuffle(rng, rows, "quote_id")


def _generate_vendor_bars(rng: random.Random) -> list[dict]:
    keys = [
        (ticker, day) for ticker in TICKERS for day in WEEKLY_DATES[-6:] + DAILY_DATES
    ] * 3
    keys += [(SKEWED_TICKER, march_datetime(11))] * 300 + [
        ("LATE3.SA", march_datetime(1)),
        ("LATE3.SA", march_datetime(10)),
    ]
    rows = []
    for ticker, day in keys:
        fetched_at = day + timedelta(
            days=rng.randint(-1, 3), hours=rng.choice([2.5, 23])
        )
        base_bar = {
            "ticker": ticker,
            "date": day,
            "open": 20.0,
            "close": rng.choice([19.0, 21.0]),
        }
        bar = _maybe_replace(rng, base_bar, [_generate_bar(rng, ticker, day, 20)], 0.5)
        rows.append({**bar, "fetched_at": fetched_at, "run_id": fetched_at.toordinal()})
    rows.append({"fetched_at": march_datetime(20), "run_id": 0})
    return _assign_ids_and_shuffle(rng, rows, "arrival_id", copies=60)


def _generate_ticker_lists(rng: random.Random) -> list[dict]:
    lists = [
        [
            SKEWED_TICKER,
            " bbbb4.sa",
            "BBBB4.SA\n",
            "FLAT3.SA",
            "HALF3.SA",
            None,
            "",
            "AB.SA",
            "ABC.SA",
        ],
        [
            SKEWED_TICKER,
            "\u00a0cccc3.Sa\u2003",
            "ação3.sa",
            "DD?D3.SA",
            "IN NER.SA",
            "straße.sa",
        ],
        [
            SKEWED_TICKER,
            "CCCC3.SA",
            "\tdddd3.sa",
            "EEEE3.SA",
            "FFFF11.SA",
            "FLAT4.SA",
            "EEEE3",
        ],
        [None, "   "],
    ]
    rows = [
        {"list_id": i, "ticker": ticker}
        for i, tickers in enumerate(lists)
        for ticker in tickers
    ]
    return _assign_ids_and_shuffle(rng, rows, "pos")


def _generate_vendor_frames(rng: random.Random) -> list[dict]:
    fields = [
        *VENDOR_FIELDS,
        "Close",
        "Close",
        "Dividends",
        "close",
        "P.E ratio",
        "",
        None,
    ]
    rows = []
    for _ in range(160):
        tickers = rng.choices(TICKERS + INVALID_TICKERS, k=rng.randint(0, 4))
        cells = []
        for _ in range(rng.choice([0, 1, 25, 25])):
            ticker = rng.choice([*tickers, "EEEE3.SA"])
            field = rng.choice(fields)
            labels = rng.choice([(ticker, field), (field, ticker), (field, None)])
            value = _maybe_replace(rng, float(rng.randint(10, 60)), BAD_NUMBERS, 0.2)
            cells.append(_maybe_replace(rng, (*labels, value), [None]))
        day = rng.choice([*DAILY_DATES[5:], march_datetime(13)])
        rows.append(
            {
                "batch_id": rng.choice([0, rng.randint(1, 90)]),
                "fetched_at": march_datetime(13, rng.randint(0, 23)),
                "target_date": rng.choice(
                    [None, day.date(), day.date(), march_datetime(5).date()]
                ),
                "tickers": tickers,
                "date": _maybe_replace(
                    rng, day, [None, day + timedelta(hours=2, minutes=30)], 0.3
                ),
                "cells": cells,
            }
        )
    return _assign_ids_and_shuffle(rng, rows, "line_id")


def _generate_lake_objects(rng: random.Random) -> list[dict]:
    content = parquet_bytes(
        {"Date": pa.array([1], "timestamp[ns]"), "ticker": ["A"], "Close": [1]}
    )
    keys = [raw_object_key(day) for day in (*range(1, 14), 45)]
    keys += [
        f"{raw_object_key(3)}\n",
        f"x{raw_object_key(3)}",
        raw_object_key(3).upper(),
        "raw/",
    ]
    keys += [raw_object_key(2).replace("raw/", "raw/a/b/")]
    return [
        {
            "bucket": bucket,
            "object_key": key,
            "modified_at": march_datetime(8, rng.randint(1, 4)),
            "content": _maybe_replace(rng, content, [b""], 0.1),
        }
        for bucket in ("north", "south", "west")
        for key in rng.sample(keys, 13)
    ]


def _generate_arrival_notices(rng: random.Random) -> list[dict]:
    edge_case_keys = [
        "raw/%zz+a%",
        "raw/c%C3%B3pia",
        f"{raw_object_key(2)}%0A",
        "raw/dt%253D2026-03-02",
    ]
    bad_records = [
        None,
        3,
        "{}",
        [],
        {},
        {"eventSource": "aws:s3", "s3": "x"},
        record(7),
    ]
    bad_records += [
        record(raw_object_key(2), bucket=7),
        record(raw_object_key(2), source="AWS:S3"),
        record(""),
    ]
    bad_payloads = [
        None,
        "",
        "{",
        "null",
        "[]",
        "7",
        "{}",
        '{"Records": null}',
        '{"Records": {}}',
    ]
    bad_payloads += [
        '{"Records": "[]"}',
        '{"Records": ""}',
        notice_payload(),
        f"{notice_payload(record('a'))} x",
    ]
    bad_payloads += [
        f"[{notice_payload(record('a'))}]",
        '{"records": [1]}',
        '""',
        '{"Records": false}',
    ]
    payloads = bad_payloads + [
        notice_payload(event)
        for event in bad_records + list(map(record, edge_case_keys))
    ]
    for _ in range(150):
        keys = [
            raw_object_key(rng.choice([2, 2, 2, 5, 8, 11, 30, 45])).replace("=", "%3D")
            for _ in "ab"
        ]
        records = [record(key, rng.choice([MAIN_BUCKET, "north"])) for key in keys]
        payloads.append(
            notice_payload(
                *(_maybe_replace(rng, event, bad_records, 0.1) for event in records)
            )
        )
    offsets = [timedelta(minutes=5 * i, microseconds=i % 3 // 2) for i in range(36)]
    rows = [
        {"payload": payload, "received_at": march_datetime(8, 1) + rng.choice(offsets)}
        for payload in payloads
    ]
    return _assign_ids_and_shuffle(rng, rows, "notice_id", copies=30)


def _generate_backfill_requests(rng: random.Random) -> list[dict]:
    bad_dates = [
        None,
        "",
        " ",
        "2026-02-30",
        "2026-3-4",
        "04/03/2026",
        " 2026-03-04",
        "2026-03-04\n",
    ]
    rows = []
    for _ in range(120):
        start = rng.choice(
            [march_datetime(2), march_datetime(1) + timedelta(rng.randint(-60, 30))]
        )
        end = start + timedelta(rng.randint(-1, 4))
        rows.append(
            {
                "list_id": rng.choice([0, 0, 0, 0, 1, 2, 9]),
                "requested_at": march_datetime(rng.randint(1, 13), 2, 30),
                "start_date": _maybe_replace(rng, f"{start:%Y-%m-%d}", bad_dates, 0.2),
                "end_date": _maybe_replace(rng, f"{end:%Y-%m-%d}", bad_dates, 0.2),
            }
        )
    return _assign_ids_and_shuffle(rng, rows, "request_id")


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate all seven input tables and write them to ``output_dir`` as Parquet."""
    builders = {
        "raw_quotes": _generate_raw_quotes,
        "vendor_bars": _generate_vendor_bars,
        "ticker_lists": _generate_ticker_lists,
        "vendor_frames": _generate_vendor_frames,
        "lake_objects": _generate_lake_objects,
        "arrival_notices": _generate_arrival_notices,
        "backfill_requests": _generate_backfill_requests,
    }
    for name, build_rows in builders.items():
        pq.write_table(
            arrow_table(name, build_rows(random.Random(seed))),
            output_dir / f"{name}.parquet",
        )
