"""Small test tables. All customers, measurements and malformed lines are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

HEADER = "CustomerID,Age,Gender,AnnualIncome,SpendingScore,PurchaseCategory,TotalPurchases,PurchaseAmount"
GUEST_CUSTOMER_ID = 6_000_000_000
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_PURCHASE_FIELDS = {
    "customer_id": _LONG,
    "age": _INT,
    "gender": _TEXT,
    "annual_income": _INT,
    "spending_score": _INT,
    "purchase_category": _TEXT,
    "total_purchases": _INT,
    "purchase_amount": _DOUBLE,
}
SCHEMAS = {
    "purchases": _PURCHASE_FIELDS,
    "purchases_wide": {
        **_PURCHASE_FIELDS,
        "blood_pressure": _INT,
        "loyalty_months": _INT,
        "basket_size": _INT,
        "discount_rate": _DOUBLE,
        "distance_km": _DOUBLE,
        "tax_percent": _INT,
    },
    "export_lines": {
        "file_id": _LONG,
        "channel": _TEXT,
        "line_no": _INT,
        "line_text": _TEXT,
    },
    "purchase_feed": {
        "record_id": _LONG,
        "purchased_at": _INSTANT,
        "sent_at": _INSTANT,
        **_PURCHASE_FIELDS,
    },
    "class_scores": {
        "score_id": _LONG,
        "model_name": _TEXT,
        "scored_at": _INSTANT,
        "customer_id": _LONG,
        "score": _DOUBLE,
        "predicted": _INT,
        "actual": _INT,
    },
    "amount_forecasts": {
        "forecast_id": _LONG,
        "model_name": _TEXT,
        "customer_id": _LONG,
        "predicted_amount": _DOUBLE,
        "actual_amount": _DOUBLE,
    },
}

# Includes the NFC and NFD forms of one word, and two characters that sort in opposite order in UTF-16 and UTF-8.
_CATEGORIES = [
    "Food",
    "food ",
    "",
    "Home, Garden",
    '12" Vinyl',
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f381",
]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def write(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named table to a Parquet file and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _maybe_corrupt(rng: random.Random, value: object, *bad_values: object) -> object:
    return rng.choice(bad_values) if rng.random() < 0.08 else value


def _make_purchase_row(rng: random.Random) -> tuple:
    score = rng.randint(1, 130)
    return (
        _maybe_corrupt(
            rng,
            rng.choice(
                [
                    GUEST_CUSTOMER_ID,
                    GUEST_CUSTOMER_ID + rng.randint(1, 60),
                    GUEST_CUSTOMER_ID + rng.randint(1, 200),
                ]
            ),
            None,
            -7,
        ),
        _maybe_corrupt(rng, rng.randint(18, 80), None, 0, -1, 50),
        _maybe_corrupt(rng, rng.choice(["Female", "Male"]), None, "", " Male", "F"),
        _maybe_corrupt(rng, rng.randint(15, 90) * 1000, None, 0, -1),
        _maybe_corrupt(rng, score, None, 0, -1, 100),
        _maybe_corrupt(
            rng,
            rng.choice(["Food", rng.choice(_CATEGORIES)]),
            None,
            "back\\slash",
            f"Rare {rng.randint(1, 9)}",
        ),
        _maybe_corrupt(rng, int(rng.paretovariate(1.5) * 5), None, 0, -40),
        _maybe_corrupt(
            rng,
            round(score * 3 + rng.gauss(20, 30), 2),
            None,
            0.0,
            -0.0,
            NAN,
            INF,
            -INF,
            -250.0,
            2000.0,
        ),
    )


def _make_wide_row(rng: random.Random) -> tuple:
    purchase = list(_make_purchase_row(rng))
    purchase[4] = purchase[4] and min(purchase[4], 100)
    return (
        *purchase,
        _maybe_corrupt(rng, rng.randint(90, 180), None, 0),
        _maybe_corrupt(rng, rng.randint(0, 99), None),
        rng.randint(1, 9),
        _maybe_corrupt(rng, rng.choice([0.0, 0.1]), None),
        _maybe_corrupt(rng, round(rng.expovariate(0.2), 3), None, NAN, INF),
        20,
    )


def _format_csv_line(values: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("nan", "NaN")


def _make_export_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        "",
        "   ",
        "5,30",
        "#6,30,Male,20000,40,Food,3,10.5",
        "7,30,Male,20000,40,Food,3,10.5,surplus,fields",
        '8,"31","",20000,"",Food,3,"1e2"',
        "9, 32 ,Male,+20000,2147483648,Food,3.0,.5",
        "9223372036854775808,33,Male,20k,40,BloodPressure,3,12d",
        '10,34,"""",20000,40,"a,""b"",c",3,0x1p3',
        HEADER,
    ]
    files = {
        (9, "web"): [
            HEADER,
            *[_format_csv_line(_make_purchase_row(rng)) for _ in range(150)],
        ],
        (10, "web"): [
            HEADER.lower(),
            *[_format_csv_line(_make_purchase_row(rng)) for _ in range(5)],
        ],
        (11, "web"): [HEADER],
        (12, "store"): [HEADER, *edge_case_lines],
        (13, "pharmacy"): [
            f"{HEADER},BloodPressure",
            *[_format_csv_line(_make_wide_row(rng)[:9]) for _ in range(40)],
        ],
        (14, "phone [a/b]"): [
            f"{HEADER},AgentNote",
            "1, 40,Male,30000,50,Food,2,75,",
            "2,41,Male,30000,50,Food,2,80,",
        ],
    }
    rows = [
        (*file_key, line_no, text)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        *rows,
        (3, "store", 2, "4,44,Male,40000,44,Food,4,44.0"),
        (3, "store", 7, "4,44,Male"),
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(hours=rng.randint(0, 96))


def _make_score_row(rng: random.Random, score_id: int) -> tuple:
    model = rng.choice(
        [
            "good",
            "good",
            "good",
            "Good ",
            "coarse",
            "constant",
            "no positives",
            "failed",
        ]
    )
    actual = 0 if model == "no positives" else rng.randint(0, 1)
    score = {"coarse": rng.choice([0.07, 0.29, 0.58]), "constant": 0.5}.get(
        model, rng.random() * 0.7 + actual * 0.3
    )
    if model == "failed":
        return (
            score_id,
            model,
            _random_timestamp(rng),
            GUEST_CUSTOMER_ID,
            None,
            None,
            None,
        )
    score, predicted = _maybe_corrupt(
        rng, score, None, NAN, INF, -0.0, 0.0, 1.0, -3.0, 7.0
    ), int(score > 0.5)
    return (
        score_id,
        model,
        _random_timestamp(rng),
        GUEST_CUSTOMER_ID,
        score,
        _maybe_corrupt(rng, predicted, None),
        _maybe_corrupt(rng, actual, None, 2),
    )


def _make_forecast_row(rng: random.Random, forecast_id: int) -> tuple:
    model = rng.choice(["good", "good", "flat forecast", "flat amounts", "failed"])
    actual = 0.1 if model == "flat amounts" else round(rng.uniform(-50, 400), 2)
    predicted = {"flat forecast": 170.3, "failed": None}.get(
        model, round(actual + rng.gauss(0, 25), 2)
    )
    return (
        forecast_id,
        model,
        GUEST_CUSTOMER_ID,
        _maybe_corrupt(rng, predicted, None, NAN),
        _maybe_corrupt(rng, actual, None, INF),
    )


def generate_edge_case_rows(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all six tables with nulls, non-finite values, duplicates and key skew.

    One customer accounts for about a third of the purchase rows.
    """
    rng = random.Random(seed)
    tables = {
        "purchases": [_make_purchase_row(rng) for _ in range(400)],
        "purchases_wide": [_make_wide_row(rng) for _ in range(250)],
        "purchase_feed": [
            (
                record_id,
                _maybe_corrupt(rng, _random_timestamp(rng), None),
                _random_timestamp(rng),
                *_make_purchase_row(rng),
            )
            for record_id in range(200)
        ],
        "class_scores": [_make_score_row(rng, score_id) for score_id in range(300)],
        "amount_forecasts": [
            _make_forecast_row(rng, forecast_id) for forecast_id in range(200)
        ],
    }
    tables["purchase_feed"].append(
        (
            200,
            START_TIME,
            START_TIME,
            GUEST_CUSTOMER_ID,
            30,
            "Female",
            30_000,
            40,
            "Never sold before",
            2,
            90.0,
        )
    )
    tables_with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 10)
        for name, rows in tables.items()
    }
    return {**tables_with_duplicates, "export_lines": _make_export_lines(rng)}
