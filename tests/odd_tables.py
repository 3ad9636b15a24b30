"""Small input tables of edge-case rows for tests. All data is synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelspark.credit import DECLARED_COLUMNS, TABLE_SCHEMAS
from panelspark.functions.periods import month_range

NAN = float("nan")
HEADER = ",".join(DECLARED_COLUMNS)
SKEWED_CLIENT_ID = 7


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = TABLE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _declared_rows(rng: random.Random) -> list[list]:
    def make_measures(grade):
        values = [rng.randint(-1, 60) for _ in range(7)]
        values[2], values[4] = rng.randint(-50, 9000), rng.choice(
            [0, 700, 2**40, 123456]
        )
        values[5], values[6] = rng.randint(-900, 300), rng.choice(
            [0, -4, rng.randint(1, 999)]
        )
        return [None if rng.random() < 0.08 else value for value in values] + [grade]

    def make_labels():
        label = rng.choice([0] * 12 + [1] * 4 + [None, -1, 2])
        return [label, rng.choice([None, 1, 3]) if label else 0]

    months = month_range(201307, 201610)
    rows = []
    for client_id in range(1, 25):
        grades = [[None], [NAN, None], [1.0, 2.0, None], [3.0], [4.0, 7.0], [1.0]][
            client_id % 6
        ]
        num_months = [1, 2, 3, 7, 20, len(months)][client_id // 5]
        rows += [
            [client_id, month, *make_labels(), *make_measures(rng.choice(grades))]
            for month in rng.sample(months, num_months)
        ]
    rows += [[25, month, *make_labels(), *make_measures(5.0)] for month in months]
    rows += [[30, month, 0, 0, *[0] * 7, 2.0] for month in months[-8:]]
    rows += [[31, month, 0, 0, *[0] * 7, None] for month in months[-8:]]
    rows += [[32, month, *[None] * 10] for month in months[:3]]
    rows += [
        [None, 201501, *make_labels(), *make_measures(2.0)],
        [None, None, *make_labels(), *make_measures(NAN)],
    ]
    rows += [
        [3, month, *make_labels(), *make_measures(2.0)]
        for month in (None, 0, 201413, 201500, 20150331)
    ]
    rows += [
        [SKEWED_CLIENT_ID, 201606, *make_labels(), *make_measures(6.0)]
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _uploads() -> list[list]:
    line = "25,201609,0,0,10,4,500,6,700,-20,90,2.5"
    csv_bodies = [
        f"{HEADER}\n{line}\n{line}\n\n1,201610,,,,,,,,,,\n24,201307,1,1,1,1,1,1,1,1,1,NaN",
        "\ufeff"
        + f"{HEADER.upper()}\r\n{line}\r\n\r\n{line},9\r\n25,201609\r\n{HEADER}\r\n",
        f'"", note ,{",".join(reversed(DECLARED_COLUMNS))},CRG\n'
        + '0,"a, ""b""", 3 ,"9",8,7,6,5,4,3,0,0,201501,25,x',
        f"{HEADER}\n"
        + "\n".join(
            line.replace("500", field)
            for field in (
                "12k",
                "1.2E+07",
                "１２",
                "5.5",
                "5.00",
                '"1,250"',
                "-",
                "9" * 16,
                " ",
            )
        ),
        f"{HEADER}\n,201609{',1' * 10}\n5,201613{',1' * 10}\n"
        + f"5,{'9' * 15}{',1' * 10}\n5,NaN{',1' * 10}",
        f"{HEADER}\n99,201612,{'9' * 15},0,{'9' * 15},0,0,0,0,-{'9' * 15},0,1\n",
        f"{HEADER}\n{line}".replace(",", ";"),
        f"\n{line}",
        "client_nr,yearmonth,Écart\n1,201609,2\n",
        HEADER,
        "",
        None,
        "\n".join(
            [HEADER]
            + [f"{SKEWED_CLIENT_ID},201611,0,0,{n},1,1,1,1,1,1,1" for n in range(2100)]
        ),
    ]
    rows = [
        [upload_id, datetime(2016, 11, 1), None, body]
        for upload_id, body in enumerate(csv_bodies)
    ]
    return rows + rows[:2]


def _scores(rng: random.Random) -> list[list]:
    tied_scores = [
        0.0,
        0.02,
        0.1,
        0.14,
        0.3,
        0.3,
        0.5,
        0.58,
        0.7,
        1.0,
        None,
        NAN,
        -0.1,
        1.5,
    ]
    rows = []
    for score_id in range(400):
        score = rng.choice(tied_scores) if rng.random() < 0.5 else rng.random()
        label = rng.choice([None, 2] + [int(rng.random() < (score or 0))] * 20)
        rows.append(
            [
                score_id,
                rng.choice([1, 2]),
                rng.choice(["train", "validation", "test", "Test"]),
                rng.choice(
                    [None, SKEWED_CLIENT_ID, SKEWED_CLIENT_ID, rng.randint(1, 40)]
                ),
                rng.choice([None, 201413, 201606, 201606, 201607]),
                label,
                score,
                datetime(2016, 8, 1, 23) + timedelta(hours=rng.randint(0, 3)),
            ]
        )
    rows += [
        [400, 3, "validation", 1, 201606, 0, 0.2, datetime(2016, 8, 1)],
        [401, 4, "test", 1, 201606, 1, 0.9, datetime(2016, 8, 1)],
        [402, 5, "train", 1, 201606, 1, NAN, datetime(2016, 8, 1)],
    ]
    return rows + rows[:30]


def _run_metrics(rng: random.Random) -> list[list]:
    rows = [
        [
            entry_id,
            rng.randint(1, 25),
            datetime(2016, 1, rng.randint(1, 2)),
            rng.choice(["final"] * 6 + ["Final", "candidate", None]),
            "forest",
            rng.choice(["train", " TRAIN ", "test", "Test ", None]),
            0.5,
            rng.choice(["accuracy"] * 5 + ["recall"]),
            rng.choice([0.55, 0.6, 0.62, 0.65, 0.9, None, NAN]),
            None,
        ]
        for entry_id in range(250)
    ]
    return rows + rows[:10]


def _events(rng: random.Random) -> list[list]:
    return [
        [
            i // 2,
            rng.choice([None] + [datetime(2024, 1, rng.randint(1, 14), 23, 59)] * 9),
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice(["purchase", "Purchase", "view", "view", None]),
            rng.choice([None, NAN, float("inf"), 2.5, -1.0]),
            None,
        ]
        for i in range(80)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(1)
    loaded_rows = [
        [
            *row,
            sequence,
            datetime(2015, 6, 1, 2, 3, 4, 567891) + timedelta(days=1.5 * sequence),
        ]
        for sequence, row in enumerate(_declared_rows(rng))
    ]
    export_rows = [row[:12] for row in loaded_rows[:120]] + _declared_rows(rng)[:150]
    weights = {
        "intercept": -1.0,
        "crg": 0.3,
        "min_balance": -0.01,
        "total_nr_trx": 0.001,
        "credit_application": 0.4,
        "recency_6_months": 0.6,
        "nr_applications_6_months": 0.1,
        "min_balance_mean_last_6": -0.002,
        "volume_credit_trx_lag_2": 1e-13,
    }
    tables = {
        "client_months": loaded_rows + loaded_rows[:20],
        "application_export": [[i, *row[:4]] for i, row in enumerate(export_rows[30:])],
        "activity_export": [
            [i, *row[:2], *row[4:]] for i, row in enumerate(export_rows[:-30])
        ],
        "upload_files": _uploads(),
        "score_log": _scores(rng),
        "run_metrics": _run_metrics(rng),
        "model_weights": [
            [model, feature, 1.0, weight]
            for model in ("monthly", "history")
            for feature, weight in weights.items()
        ],
        "events": _events(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)
