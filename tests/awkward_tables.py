"""Small edge-case tables in the permit schemas, with many ties, nulls, duplicates and malformed strings.

All values are synthetic, and the invalid ones are intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tablewash.permits import SCHEMA

NAN, INF = float("nan"), float("inf")

TEXTS = ["a", "a", "B", "a ", "", " ", "NA", "Ongoing"]
TEXTS += ["é", "e\u0301", "\U0001f3e0", "\uff5e", '5" x, \\"y"\r\nz', "#1"]
DATES = [
    "01/02/2020",
    "2020-1-2",
    "13/02/69",
    "02/02/68",
    "31-12-2020",
    " 5/06/2020",
    "2020/03/01\t9:5:7 pm",
    "2020.12.31 23:59:59",
    "0001-01-01t00:00:00",
    "1582-10-10",
    "02/30/2020",
    "2020-01-02 10:00:00",
    "2020-01-02\n",
    "",
]
NUMBERS = {
    "int": [-1, 0, 2, 2, 9, 10, 2**31 - 1],
    "double": [NAN, NAN, INF, -1.0, 0.0, 1.0, 2.5, 40.0, 900.0, 1e15],
}
HEADERS = [
    "Record ID",
    "Filed Date",
    "Estimated Cost",
    "Existing Use",
    "Lot",
    "Zipcode",
]
EDGE_CASE_HEADERS = [
    None,
    "",
    "#",
    "lot",
    "LOT ",
    "Lot",
    "lot_0",
    "lot_1",
    "x _ y",
    "Área m²",
    "`a`.b",
    "Zip\ncode",
    "BLOCK",
]
CELLS = [
    None,
    None,
    None,
    "10",
    "9",
    "9.0",
    "09",
    "-0",
    "0",
    "-2.5",
    "-10",
    "1e3",
    "TBD",
    "",
    *DATES[:6],
    "n/a",
]

RULE_ROWS = [
    ("north", "cols_to_drop", "Lot", None),
    ("north", "drop_rows_if_null", "Lot", None),
    ("north", "date_cols", "Filed Date", None),
    ("north", "impute_with_mode", "Filed Date", None),
    ("north", "impute_with_category", "Existing Use", None),
    ("north", "impute_with_category", "Existing Use", "first"),
    ("north", "impute_with_category", "Existing Use", "second"),
    ("north", "impute_with_mode", "Existing Use", None),
    ("north", "impute_with_mode", "Estimated Cost", "ignored"),
    ("north", "impute_with_median", "Estimated Cost", None),
    ("north", "impute_with_median", "Estimated Cost", None),
    ("north", "drop_rows_if_null", "Record ID", None),
    ("North", "date_cols", "Filed Date", None),
    ("North", "drop_rows_if_null", "Filed Date", None),
    ("North", "impute_with_median", "Lot", None),
    ("North", "not_a_kind", "Zipcode", None),
]


def write_edge_case_tables(sample_dir, output_dir, seed=1):
    """Write one Parquet file per table, using the schemas of the sample tables."""
    rng = random.Random(seed)
    permits = _with_duplicates(rng, [_make_permit(rng) for _ in range(90)]) + [{}, {}]
    tables = {
        "permits": permits,
        "permit_csv": _make_csv_lines(rng),
        "permit_updates": _make_updates(rng, permits),
        "source_files": [_make_source_file(rng, file_id) for file_id in range(40)],
        "source_rows": _make_source_rows(rng),
        "cleaning_rules": [
            dict(
                zip(
                    ["rule_id", "office", "rule_kind", "raw_name", "fill_value"],
                    (rule_id, *rule),
                )
            )
            for rule_id, rule in enumerate(RULE_ROWS)
        ],
        "lineitem": _with_duplicates(rng, [_make_order_line(rng) for _ in range(60)]),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            rows, pq.read_schema(f"{sample_dir}/{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_permit(rng):
    row = {}
    for field in SCHEMA:
        values = (
            DATES
            if field.name.endswith("_date")
            else NUMBERS.get(field.dataType.simpleString(), TEXTS)
        )
        row[field.name] = rng.choice([None, None, *values])
    return row | {
        "record_id": rng.choice(
            [None, None, None, -5, 2**62 + 1, 2**62 + 2, *range(40)]
        ),
        "permit_number": rng.choice(
            [None, "", "  ", "\t", *(f"P{number}" for number in range(90))]
        ),
        "tidf_compliance": None,
        "proposed_units": None,
        "revised_cost": rng.choice(NUMBERS["double"]),
        "street_suffix": rng.choice(["St", "Av"]),
    }


def _with_duplicates(rng, rows):
    """Return the rows plus exact duplicates, one heavily duplicated row, and near-duplicates with one field nulled."""
    near_duplicates = [
        row | {rng.choice(list(row)[:12]): None} for row in rng.sample(rows, 25)
    ]
    return rows + rng.sample(rows, 10) + [rows[0]] * 12 + near_duplicates


def _make_csv_lines(rng):
    lines = ["", "", "," * 47, "lonely"]
    for row in _with_duplicates(rng, [_make_permit(rng) for _ in range(50)]):
        fields = [
            {"nan": "NaN", "inf": "1e999"}.get(str(value), value)
            for value in row.values()
        ]
        if rng.random() < 0.3:
            fields[rng.choice([6, 10, 26])] = rng.choice(
                ["4B", "4F", "2147483648", "1.5", "+007", "\u0663", "."]
            )
        fields = rng.choice(
            [fields] * 8 + [fields[:20], [*fields, None], [*fields, "x", "y"]]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    file_names = ["a.csv"] * 20 + ["A.csv"] * 10 + ["b/c.csv"]
    return [
        {"line_id": line_id, "file_name": rng.choice(file_names), "csv_text": line}
        for line_id, line in enumerate(lines)
    ]


def _make_updates(rng, permits):
    load_times = [
        datetime(2025, 1, 31, 23),
        datetime(2025, 2, 1),
        datetime(2025, 2, 2),
        datetime(2026, 1, 2),
    ]
    change_times = [
        None,
        *load_times,
        *(load_time - timedelta(microseconds=1) for load_time in load_times),
    ]
    rows = rng.sample(permits, 20) + _with_duplicates(
        rng, [_make_permit(rng) for _ in range(50)]
    )
    updates = [row | {"changed_at": rng.choice(change_times)} for row in rows]
    updates += rng.sample(updates, 20)
    rng.shuffle(updates)
    return [
        row | {"update_id": i - 10, "loaded_at": rng.choice(load_times)}
        for i, row in enumerate(updates)
    ]


def _make_source_file(rng, file_id):
    headers = rng.sample(HEADERS, rng.choice([5, 6, 6, 6])) + rng.choices(
        EDGE_CASE_HEADERS, k=rng.randrange(6)
    )
    return {
        "file_id": file_id,
        "office": (
            rng.choice(["north", "north", "North", "no rules"])
            if file_id != 1
            else "no rules"
        ),
        "file_name": "report.csv",
        "received_at": datetime(2025, 1, rng.randint(1, 3)),
        "headers": headers if file_id != 1 else [],
    }


def _make_source_rows(rng):
    file_ids = [0] * 10 + [*range(30), 99]
    widths = [0, 3, 7, 7, 12]
    rows = [
        {
            "file_id": rng.choice(file_ids),
            "cells": rng.choices(CELLS, k=rng.choice(widths)),
        }
        for _ in range(400)
    ]
    rows += [
        row | {"cells": row["cells"] + rng.choice([[], [None], ["x"]])}
        for row in rng.sample(rows, 80)
    ]
    rng.shuffle(rows)
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _make_order_line(rng):
    row = {
        name: rng.choice([None, 1, 2, 3])
        for name in ("l_partkey", "l_suppkey", "l_linenumber")
    }
    for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax"):
        row[name] = rng.choice([None, *NUMBERS["double"]])
    return row | {
        "l_returnflag": rng.choice([None, "", "R"]),
        "l_linestatus": rng.choice([None, None, "F"]),
        "l_shipdate": rng.choice(
            [None, datetime(1995, 3, 1), datetime(1995, 3, 1, 23, 59)]
        ),
        "l_orderkey": rng.randrange(5),
    }
