"""Builders for small legacy shop datasets. All names, credentials and malformed values are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartferry.operators.layout import BIGINT, DATE, INT, MONEY, TEXT, TIME, TINYINT
from cartferry.sources import legacy
from cartferry.sources.legacy import SCHEMAS

_PARSERS = {TIME: datetime.fromisoformat, DATE: date.fromisoformat, MONEY: Decimal}


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write a legacy table to Parquet, parsing date, timestamp and amount strings. Omitted columns are null."""
    parsers = {
        field.name: _PARSERS.get(field.dataType, lambda value: value)
        for field in SCHEMAS[table_name]
    }
    parsed_rows = [
        {name: parsers[name](value) for name, value in row.items() if value is not None}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(parsed_rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_shop(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS | tables:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_account(user_id: int, **overrides) -> dict:
    """Build an account row from valid defaults and any ``overrides``."""
    credentials = {
        "username": f"user{user_id}",
        "encrypted_password": "made-up",
        "password_salt": "made-up",
    }
    return {
        "id": user_id,
        "email": f"user{user_id}@shop.example",
        "gender": 1,
        **credentials,
        **overrides,
    }


def make_order_change(
    change_id: int, order_id: int, op: str = "update", **overrides
) -> dict:
    """Build an order CDC record. Except for deletes, it has a default item total that ``overrides`` can replace."""
    defaults = {} if op == "delete" else {"items_total_price": "1"}
    return {
        "change_id": change_id,
        "id": order_id,
        "op": op,
        "changed_at": "2024-07-01",
        **defaults,
        **overrides,
    }


def make_valid_tables() -> dict[str, list[dict]]:
    """Build legacy tables that pass every validation rule, plus existing target tables with trial rows."""
    return {
        legacy.AREAS: table(
            "id parent_id lft rgt name active",
            (1, None, 1, 4, "N", 1),
            (2, 1, 2, 3, "A", 1),
        ),
        legacy.USERS: [
            make_account(1),
            make_account(2),
            make_account(3, email=None),
            make_account(4, email=None),
        ],
        legacy.ORDERS: table(
            "id salt user_id items_total_price order_type",
            (1, "A", 1, "10.50", "normal"),
        ),
        legacy.ORDER_ITEMS: table(
            "id order_id swap_colors_content", (10, 1, ""), (11, 1, "red")
        ),
        legacy.COUPONS: table(
            "id coupon_string obtain_reason user_id",
            (1, "B", "gift", 1),
            (2, "A", "gift", 2),
            (3, "a", "", None),
        ),
        legacy.NOTIFIES: table(
            "id order_id trade_status total_fee", (1, 1, "TRADE_SUCCESS", "10.50")
        ),
        legacy.COMMENTS: table(
            "id order_item_id content disabled", (1, 10, "很好 👍", 0)
        ),
        legacy.PRIOR_ORDERS: table(
            "id order_no order_type", (1, "trial", 1), (900, "trial", None)
        ),
        legacy.PRIOR_REFUNDS: table("id order_id", (1, 900), (2, 900), (3, 1)),
    }


# Timestamps around midnight, a year boundary and both DST transitions in the test time zone, some one day apart.
_TIMES = [
    "2023-12-31 15:59:59",
    "2023-12-31 16:00:00",
    "2024-01-01 00:00:00",
    "2024-01-01 16:00:00",
    "2024-03-09 18:30:00",
    "2024-03-10 02:30:00",
    "2024-03-10 18:30:00",
    "2024-03-10 18:30:00.250",
    "2024-11-02 17:30:00",
    "2024-11-03 01:30:00",
    "1969-12-31 23:59:59",
]
_UPPER_BOUNDARY_TIMES = ["9999-12-31 15:59:59", "9999-12-31 16:00:00"]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    " a",
    "a\t",
    "é",
    "É ",
    "e",
    "it's",
    "\\N",
    "x\ty\n\\z\r",
    "ｚ",
    "🌿",
]
_LONG_TEXTS = ["🌿" * 128, "x" * 129, "码" * 255, "y" * 255 + " "]
_PLACES = ["北", "北京", "京", "京东", "东", "Ab", "ab ", "a b", " ", ""]

_VALUES_BY_TYPE = {
    BIGINT: [*range(-1, 45), 999, 2**40, *[20] * 25],
    INT: [-129, -128, -10, 0, 0, 1, 1, 2, 2, 3, 3, 8, 9, 10, 127, 128, 2**31 - 1],
    TINYINT: [-128, -126, -1, 0, 0, 0, 0, 1, 1, 1, 1, 2, 127],
    TEXT: [*_EDGE_CASE_STRINGS * 4, *_LONG_TEXTS],
    MONEY: ["0.00", "0.01", "-0.50", "10.00", "10.00", "20.00", "9999999999999.99"],
    DATE: ["1900-01-01", "1990-02-28"],
    TIME: [*_TIMES * 3, *_UPPER_BOUNDARY_TIMES],
}
_VALUES_BY_COLUMN = {
    "trade_status": ["TRADE_SUCCESS"] * 6
    + ["trade_success  ", " TRADE_SUCCESS", "TRADE_CLOSED"],
    **dict.fromkeys(
        ("name", "shipping_state", "shipping_city", "shipping_district"), _PLACES
    ),
    **dict.fromkeys(
        ("email", "mobile", "salt"), [*_EDGE_CASE_STRINGS, *map(str, range(60))]
    ),
    # Exclude timestamps near the end of year 9999: the days and hours reports derive would overflow Python's datetime.
    **dict.fromkeys(("created_at", "notify_time", "changed_at"), _TIMES),
}

_DUMP_NUMBERS = [
    "",
    "+1",
    " 1",
    "1.0",
    "１",
    "one",
    "128",
    "-",
    "9223372036854775808",
    "1\n",
]
_DUMP_TEXTS = [
    "",
    r"\N",
    r"\\N",
    r"a\tb\nc",
    r"\\n",
    r"\\\t",
    r"\r\x",
    "end\\",
    '"quoted"',
    " 好 ",
]
_DUMP_TIMES = [
    r"\N",
    "",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2023-02-29 00:00:00",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T00:00:00",
    "2024-1-1 00:00:00",
    "9999-12-31 23:59:59",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, boundary values, orphaned foreign keys and a hot key in a third of references."""
    rng = random.Random(seed)

    def make_random_rows(table_name: str, ids: Iterable[int]) -> list[dict]:
        value_pools = {
            field.name: _VALUES_BY_COLUMN.get(
                field.name, _VALUES_BY_TYPE[field.dataType]
            )
            for field in SCHEMAS[table_name]
        }
        return [
            {
                column: rng.choice(pool)
                for column, pool in value_pools.items()
                if rng.random() > 0.12
            }
            | {"id": row_id}
            for row_id in ids
        ]

    ids = [*range(-1, 42), *range(995, 1005), *range(2**40 - 15, 2**40 + 15)]
    tables = {
        name: make_random_rows(name, ids)
        for name in (*legacy.SHOP_TABLES, legacy.PRIOR_REFUNDS)
    }
    tables[legacy.PRIOR_ORDERS] = make_random_rows(legacy.PRIOR_ORDERS, range(30, 60))
    tables[legacy.AREAS] = make_random_rows(legacy.AREAS, range(-1, 120))
    bounds = [*range(-3, 40), -(2**31)]
    for area in tables[legacy.AREAS]:
        parent_ids = [
            None,
            0,
            *[area["id"] // 4] * 12,
            rng.randrange(120),
            area["id"],
            777,
        ]
        area.update(
            parent_id=rng.choice(parent_ids),
            lft=rng.choice([None, 2**31 - 1, *bounds]),
            rgt=rng.choice(bounds),
        )
    tables[legacy.AREAS][0].update(lft=-(2**31), rgt=2**31 - 1)
    subtree_root, *subtree_leaves = tables[legacy.AREAS][-20:]
    subtree_root.update(lft=100, rgt=130)
    for i, area in enumerate(subtree_leaves):
        area.update(lft=101 + 7 * i, rgt=101 + 7 * i + i % 4, active=min(i % 5, 1))
    for user in tables[legacy.USERS][5:]:
        user["address"] = "".join(rng.choices(_PLACES, k=4))
    for name in (legacy.ORDER_ITEMS, legacy.COMMENTS, legacy.AREAS):
        tables[name] += [
            row | {"id": 500 + n}
            for n, row in enumerate(rng.choices(tables[name][1:10], k=8))
        ]
    # These two rows cause a hash collision because the hash function skips nulls.
    tables[legacy.ORDER_ITEMS] += [
        {"id": 600, "order_id": 5},
        {"id": 601, "product_id": 5},
    ]

    changes = make_random_rows(
        legacy.ORDER_CHANGES, rng.choices(_VALUES_BY_TYPE[BIGINT], k=150)
    )
    for change_id, change in enumerate(changes, start=-3):
        if rng.random() < 0.4:
            change.update(dict.fromkeys(change) | rng.choice(tables[legacy.ORDERS]))
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        change.update(change_id=change_id, op=operation, changed_at=rng.choice(_TIMES))
    tables[legacy.ORDER_CHANGES] = rng.sample(
        changes + changes[::7], k=len(changes) + len(changes[::7])
    )

    def make_dump_line() -> str:
        numbers = rng.choices(
            [*["0", "-128", "007", "1", r"\N"] * 25, *_DUMP_NUMBERS], k=6
        )
        fields = [
            *numbers[:4],
            rng.choice(_DUMP_TEXTS),
            *numbers[4:],
            rng.choice(_DUMP_TIMES),
            "extra",
        ]
        return "\t".join(fields[: rng.choice([0, 7, 9, *[8] * 20])])

    tables[legacy.COMMENT_DUMP] = [
        {"line_no": line_no, "raw_line": make_dump_line()} for line_no in range(300)
    ]
    return tables
