from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from cartferry.operators.constraints import coerce_to_constraints, violations
from cartferry.operators.layout import (
    BIGINT,
    INT,
    TEXT,
    TINYINT,
    AddColumn,
    ChangeColumn,
    DropColumn,
    column,
    conform_to_schema,
    evolve_schema,
    layout,
)
from cartferry.plans.targets import TARGET_TABLES
from tests.helpers import create_df, collect_sorted_rows

CONSTRAINED_SCHEMA = StructType(
    [
        column("login", TEXT, max_length=3, required=True, unique=True),
        column("code", TINYINT, required=True, default=3),
        column("payer", BIGINT, value_range=(0, 9)),
    ]
)


def test_evolve_schema_adds_drops_and_retypes_columns_preserving_order():
    changes = [
        AddColumn(column("new", INT), after="a"),
        DropColumn("b"),
        ChangeColumn(column("c", TEXT)),
    ]
    assert evolve_schema(layout(a=INT, b=INT, c=INT), changes) == layout(
        a=INT, new=INT, c=TEXT
    )


@pytest.mark.parametrize("table", TARGET_TABLES, ids=lambda table: table.name)
def test_evolve_schema_is_idempotent(table):
    assert evolve_schema(table.layout, table.changes) == table.layout


def test_evolve_schema_rejects_change_to_unknown_column():
    with pytest.raises(ValueError, match="lacks the column.* b"):
        evolve_schema(layout(a=INT), [ChangeColumn(column("b", INT))])


def test_default_fills_missing_column_but_not_explicit_null(spark):
    assert collect_sorted_rows(
        conform_to_schema(
            create_df(spark, "login string", [("a",)]), CONSTRAINED_SCHEMA
        )
    ) == [("a", 3, None)]
    assert collect_sorted_rows(
        conform_to_schema(create_df(spark, "code int", [(None,)]), CONSTRAINED_SCHEMA)
    ) == [(None, None, None)]


def test_conform_to_schema_nulls_overflow_and_does_not_truncate_strings(spark):
    input_df = create_df(
        spark,
        "code int, login timestamp_ntz, spare int",
        [(300, datetime(2024, 1, 2, 3, 4, 5, 6), 1)],
    )
    assert collect_sorted_rows(conform_to_schema(input_df, CONSTRAINED_SCHEMA)) == [
        ("2024-01-02 03:04:05", None, None)
    ]


def test_conform_to_schema_replaces_existing_constraints(spark):
    constrained_df = conform_to_schema(
        create_df(spark, "login string", [("a",)]), CONSTRAINED_SCHEMA
    )
    assert constrained_df.schema["login"] == CONSTRAINED_SCHEMA["login"]
    assert conform_to_schema(constrained_df, layout(login=TEXT)).schema == layout(
        login=TEXT
    )


@pytest.fixture
def unruly(spark):
    rows = [
        (1, "🌿🌿🌿", 127, 9),
        (2, "AB  ", -129, 10),
        (3, "ab", None, None),
        (4, None, 0, 0),
        (5, None, 0, 0),
    ]
    return create_df(spark, "source_id long, login string, code int, payer long", rows)


def test_reports_all_constraint_violations(unruly):
    assert collect_sorted_rows(violations(unruly, CONSTRAINED_SCHEMA)) == [
        ("code", 2, "range", -129),
        ("code", 3, "required", None),
        ("login", 2, "length", 4),
        ("login", 2, "unique", None),
        ("login", 3, "unique", None),
        ("login", 4, "required", None),
        ("login", 5, "required", None),
        ("payer", 2, "range", 10),
    ]


def test_coerce_to_constraints_is_idempotent(unruly):
    coerced_df = coerce_to_constraints(unruly, CONSTRAINED_SCHEMA)
    assert collect_sorted_rows(coerced_df)[1:4] == [
        (2, "AB ", -128, 9, 3),
        (3, "ab", 0, None, 1),
        (4, "", 0, 0, 1),
    ]
    assert collect_sorted_rows(
        coerce_to_constraints(coerced_df, CONSTRAINED_SCHEMA)
    ) == [(*row[:-1], 0) for row in collect_sorted_rows(coerced_df)]
