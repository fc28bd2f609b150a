from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from cartferry.functions import numbers, text, times
from tests.helpers import create_df

# DST starts on this date in the test session's time zone, so local time jumps from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15, 500)


@pytest.mark.parametrize(
    "function, value_type, cases",
    [
        (
            text.match_key,
            "string",
            {"Staff  ": "staff", " É\t": " é\t", "  ": "", None: None},
        ),
        (
            text.without_accents,
            "string",
            {"crêpe": "crepe", "e\u0301": "e", "й码": "й码", "a-b": "a-b"},
        ),
        (
            text.escape_field,
            "string",
            {"a\tb\n\\\r": r"a\tb\n\\\r", r"\N": r"\\N", "": ""},
        ),
        (
            text.unescape_field,
            "string",
            {r"\\n": r"\n", r"\\\n": "\\\n", r"\x\t": "\\x\t", "": ""},
        ),
        (
            times.local_time,
            "timestamp_ntz",
            {datetime(2024, 3, 9, 18, 30, 15, 500): DST_GAP_TIME, None: None},
        ),
        (
            times.stored_local_time,
            "timestamp_ntz",
            {
                datetime(9999, 12, 31, 15, 59): datetime(9999, 12, 31, 23, 59),
                datetime(9999, 12, 31, 16): None,
            },
        ),
        (times.time_text, "timestamp_ntz", {DST_GAP_TIME: "2024-03-10 02:30:15"}),
        (
            times.month_text,
            "timestamp_ntz",
            {DST_GAP_TIME: "2024-03", datetime(1, 1, 1): "0001-01"},
        ),
        (
            times.start_of_hour,
            "timestamp_ntz",
            {DST_GAP_TIME: datetime(2024, 3, 10, 2)},
        ),
        (
            numbers.id_range_start,
            "bigint",
            {1: 0, 1000: 0, 1001: 1000, 2**63 - 1: 2**63 - 808},
        ),
    ],
)
def test_scalar_function(spark, function, value_type, cases):
    input_df = create_df(spark, f"value {value_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", function("value")).collect()) == cases


def test_money_total_is_exact_when_sum_exceeds_input_precision(spark):
    amounts_df = create_df(
        spark,
        "amount decimal(15,2)",
        [(Decimal("9999999999999.99"),)] * 1001 + [(None,)],
    )
    assert (
        amounts_df.agg(numbers.money_total("amount")).first()[0]
        == Decimal("9999999999999.99") * 1001
    )
    assert amounts_df.limit(0).agg(numbers.money_total("amount")).first()[0] == 0
