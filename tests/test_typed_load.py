"""Test type conversion of staged records. The corrupted payloads are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest

from farelake.operators import typed_load
from tests.support import create_dataframe, to_records

SCHEMA = {
    "day": "date",
    "name": "varchar(3)",
    "note": "string",
    "count": "bigint",
    "amount": "decimal(12,2)",
}
BAD_PAYLOAD = {"reason": "bad_payload"}


def make_bad_value_result(failed_columns):
    return {"reason": "bad_value", "failed_columns": failed_columns}


CASES = {
    "{}": {},
    '{"DAY":" 2022-02-28 ","other":[1],"count":null}': {"day": date(2022, 2, 28)},
    '{"count":12.5,"amount":" -1.005"}': {"count": 13, "amount": Decimal("-1.01")},
    '{"count":9223372036854775806.5}': {"count": 2**63 - 1},
    '{"amount":0.00499999999999999999}': {"amount": Decimal("0.00")},
    '{"amount":1e2,"count":0e99999}': {"count": 0, "amount": Decimal("100.00")},
    '{"count":1,"count":1,"Count":1}': {"count": 1},
    '{"name":"𝒳é ","note":true}': {"name": "𝒳é ", "note": "true"},
    '{"note":1.50}': {"note": "1.50"},
    r'{"note":"a\":1,\\","count":2}': {"note": 'a":1,\\', "count": 2},
    '{"note":{"count":1},"amount":2}': {
        "note": '{"count":1}',
        "amount": Decimal("2.00"),
    },
    '{"meta":{},"amount":1.004999999999999999}': {"amount": Decimal("1.00")},
    '{"meta":[{"a":{}}],"count":9007199254740993.0}': {"count": 9007199254740993},
    '{"meta":{"a":"}"},"amount":9999999999.9949999}': {
        "amount": Decimal("9999999999.99")
    },
    '{"meta":{"a":1},"note":1.50}': {"note": "1.50"},
    '{"note":[1.50,"2",{"a":-1e400}]}': {"note": '[1.50,"2",{"a":-1e400}]'},
    '{"day":"2022-02-30","name":"four"}': make_bad_value_result("day,name"),
    '{"day":"2022-2-3","count":""}': make_bad_value_result("count,day"),
    '{"count":9223372036854775808,"amount":9999999999.995}': make_bad_value_result(
        "amount,count"
    ),
    '{"count":"NaN","amount":"1,840.50"}': make_bad_value_result("amount,count"),
    '{"count":true,"amount":1e99999}': make_bad_value_result("amount,count"),
    None: BAD_PAYLOAD,
    "null": BAD_PAYLOAD,
    '[{"count":1}]': BAD_PAYLOAD,
    '{"count":1': BAD_PAYLOAD,
    '{"count":01}': BAD_PAYLOAD,
    '{"count":1,2:3}': BAD_PAYLOAD,
    '{"count":1.}': BAD_PAYLOAD,
    '{"count":NaN}': BAD_PAYLOAD,
    "{'count':1}": BAD_PAYLOAD,
    '{"count":1} x': BAD_PAYLOAD,
    '{"count":1},{}]': BAD_PAYLOAD,
}


def filled(row):
    return {
        column: value
        for column, value in row.items()
        if value is not None and column != "payload"
    }


@pytest.fixture(scope="module")
def converted(spark):
    staged_df = create_dataframe(
        spark, [(payload,) for payload in CASES], {"payload": "string"}
    )
    return {
        row["payload"]: filled(row)
        for row in to_records(
            typed_load.convert_json(staged_df, SCHEMA, match_case=False)
        )
    }


@pytest.mark.parametrize("payload", CASES)
def test_json_payload_conversion(converted, payload):
    assert converted[payload] == CASES[payload]


def test_case_sensitive_matching_ignores_keys_with_different_case(spark):
    staged_df = create_dataframe(
        spark, [('{"COUNT":"many","amount":1}',)], {"payload": "string"}
    )
    [row] = to_records(typed_load.convert_json(staged_df, SCHEMA, match_case=True))
    assert filled(row) == {"amount": Decimal("1.00")}


def test_typed_columns_follow_json_conversion_rules(spark):
    df = spark.sql(
        "VALUES ('abc', true, 2.5D, 0), ('abcd', false, 1e30D, 0) AS t(Name, NOTE, count, x)"
    )
    converted = to_records(typed_load.convert_columns(df, SCHEMA, match_case=False))
    assert list(map(filled, converted)) == [
        {"name": "abc", "note": "true", "count": 3},
        {"note": "false", **make_bad_value_result("count,name")},
    ]
