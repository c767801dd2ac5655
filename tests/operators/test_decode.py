"""Test payload decoding. The malformed payloads are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import Record, movement, create_records_df, collect_sorted_rows
from topicworks.operators.decode import (
    decode_lenient,
    decode_strict,
    decode_valid,
    extract_number,
    split_invalid,
)
from topicworks.payloads import MOVEMENT, ORDER
from topicworks.settings import configured


def make_movement_json(
    user='"ann"', balance="1.5", timestamp='"2025-03-08T10:00"'
) -> str:
    return f'{{"user":{user},"balance":{balance},"timestamp":{timestamp}}}'


TEN_AM = datetime(2025, 3, 8, 10)
VALID_PAYLOADS = {
    make_movement_json(): ("ann", 1.5, TEN_AM),
    make_movement_json(user='""'): ("", 1.5, TEN_AM),
    make_movement_json(user='"12"'): ("12", 1.5, TEN_AM),
    make_movement_json(user=r'"\"\\é😀"'): ('"\\é😀', 1.5, TEN_AM),
    make_movement_json(balance="-3"): ("ann", -3.0, TEN_AM),
    make_movement_json(balance="1.25E+7"): ("ann", 1.25e7, TEN_AM),
    make_movement_json(balance="43.90826416015625"): ("ann", 43.90826416015625, TEN_AM),
    make_movement_json(balance="1" + "0" * 45): ("ann", 1e45, TEN_AM),
    make_movement_json(timestamp='"2024-02-29T23:59:59.999999999"'): (
        "ann",
        1.5,
        datetime(2024, 2, 29, 23, 59, 59, 999999),
    ),
    ' {"timestamp": "2025-03-08T10:00:00",\n"x": {"user": 1}, "balance": 1.5, "user": "ann"} ': (
        "ann",
        1.5,
        TEN_AM,
    ),
}
INVALID_TIMESTAMPS = [
    "2025-03-08",
    "2025-03-08 10:00",
    "2025-03-08T10:00Z",
    "2025-03-08T10:00:00+01:00",
    "2025-02-29T10:00",
    "2025-03-08T24:00",
    "2025-03-08T10:00:60",
    "2025-03-08T10:00.5",
    "2025-03-08T10:00:00.",
    "2025-03-08T10:00:00.1234567890",
    "2025-3-8T10:00",
    r"2025-03-08T10:00\n",
]
INVALID_PAYLOADS = [
    *(None, "", "null", "7", "{}", "not json", '{"user":"ann","balance":1.5}'),
    make_movement_json()[:-1],
    make_movement_json()[:-1] + ",}",
    f"[{make_movement_json()}]",
    make_movement_json().replace('"', "'"),
    make_movement_json().replace("user", "User"),
    *(
        make_movement_json(user=value)
        for value in ("null", "12", "true", '["ann"]', "{}", '"a\tb"')
    ),
    *(
        make_movement_json(balance=value)
        for value in ('"1.5"', "true", "NaN", "1e999", "01", ".5", "[1]")
    ),
    *(make_movement_json(timestamp=f'"{value}"') for value in INVALID_TIMESTAMPS),
    make_movement_json(timestamp="1741428000"),
]


def create_payloads_df(spark, *payloads):
    return create_records_df(spark, *(Record("key", payload) for payload in payloads))


@pytest.mark.parametrize("ansi", [True, False])
def test_only_complete_well_typed_objects_are_valid(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        decoded_df = decode_lenient(
            create_payloads_df(spark, *VALID_PAYLOADS, *INVALID_PAYLOADS), MOVEMENT
        )
        actual = {
            row[0]: row[1:]
            for row in collect_sorted_rows(
                decoded_df, "msg_value", "is_valid", *MOVEMENT.columns
            )
        }
    assert actual == {
        **{payload: (True, *fields) for payload, fields in VALID_PAYLOADS.items()},
        **{payload: (False, None, None, None) for payload in INVALID_PAYLOADS},
    }


def test_products_must_be_array_of_strings(spark):
    product_lists = [
        "[]",
        '[""]',
        '["b","a","b"]',
        '["a",null]',
        "[null]",
        '["a",1]',
        '[["a"]]',
        '"[]"',
    ]
    payloads = [
        f'{{"orderId":"o","userId":"u","products":{products},"amount":1}}'
        for products in product_lists
    ]
    decoded_df = decode_valid(create_payloads_df(spark, *payloads), ORDER)
    assert collect_sorted_rows(decoded_df, "products") == [
        ([],),
        ([""],),
        (["b", "a", "b"],),
    ]


@pytest.mark.parametrize(
    ("value", "shown"), [('{"user":"an', '{"user":"an'), (None, "null")]
)
def test_decode_strict_raises_even_if_no_field_is_used(spark, value, shown):
    records_df = create_records_df(spark, movement("ann", 1), Record(None, value))
    with pytest.raises(SparkRuntimeException, match=f"Failed to decode: {shown}"):
        decode_strict(records_df, MOVEMENT).count()


def test_decode_strict_accepts_valid_records(spark):
    assert decode_strict(
        create_payloads_df(spark, *VALID_PAYLOADS), MOVEMENT
    ).count() == len(VALID_PAYLOADS)


def test_split_invalid_preserves_all_records_and_raw_invalid_payloads(spark):
    with split_invalid(
        create_payloads_df(spark, make_movement_json(), "broken", None), MOVEMENT
    ) as (valid_df, invalid_df):
        assert collect_sorted_rows(valid_df, "msg_offset", "movement") == [(0, 1.5)]
        assert collect_sorted_rows(invalid_df, "msg_offset", "msg_value") == [
            (1, "broken"),
            (2, None),
        ]


def test_extract_number_returns_value_or_error_reason(spark):
    expected = {
        '{"balance":2,"user":7}': (2.0, None),
        '{"nested":{"balance":2}}': (None, "missing"),
        '{"Balance":2}': (None, "missing"),
        '{"balance":null}': (None, "not_number"),
        '{"balance":"2"}': (None, "not_number"),
        '{"balance":1e999}': (None, "not_number"),
        '{"balance":NaN}': (None, "not_object"),
        '[{"balance":2}]': (None, "not_object"),
        "null": (None, "not_object"),
        None: (None, "not_object"),
    }
    extracted_df = extract_number(create_payloads_df(spark, *expected), "balance")
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(extracted_df, "msg_value", "balance", "problem")
    } == expected


def test_strict_extraction_raises_on_invalid_payload(spark):
    assert (
        extract_number(
            create_payloads_df(spark, '{"balance":2}'), "balance", strict=True
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Failed to decode: {}"):
        extract_number(create_payloads_df(spark, "{}"), "balance", strict=True).count()
