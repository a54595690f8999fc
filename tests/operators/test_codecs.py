import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.operators.codecs import (
    json_decode,
    json_encode,
    unwrap_payload,
    wrap_with_schema,
)
from tests.comparing import assert_same_rows

SCHEMA = "id int, name string"


@pytest.fixture
def bodies(table):
    return lambda *texts: table("msg_body string", *[(text,) for text in texts])


def test_fail_policy_includes_malformed_body_in_error(bodies):
    assert json_decode(bodies('{"id":1}'), SCHEMA, "fail").count() == 1
    with pytest.raises(PySparkException, match='{"id":"one"}'):
        json_decode(bodies('{"id":1}', '{"id":"one"}'), SCHEMA, "fail").count()


def test_unknown_error_policy_raises(bodies):
    with pytest.raises(ValueError, match="on_error"):
        json_decode(bodies("{}"), SCHEMA, "skip")


def test_strict_decoding_rejects_unknown_fields(bodies):
    decoded_df = json_decode(
        bodies('{"id":1}', '{"id":2,"extra":0}', None), SCHEMA, strict=True
    )
    assert_same_rows(
        decoded_df.select("decoded", "id"), [(True, 1), (False, None), (False, None)]
    )


def test_json_encode_preserves_nulls_and_round_trips(table):
    df = table(SCHEMA, (1, 'a "b" \\ \n é 😀'), (None, None))
    encoded_df = json_encode(df, {name: F.col(name) for name in df.columns}).select(
        "msg_body"
    )
    assert encoded_df.collect()[1].msg_body == '{"id":null,"name":null}'
    assert_same_rows(json_decode(encoded_df, SCHEMA).select(*df.columns), df)


def test_wrapped_payload_includes_schema_and_round_trips(table):
    df = table(
        "text string, row struct<line: string, size: int>", ("plain", ("nested", 6))
    )
    wrapped_df = wrap_with_schema(df, "row")
    fields = json.loads(wrapped_df.first().msg_body)["schema"]["fields"]
    assert [(field["field"], field["type"]) for field in fields] == [
        ("line", "string"),
        ("size", "int32"),
    ]
    assert unwrap_payload(wrapped_df, "line").first().payload == "nested"
    assert (
        unwrap_payload(wrap_with_schema(df, "text"), "line").first().payload == "plain"
    )
