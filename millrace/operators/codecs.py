"""Conversion between JSON message bodies and typed rows. All operators support streaming."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millrace.functions.json_values import (
    UNPARSED,
    ends_at_first_brace,
    is_json_object,
    json_map,
    to_json_string,
    parse_json,
)
from millrace.functions.times import from_epoch_ms, from_time_list
from millrace.operators.rows import with_column_evaluated_once
from millrace.schemas import Schema, as_struct

ERROR_POLICIES = ("null", "default", "fail")

# Maps Spark scalar types to the type names used in Kafka Connect schemas.
_CONNECTOR_TYPES = {
    "boolean": "boolean",
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "float": "float",
    "double": "double",
    "string": "string",
    "binary": "bytes",
}


def with_parsed_body(records: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``msg_body`` and add three columns.

    - ``is_object``: whether the body is a well-formed JSON object.
    - ``decoded``: whether it is an object whose ``schema`` fields are all absent, null or correctly
      typed.
    - ``body``: a struct of those fields, each null if missing or mistyped. The struct is null if
      the body is not an object.
    """
    body_schema = as_struct(schema)
    text, parsed = F.col("msg_body"), F.col("_parsed")
    parse_succeeded = parsed[UNPARSED].isNull()
    # Fast path: a flat, correctly typed body needs only one parse. Validate the others separately.
    is_object = F.when(parse_succeeded & ends_at_first_brace(text), True).otherwise(
        is_json_object(text)
    )
    parse_schema = as_struct(body_schema, f"{UNPARSED} string")
    records = with_column_evaluated_once(
        records, "_parsed", parse_json(text, parse_schema)
    )
    records = with_column_evaluated_once(records, "is_object", is_object)
    body = F.struct(*[parsed[name].alias(name) for name in body_schema.names])
    return records.withColumns(
        {
            "decoded": F.col("is_object") & parse_succeeded,
            "body": F.when(F.col("is_object"), body),
        }
    ).drop("_parsed")


def json_decode(
    records: DataFrame,
    schema: Schema,
    on_error: str = "null",
    defaults: Mapping[str, object] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add the fields in ``schema`` as columns, plus ``decoded`` and, for failures, ``raw_body``.

    ``on_error`` controls how undecodable bodies are handled: ``"null"`` sets the fields to null,
    ``"default"`` fills them from ``defaults``, and ``"fail"`` fails the job with the body in the
    error message. With ``strict``, fields that are not in the schema are also errors.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, not {on_error!r}.")
    body_schema = as_struct(schema)
    text, is_decoded = F.col("msg_body"), F.col("decoded")
    if strict:
        is_decoded &= (
            F.size(F.array_except(F.json_object_keys(text), F.lit(body_schema.names)))
            == 0
        )
    parsed = with_parsed_body(records, body_schema)
    if on_error == "fail":
        message = F.concat(
            F.lit("Cannot decode body: "), F.coalesce(text, F.lit("null"))
        )
        parsed = parsed.filter(F.assert_true(is_decoded, message).isNull())
    fallback = (defaults or {}) if on_error == "default" else {}
    fields = [
        F.when(is_decoded, F.col("body")[field.name])
        .otherwise(F.lit(fallback.get(field.name)).cast(field.dataType))
        .alias(field.name)
        for field in body_schema
    ]
    raw_body = F.when(~is_decoded, text).alias("raw_body")
    return parsed.select(
        *records.columns, is_decoded.alias("decoded"), *fields, raw_body
    )


def json_encode(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Set ``msg_body`` to a JSON object of ``columns``, preserving field order and nulls."""
    fields = [value.alias(name) for name, value in columns.items()]
    return df.withColumn("msg_body", to_json_string(F.struct(*fields)))


def json_to_map(records: DataFrame) -> DataFrame:
    """Parse the body into a ``members`` string map, which is empty unless it is a JSON object."""
    return with_column_evaluated_once(records, "members", json_map(F.col("msg_body")))


def wrap_with_schema(df: DataFrame, payload_column: str) -> DataFrame:
    """Set ``msg_body`` to a ``{schema, payload}`` envelope containing ``payload_column``."""
    schema = json.dumps(
        _describe(df.schema[payload_column].dataType), separators=(",", ":")
    )
    payload_json = to_json_string(F.struct(F.col(payload_column).alias("payload")))
    return df.withColumn(
        "msg_body",
        F.overlay(payload_json, F.lit(f'{{"schema":{schema},'), pos=1, len=1),
    )


def unwrap_payload(records: DataFrame, field: str) -> DataFrame:
    """Add ``payload`` and a ``wrapped`` flag marking ``{schema, payload}`` envelopes.

    ``payload`` is a string. For object payloads, it holds the value of ``field``.
    """
    payload = F.col("body.payload")
    payload_struct = parse_json(
        F.col("msg_body"), f"payload struct<`{field}`: string>"
    )["payload"]
    parsed = with_parsed_body(records, "schema struct<>, payload string")
    parsed = with_column_evaluated_once(
        parsed, "_object", F.when(payload.startswith("{"), payload_struct)
    )
    text = F.when(F.col("_object").isNull(), payload).otherwise(F.col("_object")[field])
    return parsed.select(
        *records.columns,
        F.col("body.schema").isNotNull().alias("wrapped"),
        text.alias("payload"),
    )


def normalize_time(records: DataFrame, field: str) -> DataFrame:
    """Parse a timestamp from a body field holding epoch milliseconds or a date-time list.

    Adds ``time_form`` (``epoch_ms``, ``list`` or ``unusable``) and the timestamp ``event_ts``.
    """
    value = F.col("body")[field]
    value_type = F.col("_shape")
    is_number = value_type == "BIGINT"
    is_list = value_type == "ARRAY<BIGINT>"
    parsed = with_parsed_body(records, f"`{field}` variant")
    parsed = with_column_evaluated_once(parsed, "_shape", F.schema_of_variant(value))
    parsed = with_column_evaluated_once(
        parsed, "_list", F.when(is_list, value.try_cast("array<bigint>"))
    )
    event_ts = F.when(is_number, from_epoch_ms(value.try_cast("bigint")))
    event_ts = event_ts.when(is_list, from_time_list(F.col("_list")))
    time_format = F.when(F.col("event_ts").isNull(), "unusable").when(is_list, "list")
    return with_column_evaluated_once(parsed, "event_ts", event_ts).select(
        *records.columns,
        time_format.otherwise("epoch_ms").alias("time_form"),
        "event_ts",
    )


def _describe(data_type: DataType) -> dict:
    if not isinstance(data_type, StructType):
        return {"type": _CONNECTOR_TYPES[data_type.simpleString()], "optional": True}
    fields = [{**_describe(field.dataType), "field": field.name} for field in data_type]
    return {"type": "struct", "fields": fields, "optional": False}
