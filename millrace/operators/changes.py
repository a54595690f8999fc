"""Change data capture (CDC) operators for create, snapshot, update and delete events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.codecs import with_parsed_body
from millrace.operators.logs import latest_by_key
from millrace.operators.ordered import next_value, running_sum, with_running_columns
from millrace.schemas import Schema, as_struct

ROW_KEY = ("row_id", "table_name")
LOG_POSITION = ("log_file", "log_pos")
CHANGE_ORDER = (*LOG_POSITION, "partition_no", "offset_no")

# Operation codes for create, snapshot read, update and delete.
_OPERATIONS = ("c", "r", "u", "d")
_DELETE = "d"

_SOURCE = "struct<db: string, `table`: string, file: string, pos: bigint>"


class CapturedTable(NamedTuple):
    """The primary key columns (``keys``) and full row ``schema`` of a CDC source table."""

    keys: Sequence[str]
    schema: Schema


def parse_change_envelopes(records: DataFrame, databases: Sequence[str]) -> DataFrame:
    """Add ``table_name``, ``op`` and the log position to the records of a CDC topic.

    Drops events from other databases, schema events and tombstones (the null bodies that follow
    deletes). Fields missing from the body are null.
    """
    parsed = with_parsed_body(
        records.filter(F.col("msg_body").isNotNull()),
        f"payload struct<op: string, ddl: string, source: {_SOURCE}>",
    )
    payload = F.col("body.payload")
    source = F.col("body.payload.source")
    is_allowed = source["db"].isNull() | source["db"].isin(*databases)
    return parsed.filter(
        is_allowed & (payload["op"].isNotNull() | payload["ddl"].isNull())
    ).select(
        *records.columns,
        F.when(source["db"].isNotNull(), source["table"]).alias("table_name"),
        payload["op"].alias("op"),
        source["file"].alias("log_file"),
        source["pos"].alias("log_pos"),
    )


def decode_table_changes(events: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode one table's events from :func:`parse_change_envelopes` using its schema.

    Adds the ``key`` and ``row`` structs and the ``deleted`` and ``usable`` flags. An event is
    usable if it has a valid operation, a log position and a complete key, and every column is null
    or matches its declared type.
    """
    row_schema = as_struct(table.schema)
    payload_schema = StructType().add("before", row_schema).add("after", row_schema)
    parsed = with_parsed_body(events, StructType().add("payload", payload_schema))
    is_delete = F.col("op") == _DELETE
    row_image = F.when(is_delete, F.col("body.payload.before")).otherwise(
        F.col("body.payload.after")
    )
    key_columns = [row_image[name].alias(name) for name in table.keys]
    is_valid = F.col("decoded") & F.col("op").isin(*_OPERATIONS)
    for required_column in (*key_columns, *map(F.col, LOG_POSITION)):
        is_valid &= required_column.isNotNull()
    return parsed.select(
        *events.columns,
        F.struct(*key_columns).alias("key"),
        row_image.alias("row"),
        is_delete.alias("deleted"),
        is_valid.eqNullSafe(True).alias("usable"),
    )


def decode_changes(
    records: DataFrame, fields: Schema, databases: Sequence[str]
) -> DataFrame:
    """Decode the records of a CDC topic and classify them by ``kind``.

    A ``change`` has a row key, a log position, ``deleted``, ``changed_ms`` and the after-image of
    ``fields``. A ``schema`` event has its ``ddl``. An ``undecodable`` record has its ``raw_body``.
    Tombstones and events from databases outside the allow list are dropped.
    """
    row_schema = as_struct(fields)
    after_ddl = ", ".join(
        f"`{field.name}`: {field.dataType.simpleString()}" for field in row_schema
    )
    parsed = with_parsed_body(
        records.filter(F.col("msg_body").isNotNull()),
        f"""payload struct<
            op: string, ddl: string, ts_ms: bigint,
            before: struct<id: bigint>, after: struct<id: bigint, {after_ddl}>,
            source: {_SOURCE}>""",
    )
    payload = F.col("body.payload")
    is_delete = payload["op"] == _DELETE
    source = payload["source"]
    row_id = F.when(is_delete, payload["before"]["id"]).otherwise(
        payload["after"]["id"]
    )
    is_complete = payload["op"].isin(*_OPERATIONS)
    for required_column in (row_id, source["table"], source["file"], source["pos"]):
        is_complete &= required_column.isNotNull()
    kind = (
        F.when(source["db"].isNull(), "undecodable")
        .when(is_complete, "change")
        .when(payload["ddl"].isNotNull(), "schema")
        .otherwise("undecodable")
    )
    return parsed.filter(source["db"].isNull() | source["db"].isin(*databases)).select(
        kind.alias("kind"),
        source["table"].alias("table_name"),
        row_id.alias("row_id"),
        source["file"].alias("log_file"),
        source["pos"].alias("log_pos"),
        "partition_no",
        "offset_no",
        is_delete.alias("deleted"),
        *[payload["after"][name].alias(name) for name in row_schema.names],
        payload["ts_ms"].alias("changed_ms"),
        payload["ddl"].alias("ddl"),
        F.when(kind == "undecodable", F.col("msg_body")).alias("raw_body"),
    )


def row_changes(events: DataFrame) -> DataFrame:
    """Filter the output of :func:`decode_changes` to row-level changes."""
    return events.filter(F.col("kind") == "change").drop("kind", "ddl", "raw_body")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row, by database log order rather than arrival order."""
    return latest_by_key(changes, ROW_KEY, CHANGE_ORDER)


def get_active_rows(latest_changes: DataFrame) -> DataFrame:
    """Return rows whose latest change is not a delete, with their fields and ``changed_ms``."""
    return latest_changes.filter(~F.col("deleted")).drop("deleted", *CHANGE_ORDER)


def cdc_apply(changes: DataFrame) -> DataFrame:
    """Apply all changes and return the current rows."""
    return get_active_rows(get_latest_changes(changes))


def build_row_versions(changes: DataFrame) -> DataFrame:
    """Build each row's SCD Type 2 history, with ``version_no``, ``valid_to_ms`` and ``is_current``.

    Redelivered changes are deduplicated. A delete closes a version without creating a new one.
    """
    deduplicated = latest_by_key(
        changes, [*ROW_KEY, *LOG_POSITION], ["partition_no", "offset_no"]
    )
    running_columns = {
        "version_no": running_sum((~F.col("deleted")).cast("bigint")),
        "_next": next_value(F.struct(*LOG_POSITION, "changed_ms")),
    }
    versions = with_running_columns(
        deduplicated, ROW_KEY, LOG_POSITION, running_columns
    ).filter(~F.col("deleted"))
    return versions.withColumns(
        {
            "valid_to_ms": F.col("_next.changed_ms"),
            "is_current": F.col("_next").isNull(),
        }
    ).drop("_next")
