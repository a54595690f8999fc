"""Helpers for reading the write request log, validating requests and committing job results."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.maintenance import with_faults
from millrace.operators.validation import Rule, validate_rows
from millrace.sources.store import Store

REQUESTS_TABLE = "write_requests"
REQUEST_ORDER = ("received_at", "request_id")


class WriteResult(NamedTuple):
    """The ``tables`` that a job has committed, and all its requests with their ``outcome``."""

    tables: Mapping[str, DataFrame]
    outcomes: DataFrame

    def with_update_counts(self, table_name: str, key: str) -> DataFrame:
        """Return the named table with ``updates``, the number of accepted requests per row."""
        counts = self.tables["accepted"].groupBy(key).agg(F.count("*").alias("updates"))
        return self.tables[table_name].join(counts, key, "left").fillna({"updates": 0})


def select_requests(
    log: DataFrame, entity: str, verbs: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from the requests matching ``entity`` and ``verbs``, dropping duplicates."""
    requests = log.filter((F.col("entity") == entity) & F.col("verb").isin(*verbs))
    return requests.select(*REQUEST_ORDER, *columns).distinct()


def reject_invalid(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag each request that fails validation with the fault ``invalid`` and its ``violations``."""
    return with_faults(
        validate_rows(requests, rules), {"invalid": ~F.col("valid")}
    ).drop("valid")


def commit(
    output: str,
    tables: Mapping[str, DataFrame],
    outcomes: DataFrame,
    success_outcome: Column | str,
) -> WriteResult:
    """Atomically commit ``tables`` and the ``accepted`` and ``refused`` requests to ``output``.

    A request's ``outcome`` is its fault, or ``success_outcome`` if it has none.
    """
    labelled = outcomes.withColumn(
        "outcome", F.coalesce("fault", F.lit(success_outcome))
    )
    request_tables = {
        "accepted": labelled.filter(F.col("fault").isNull()).drop("fault"),
        "refused": labelled.filter(F.col("fault").isNotNull()).drop("fault"),
    }
    committed = Store(outcomes.sparkSession, output).replace_tables(
        {**tables, **request_tables}
    )
    return WriteResult(
        committed, committed["accepted"].unionByName(committed["refused"])
    )
