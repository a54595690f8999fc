"""DataFrame utilities shared by the corpus operators. None of them run Python on the executors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div
from millrace.operators.joins import broadcast_if_small, lookup
from millrace.operators.ordered import running_count, with_running_columns
from millrace.scratch import materialize_table
from millrace.session import session_defaults

REPEATS_PER_TASK = 1 << 12

# Shuffle files are no longer needed once a step is materialized. Arrow batches of text are kept
# small because several off-heap copies of each exist during the round trip to Python.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_bytes()).alias("text_hash"), *extra_cols)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its upstream shuffle files."""
    with session_defaults(df.sparkSession, _STEP_SETTINGS):
        return materialize_table(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def attach_results(
    docs: DataFrame,
    results_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join results computed on narrow rows to ``docs``, shuffling the texts at most once.

    ``results_df`` is a materialized table with at most one row per :func:`row_key` in ``key``.
    ``columns`` builds the new columns from a document's result struct, which is null if unmatched.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_facts")
    keyed_df, packed_df = _prepare_join_sides(
        docs, results_df, row_key(), key_col, result_col
    )
    return (
        keyed_df.join(packed_df, key_col, "left")
        .withColumns(columns(F.col(result_col)))
        .drop(key_col, result_col)
    )


def join_back(
    docs: DataFrame,
    results_df: DataFrame,
    columns: Callable[[Column, Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Inner-join results to ``docs``, adding columns that can distinguish duplicate rows.

    ``results_df`` has one row per ``key``, which defaults to :func:`row_key`. ``columns`` builds the
    new columns from a document's result struct and its zero-based index within the key. Rows share
    a key only if both id and text match, so duplicate texts are distributed across the cluster, and
    row numbering reuses the join's shuffle. Skewed ids with more than ``REPEATS_PER_TASK`` rows,
    such as null, are materialized and numbered in slices instead.
    """
    key_col, result_col, row_num_col = (
        unique_column_name(docs, name) for name in ("_key", "_facts", "_nth")
    )
    keyed_df, packed_df = _prepare_join_sides(
        docs, results_df, row_key() if key is None else key, key_col, result_col
    )
    unskewed_df, skewed_df = _split_skewed_ids(keyed_df)
    key_window = Window.partitionBy(key_col).orderBy(key_col)
    joined_df = unskewed_df.join(packed_df, key_col).withColumn(
        row_num_col, F.row_number().over(key_window)
    )
    if skewed_df is not None:
        numbered_df = lookup(
            _with_sliced_row_number(skewed_df, key_col, row_num_col),
            packed_df,
            key_col,
            how="inner",
        )
        joined_df = joined_df.unionByName(numbered_df)
    return joined_df.withColumns(
        columns(F.col(result_col), F.col(row_num_col) - 1)
    ).drop(key_col, result_col, row_num_col)


def fetch_texts(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys_df``, which has at most one row per :func:`row_key` in ``key``."""
    joined_df = join_back(
        docs.select("doc_id", "text"),
        keys_df,
        lambda row, index: {"row": row, "repeat_no": index},
    )
    return joined_df.filter(F.col("repeat_no") == 0).select("row.*", "text")


def _prepare_join_sides(
    docs: DataFrame, results_df: DataFrame, key: Column, key_col: str, result_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``key_col`` to both sides and pack results into a ``result_col`` struct."""
    # If the keys differed in nullability, the join would cast them and a subsequent window would
    # need another shuffle.
    key_type = results_df.schema["key"].dataType.simpleString()
    packed_df = results_df.select(
        F.col("key").cast(key_type).alias(key_col), F.struct("*").alias(result_col)
    )
    return docs.withColumn(key_col, key.cast(key_type)), packed_df


def _split_skewed_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``docs`` into rows with unskewed and skewed ids; the latter is ``None`` if empty."""
    counts_df = docs.groupBy("doc_id").count()
    skewed_ids_df = settle(
        counts_df.filter(F.col("count") > REPEATS_PER_TASK).select("doc_id")
    )
    if skewed_ids_df.isEmpty():
        return docs, None
    skewed_ids_df = broadcast_if_small(skewed_ids_df)
    same_id = docs["doc_id"].eqNullSafe(skewed_ids_df["doc_id"])
    return docs.join(skewed_ids_df, same_id, "anti"), docs.join(
        skewed_ids_df, same_id, "semi"
    )


def _with_sliced_row_number(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 1-based row number per ``key``. Row ids are materialized for deterministic retries."""
    row_id = F.monotonically_increasing_id().alias("place")
    indexed_df = settle(
        df.select(F.struct("*").alias("row"), F.col(key).alias("key"), row_id)
    )
    slice_id = floor_div(F.col("place"), REPEATS_PER_TASK)
    numbered_df = with_running_columns(
        indexed_df, ["key"], ["place"], {"number": running_count()}, slice_id
    )
    return numbered_df.select("row.*", F.col("number").alias(name))
