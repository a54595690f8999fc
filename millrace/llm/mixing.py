"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated for additional epochs and split into
blocks with a fixed word count. Golden-ratio points, mapped through the sources' cumulative weights,
assign a source to each slot of the mix; a source's n-th slot takes its n-th block. Any contiguous
range of the mix therefore approximates the target proportions. No Python runs on the executors.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div
from millrace.llm.frames import join_back, row_key, settle, unique_column_name
from millrace.operators.joins import lookup
from millrace.operators.ordered import running_count, running_sum, with_running_columns

WeightFunction = Callable[[Column], Column]

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

# Bin width used to turn the range join between points and sources into an equi-join.
_CELL = 64


class MixPlan(NamedTuple):
    """A mixing plan. Both tables identify a document by ``key``: its id, text hash and source.

    ``pieces`` has one row per span to read: ``words`` words starting at ``first_word``, placed at
    offset ``place`` in the block for ``slot``, as part of ``epoch``. ``shares`` has one row per
    input row: its ``size``, ``source_size``, its source's ``target``, the number of words ``taken``
    from it including repeats, and the ``first_slot`` in which it appears.
    """

    pieces: DataFrame
    shares: DataFrame
    block_words: int


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    return lambda source: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def get_weight(source: Column) -> Column:
        source_idx = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(value) for value in cycle])[source_idx % len(cycle)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``docs``, which must have ``source``.

    The word budget is allocated by ``weights``. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed by weight. Each source contributes exactly its
    target, rounded to a whole word, so its last block may be short. The plan is deterministic for a
    given input and ``seed``. Only the table with one row per source is processed in a single task;
    skewed sources are split across tasks.

    Null or empty text has size 0 and is never selected, and long texts span multiple blocks. A null
    source is treated as a separate source, ids may be null, and duplicate rows count as separate
    documents. Ties in the shuffled order are broken by key. Empty input returns an empty plan.
    Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # This tiebreaker lets the sort distribute otherwise identical rows across tasks.
    row_no = F.monotonically_increasing_id().alias("row_no")
    rows = settle(
        docs.select(row_key("source").alias("key"), size.alias("size"), row_no)
    )
    rows = rows.withColumn("origin", F.struct("key.source"))
    sources = settle(
        _compute_quotas(
            _compute_source_targets(rows, weights, total_share, max_epochs), block_words
        )
    )
    shuffled = rows.withColumn("draw", F.xxhash64("key", F.lit(seed)))
    running_cols = {"end": running_sum(F.col("size"))}
    doc_offsets = with_running_columns(
        shuffled, ["origin"], ["draw", "key", "row_no"], running_cols
    ).drop("draw", "row_no")
    doc_offsets = settle(lookup(doc_offsets, sources, "origin"))
    spans = _split_at_block_boundaries(doc_offsets, max_epochs, block_words).join(
        _schedule_slots(sources), ["origin", "block"]
    )
    # Rows with no words share the previous row's end offset, so the join key must include size.
    usage = spans.groupBy("origin", "end", "size").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    shares = lookup(doc_offsets, usage, "origin", "end", "size").fillna({"taken": 0})
    return MixPlan(
        spans.select("slot", "place", "key", "epoch", "first_word", "words"),
        shares.select("key", "size", "source_size", "target", "taken", "first_slot"),
        block_words,
    )


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan`` selects it.

    The one document per source that straddles the target counts if at least half is selected.
    """
    repeats = F.round(F.try_divide(F.sum("taken"), F.max("size"))).cast("bigint")
    counts = plan.shares.groupBy("key").agg(
        repeats.alias("times"), F.count("*").alias("rows")
    )
    copies_col = unique_column_name(docs, "_copies")
    joined = join_back(
        docs,
        counts.filter(F.col("times") > 0),
        lambda result, i: {
            copies_col: F.floor((result["times"] + i) / result["rows"]).cast("int")
        },
        row_key("source"),
    )
    return joined.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    ).drop(copies_col)


def mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed text: one row per ``slot``, with ``source``, ``n_words`` and ``passages``.

    Each passage has the ``doc_id``, ``epoch`` and ``first_word`` of its span, and a ``text`` that
    preserves the whitespace after each word. Documents are first split into block-sized chunks to
    distribute long texts across tasks; a span overlaps at most two chunks. Texts with no words are
    excluded, and an empty plan returns no rows.
    """
    chunk_size = plan.block_words
    first_word = F.col("first_word")
    end = F.expr("first_word + words")
    chunk_ids = F.sequence(
        floor_div(first_word, chunk_size), floor_div(end - 1, chunk_size)
    )
    span_chunks = plan.pieces.withColumn("chunk", F.explode(chunk_ids))
    start = F.greatest(first_word, F.col("chunk") * chunk_size)
    words = F.slice(
        "chunk_words", (start % chunk_size + 1).cast("int"), (end - start).cast("int")
    )
    part = F.struct("chunk", F.array_join(words, "").alias("text"))
    parts = lookup(
        span_chunks, _chunk_documents(docs, chunk_size), "key", "chunk", how="inner"
    ).select(*plan.pieces.columns, part.alias("part"))
    # Repartition by slot so both aggregations share one shuffle.
    by_span = parts.repartition("slot").groupBy(*plan.pieces.columns)
    texts = by_span.agg(F.array_join(_collect_sorted("part")["text"], "").alias("text"))
    passage = F.struct("key.doc_id", "epoch", "first_word", "text").alias("passage")
    return texts.groupBy("slot", F.col("key.source").alias("source")).agg(
        F.sum("words").alias("n_words"),
        _collect_sorted(F.struct("place", passage))["passage"].alias("passages"),
    )


def golden_ratio_step(n_slots: int) -> int:
    """Return a step coprime to ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    The points ``i * step % n_slots`` form the golden-ratio sequence on a grid of ``n_slots``
    points, so each source gets exactly its allocation. Among nearby steps, the one with the
    smallest sum of continued-fraction terms distributes the points most evenly.
    """

    def sum_partial_quotients(step: int) -> float:
        a, b, total = n_slots, step, 0
        while b:
            a, b, total = b, a % b, total + a // b
        return total if a == 1 else math.inf

    nearest = round(n_slots * (math.sqrt(5) - 1) / 2)
    return min(range(max(nearest - 50, 1), nearest + 51), key=sum_partial_quotients)


def _chunk_documents(docs: DataFrame, chunk_size: int) -> DataFrame:
    """Split documents into ``chunk_words`` arrays, deduplicated by ``key`` and ``chunk``."""
    words = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0)
    tokenized = docs.select(row_key("source").alias("key"), words.alias("words"))
    chunks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(chunk_size)),
        lambda start: F.slice("words", start, chunk_size),
    )
    exploded = tokenized.select(
        "key", F.posexplode(chunks).alias("chunk", "chunk_words")
    )
    return exploded.dropDuplicates(["key", "chunk"])


def _collect_sorted(struct: Column | str) -> Column:
    return F.sort_array(F.collect_list(struct))


def _compute_source_targets(
    rows: DataFrame, weights: WeightFunction, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling.

    Each source either reaches a common level of words per unit weight or hits its cap. Assuming
    that only the first k sources to saturate are capped gives a lower bound on that level, so the
    true level is the maximum over all k.
    """
    sources = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", weights(F.col("origin.source")).cast("double")
    )
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "origin")
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("origin")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = F.sum("source_size").over(global_window) * float(total_share)
    sources = sources.withColumn(
        "level", F.try_divide(budget - capped_words, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    target = F.least(cap, F.col("weight") * level)
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks`` and cumulative block count."""
    quotas = targets.withColumn("quota", F.round("target").cast("bigint"))
    quotas = quotas.withColumn(
        "blocks", floor_div(F.col("quota") + block_words - 1, block_words)
    )
    cumulative_window = Window.orderBy("origin").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return quotas.withColumn("points_end", F.sum("blocks").over(cumulative_window))


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its zero-based rank within that source."""
    n_slots = sources.agg(F.max("points_end")).first()[0] or 0
    point = (
        F.col("id").cast("decimal(19,0)") * golden_ratio_step(n_slots) % max(n_slots, 1)
    )
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    low = F.col("points_end") - F.col("blocks")
    high = F.col("points_end") - 1
    bins = sources.filter(F.col("blocks") > 0).withColumn(
        "cell", F.explode(F.sequence(floor_div(low, _CELL), floor_div(high, _CELL)))
    )
    assigned = points.withColumn("cell", floor_div(F.col("point"), _CELL)).join(
        bins, "cell"
    )
    assigned = assigned.filter(F.col("point").between(low, high)).select(
        "origin", "slot"
    )
    ranked = with_running_columns(
        assigned, ["origin"], ["slot"], {"rank": running_count()}
    )
    return ranked.select("origin", "slot", (F.col("rank") - 1).alias("block"))


def _split_at_block_boundaries(
    doc_offsets: DataFrame, max_epochs: float, block_words: int
) -> DataFrame:
    """Split each epoch of each document at block boundaries, up to its source's quota."""
    epochs = doc_offsets.withColumn(
        "epoch", F.explode(F.lit(list(range(math.ceil(max_epochs)))))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size")
    stop = F.least(start + F.col("size"), "quota")
    block_ids = F.sequence(
        floor_div(start, block_words), floor_div(stop - 1, block_words)
    )
    spans = epochs.filter(start < stop).withColumn("block", F.explode(block_ids))
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return spans.withColumns(
        {
            "place": span_start - block_start,
            "first_word": span_start - start,
            "words": F.least(stop, block_start + block_words) - span_start,
        }
    )
