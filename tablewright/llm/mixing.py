"""Mix sources to target weights with Sainte-Lague apportionment, using only DataFrame operations.

1. Compute each source's target word count from its weight.
2. Hash each source's documents, with a seed, into cells of about a thousand, each on a different
   shard. This distributes large sources without fragmenting small ones.
3. Divide the mix into equal-sized blocks of words and allocate them to sources by highest quotient,
   then likewise to each source's cells. A source's total is rounded once, however it is sharded.
4. Concatenate each cell's documents in seeded order. Fill its quota with full passes plus one
   contiguous run starting at a seeded block, so at most two documents per cell are truncated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from tablewright.functions.names import column
from tablewright.functions.ordering import asc_sort_key
from tablewright.operators.joins import skew_join
from tablewright.operators.ordered import GroupSum, RunningSum, scan_table
from tablewright.runtime.scratch import leaving_only_result, materialize

# Whitespace characters, for use inside a regex character class.
_ASCII_WHITESPACE = r"\x20\x09-\x0D"

# Reduce the block size until the smallest target spans this many blocks, to limit rounding error per source.
_MIN_BLOCKS = 256
_CELLS_PER_SHARD = 4096
_SOURCES_PER_GROUP = 4096

_PLAN_COLUMNS = (
    "size",
    "source_size",
    "target",
    "taken",
    "copies",
    "extra_start",
    "extra_words",
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    :param weights: positive weights, assigned cyclically to the sources in code point order, nulls last.
    :param share: size of the mix as a fraction of the total word count.
    :param most_repeats: maximum times a word is sampled. A source's shortfall is redistributed by weight.
    :param block_words: maximum block size in words.
    :param cell_documents: upper bound on the average number of documents from one source in a shard.
    """

    weights: Sequence[float] = (1,)
    share: float = 1.0
    most_repeats: int = 3
    block_words: int = 2048
    cell_documents: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("weights must be positive")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(f"[^{_ASCII_WHITESPACE}]+")).cast(
        "long"
    )


def plan_mix(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``size``.

    Returns these columns plus ``source_size``, the source's ``target`` and ``taken``, which covers
    ``copies`` full copies and ``extra_words`` words starting at ``extra_start``. The result depends
    only on the input values and the seed. Null is a valid source or id, a null size counts as 0,
    duplicate rows are separate documents, and empty input produces an empty plan.
    """
    rows = materialize(_entries(sizes.select("doc_id", "source", "size"), col("size")))
    return _decide(rows, rows, recipe).select(
        "row.doc_id", *_PLAN_COLUMNS, "row.source"
    )


def mix_documents(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Sample and repeat rows according to ``plan_mix``, using the word count of ``text`` as the size.

    For partial copies, ``text`` is sliced to the sampled words. Documents with no words contribute
    nothing to the mix and are dropped.
    """
    rows = _entries(documents, word_count(col("text")))
    plan = _decide(rows, materialize(rows.drop("row")), recipe)
    words = split(
        regexp_replace("row.text", f"^[{_ASCII_WHITESPACE}]+", ""),
        f"(?<=[{_ASCII_WHITESPACE}])(?=[^{_ASCII_WHITESPACE}])",
    )
    partial_text = array_join(
        F.slice(
            words, (col("extra_start") + 1).cast("int"), col("extra_words").cast("int")
        ),
        "",
    )
    full_copy_flags = concat(
        array_repeat(lit(True), col("copies").cast("int")),
        array_repeat(lit(False), (col("extra_words") > 0).cast("int")),
    )
    text = when(col("is_whole"), col("row.text")).otherwise(partial_text)
    return plan.withColumn("is_whole", explode(full_copy_flags)).select(
        *(
            (text if name.lower() == "text" else col("row")[name]).alias(name)
            for name in documents.columns
        )
    )


def apportion(
    df: DataFrame, group_col: str, member_col: str, quota_col: str
) -> DataFrame:
    """Allocate integer ``seats`` within each group by highest quotient, ``quota / (2 * seats + 1)``.

    Expects one row per group and member. A group's seat total is the rounded sum of its quotas, and
    ties go to the lowest member key. Deviation from the exact shares is bounded, so each member starts
    at its lower bound and only a few quotients per member are ranked, regardless of the seat total.
    """
    group_window = Window.partitionBy(group_col)
    # Round first so that floating-point summation order cannot change the result at a half seat.
    total_quota = F.round(F.sum(quota_col).over(group_window), 6)
    seats = F.round(total_quota).cast("long")
    margin = count("*").over(group_window) / 2
    share = coalesce(try_divide(col(quota_col), total_quota), lit(0.0))
    min_seats = greatest(floor(share * (seats - margin)), lit(0))
    max_seats = ceil(share * (seats + margin))
    bounded = df.withColumns(
        {"_seats": seats, "_sure": min_seats, "_possible": max_seats}
    )
    candidates = bounded.withColumn(
        "_open", col("_seats") - F.sum("_sure").over(group_window)
    )
    candidates = candidates.withColumn("_held", explode(sequence("_sure", "_possible")))
    quotient_window = group_window.orderBy(
        (col(quota_col) / (2 * col("_held") + 1)).desc(), member_col
    )
    ranked = candidates.withColumn(
        "_won", row_number().over(quotient_window) <= col("_open")
    )
    return ranked.groupBy(*map(column, df.columns)).agg(
        (F.min("_sure") + count_if("_won")).alias("seats")
    )


def _entries(documents: DataFrame, size: Column) -> DataFrame:
    """Wrap each row in a struct, alongside its id, its size and a non-null source key that sorts nulls last."""
    size = coalesce(size.cast("long"), lit(0))
    return documents.select(
        struct("*").alias("row"), "doc_id", asc_sort_key(col("source")), size
    ).toDF("row", "doc_id", "source", "size")


def _decide(rows: DataFrame, sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the plan columns to ``rows``. Statistics use ``sizes``, a materialized copy that may omit the payload."""
    sources = _compute_source_targets(sizes, recipe)
    num_shards, block_size = _choose_shard_count_and_block_size(sources, recipe)
    seed = lit(recipe.seed)

    def assign_cells(entries: DataFrame) -> DataFrame:
        entries = skew_join(entries, sources, on="source", unique=True, keys_like=sizes)
        doc_hash = xxhash64(seed, "doc_id", "size")
        first_shard = pmod(xxhash64(seed, "source"), lit(num_shards))
        return entries.withColumns(
            {
                "lot": doc_hash,
                "shard": (first_shard + pmod(doc_hash, "cells")) % num_shards,
            }
        )

    cells = (
        assign_cells(sizes)
        .groupBy("source", "shard")
        .agg(F.sum("size").alias("cell_size"))
    )
    quotas = _allocate_cell_quotas(
        cells,
        _allocate_source_blocks(sources, block_size),
        block_size,
        recipe.most_repeats,
    )

    quota = col("quota")
    run_words = coalesce(try_mod(quota, col("cell_size")), lit(0))
    num_start_positions = floor((col("cell_size") - run_words) / block_size) + 1
    selections = quotas.select(
        "source",
        "shard",
        floor(quota / greatest("cell_size", lit(1))).alias("passes"),
        (
            pmod(xxhash64(seed, "source", "shard"), num_start_positions) * block_size
        ).alias("run_start"),
        run_words.alias("run_words"),
    )
    return _allocate_document_words(
        assign_cells(rows).join(materialize(selections), ["source", "shard"])
    )


def _allocate_source_blocks(sources: DataFrame, block_size: int) -> DataFrame:
    """Allocate whole ``blocks`` to each source. Thousands of sources are hashed into separately apportioned groups."""
    num_groups = max(1, math.ceil(sources.count() / _SOURCES_PER_GROUP))
    group_id = pmod(xxhash64("source"), lit(num_groups))
    quotas = sources.withColumns(
        {"assembly": group_id, "due": col("target") / block_size}
    )
    return apportion(quotas, "assembly", "source", "due").selectExpr(
        "source", "source_size", "seats AS blocks"
    )


def _allocate_cell_quotas(
    cells: DataFrame, sources: DataFrame, block_size: int, max_repeats: int
) -> DataFrame:
    """Add each cell's word ``quota``, redistributing any excess over its capacity to the source's other cells."""
    block_quota = coalesce(
        try_divide("cell_size", "source_size") * col("blocks"), lit(0.0)
    )
    apportioned = apportion(
        cells.join(sources, "source").withColumn("due", block_quota),
        "source",
        "shard",
        "due",
    )
    allocated = col("seats") * block_size
    capacity = col("cell_size") * max_repeats
    capped = least(allocated, capacity)
    source_window = Window.partitionBy("source")
    headroom = capacity - capped
    overflow = F.sum(allocated - capped).over(source_window) - (
        RunningSum(headroom).over(source_window.orderBy("shard")) - headroom
    )
    return apportioned.withColumn(
        "quota", capped + least(headroom, greatest(overflow, lit(0)))
    )


def _allocate_document_words(rows: DataFrame) -> DataFrame:
    """Compute each document's sampled words from its cell's full passes and its overlap with the cell's run."""
    size = col("size")
    doc_offset = (
        RunningSum(size).over(
            Window.partitionBy("source", "shard").orderBy("lot", "doc_id", "size")
        )
        - size
    )
    with_offsets = rows.withColumn("run_start", col("run_start") - doc_offset)
    start = greatest("run_start", lit(0))
    end = least(col("run_start") + col("run_words"), size)
    overlap = greatest(end - start, lit(0))
    is_partial = (overlap > 0) & (overlap < size)
    return with_offsets.withColumns(
        {
            "taken": col("passes") * size + overlap,
            "copies": when(
                size > 0, col("passes") + (overlap == size).cast("long")
            ).otherwise(0),
            "extra_start": when(is_partial, start).otherwise(0),
            "extra_words": when(is_partial, overlap).otherwise(0),
        }
    )


@leaving_only_result
def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's size, cell count and target (weight times a common scale, capped by the repeat limit).

    Uses water-filling: sources reach their caps in order of size / weight. Treating any prefix of that
    order as capped implies a scale for the remaining sources, and the largest such scale is correct.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / recipe.cell_documents).alias("cells"),
    )
    numbered = scan_table(materialize(totals), ["source"], number=RunningSum(lit(1)))
    weights = lit([float(weight) for weight in recipe.weights])
    size = col("source_size")
    weight = col("weight")
    weighted = numbered.withColumn(
        "weight", weights[(col("number") - 1) % len(recipe.weights)]
    )
    sources = scan_table(
        weighted.withColumn("depth", size / weight),
        ["depth", "source"],
        size_so_far=RunningSum(size),
        weight_so_far=RunningSum(weight),
        all_size=GroupSum(size),
        all_weight=GroupSum(weight),
    )
    remaining_words = (
        col("all_size") * float(recipe.share)
        - (col("size_so_far") - size) * recipe.most_repeats
    )
    scale = sources.agg(
        F.max(remaining_words / (col("all_weight") - col("weight_so_far") + weight))
    ).first()[0]
    target = least(size * float(recipe.most_repeats), weight * (scale or 0.0))
    return sources.select("source", "source_size", "cells", target.alias("target"))


def _choose_shard_count_and_block_size(
    sources: DataFrame, recipe: MixConfig
) -> tuple[int, int]:
    """Return a shard count that fits the largest source and all cells, and a block size for the smallest target."""
    min_target = F.min(when(col("target") > 0, col("target")))
    max_cells, total_cells, min_target = (
        sources.agg(F.max("cells"), F.sum("cells"), min_target).fillna(1).first()
    )
    num_shards = max(max_cells, math.ceil(total_cells / _CELLS_PER_SHARD))
    return num_shards, max(1, min(recipe.block_words, int(min_target / _MIN_BLOCKS)))
