"""Group near-duplicate texts into classes with Order MinHash, verified by banded alignment.

1. Deduplicate texts with identical words, keeping one representative.
2. Bucket the representatives by matching sketch.
3. Split buckets into task-sized slices. Each task aligns its texts and returns a spanning forest
   instead of all pairs. This resolves single-slice buckets and connects large groups of duplicates.
4. Run an exact pass over multi-slice buckets that still contain several classes. Filter out texts
   that share too few shingles with other classes, such as those that collide only on boilerplate.
   Compare the rest tile by tile, skipping pairs within the bucket's largest class.

Two texts that share a sketch and align always end up in the same class, regardless of bucket size.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.alignment import TOLERANCE, order_minhash, find_spanning_edges
from tablewright.llm.classes import link_classes
from tablewright.llm.tasks import (
    iter_tuples,
    map_texts,
    map_to_tuples,
    iter_text_chunks,
)
from tablewright.llm.words import SHINGLE_WORDS, shingle_sequences
from tablewright.operators.bloom import split_by_bloom_filter
from tablewright.operators.joins import skew_join
from tablewright.runtime.scratch import leaving_only_result, materialize
from tablewright.runtime.sizes import (
    shuffle_partitions,
    repartition_for_parallelism,
    estimate_task_count,
)

# For slice sizing, this many shingles count as one text. Shorter texts still count as one.
_SHINGLES_PER_TEXT = 1024

# This many slices per text connect a large group of duplicates. The final exact pass finds any missed edges.
_HOT_BUCKET_SLICES_PER_TEXT = 3


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` matches on a given sketch with probability about ``s ** picks``. With
    the defaults, the false negative rate is three per million at the threshold, and lower above it.

    :param threshold: minimum alignment identity between the two shingle sequences.
    :param slice_texts: approximate number of texts a task compares at a time.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    sketches: int = 24
    picks: int = 4
    slice_texts: int = 512


@leaving_only_result
def near_duplicate_classes(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the minimum id in its connected component) and ``kept``.

    Case and whitespace differences are ignored. Null, empty and blank texts form one class. A text
    shorter than a shingle matches only exact duplicates. The ``n_rows`` rows that share an id count as
    one document, using the text with the lowest hash. Rows with a null id are dropped.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    ).dropna(subset="id")
    sketches = _compute_sketches(texts, method)
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    representatives = materialize(
        id_ranges.where(col("first") != col("last")).drop("last")
    )
    exact_duplicates = skew_join(
        sketches.select("id", "digest"), representatives, on="digest", unique=True
    )
    exact_duplicates = materialize(
        exact_duplicates.where(col("id") != col("first")).select("id", "first")
    )

    members = _bucket_members(
        sketches.join(exact_duplicates, "id", "left_anti"), method
    )
    candidates = _materialize_texts(sketches.join(members, "id", "left_semi"), texts)
    edges = _align_tiles(_build_initial_tiles(members), candidates, method)
    classes = link_classes(edges)

    unresolved = _unresolved_members(members.where(col("slices") > 1), classes)
    if not unresolved.isEmpty():
        tiles = _build_remaining_tiles(
            _filter_by_shared_shingles(unresolved, candidates, method), method
        )
        classes = link_classes(edges.union(_align_tiles(tiles, candidates, method)))

    id_mapping = sketches.join(exact_duplicates, "id", "left").selectExpr(
        "id AS doc_id", "coalesce(first, id) AS id", "n_rows"
    )
    return _with_class_id(id_mapping, classes).selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one full row per class, the one with the lowest ``doc_id``. All rows with a null id are kept."""
    classes = near_duplicate_classes(documents, method).withColumnRenamed(
        "doc_id", "id"
    )
    duplicate_ids = materialize(
        classes.where(~col("kept") | (col("n_rows") > 1)).select("id", "kept")
    )
    rows = documents.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    candidates, passthrough = split_by_bloom_filter(rows, duplicate_ids, "id")
    retained = candidates.join(duplicate_ids.where(~col("kept")), "id", "left_anti")
    deduplicated = retained.groupBy("id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return passthrough.union(deduplicated).select("row.*")


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute the text hash, word digest, shingle count and bucket keys for each id."""

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sequences = list(shingle_sequences(chunk, method.shingle_words))
        digests = pa.array(
            [xxhash.xxh3_128_digest(sequence.tobytes()) for sequence in sequences],
            pa.binary(),
        )
        sizes = pa.array(map(len, sequences), pa.int64())
        keys = [
            order_minhash(sequence, method.sketches, method.picks)
            for sequence in sequences
        ]
        buckets = pa.array(keys, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [digests, sizes, buckets], ["digest", "size", "buckets"]
        )

    sketch_col = map_texts(
        col("text"),
        sketch_chunk,
        "struct<digest: binary, size: long, buckets: array<long>>",
    )
    rows = repartition_for_parallelism(texts).select(
        "id", xxhash64("text").alias("text_hash"), sketch_col.alias("sketch")
    )
    min_by_hash = F.min(struct("text_hash", "sketch")).alias("least")
    deduplicated = rows.groupBy("id").agg(min_by_hash, count("*").alias("n_rows"))
    return materialize(
        deduplicated.select("id", "n_rows", "least.text_hash", "least.sketch.*")
    )


def _bucket_members(sketches: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the members and slice count of each bucket with two or more texts, deduplicating identical buckets."""
    members = sketches.select(explode("buckets").alias("bucket"), "id", "size")
    buckets = members.groupBy("bucket").agg(
        count("*").alias("texts"),
        bit_xor(xxhash64("id")).alias("membership"),
        _required_block_count(lit(True), method).alias("slices"),
    )
    by_membership = buckets.where(col("texts") > 1).groupBy(
        "texts", "membership", "slices"
    )
    distinct_buckets = materialize(
        by_membership.agg(F.min("bucket").alias("bucket")).select("bucket", "slices")
    )
    return materialize(skew_join(members, distinct_buckets, on="bucket", unique=True))


def _required_block_count(condition: Column, method: OrderMinHash) -> Column:
    """Return an aggregate for the number of slice-sized blocks the matching members need, or null if none match."""
    total_size = F.sum(when(condition, greatest("size", lit(_SHINGLES_PER_TEXT))))
    return ceil(total_size / (method.slice_texts * _SHINGLES_PER_TEXT))


def _materialize_texts(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text for each sketch and materialize it to avoid rescanning the corpus."""
    lookup_keys = materialize(sketches.select("id", "text_hash"))
    candidates, _ = split_by_bloom_filter(texts, lookup_keys, "id")
    matching = candidates.join(lookup_keys, "id").where(
        xxhash64("text") == col("text_hash")
    )
    return materialize(matching.select("id", "text").dropDuplicates(["id"]))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice, assigning each text to all its single-slice buckets and a few of its hot buckets."""
    member_hash = xxhash64("id", "bucket")
    is_single_slice = col("slices") == 1
    ranked = members.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("id").orderBy(is_single_slice, member_hash)
        ),
    )
    selected = ranked.where(
        is_single_slice | (col("rank") <= _HOT_BUCKET_SLICES_PER_TEXT)
    )
    tile = xxhash64("bucket", pmod(member_hash, "slices"))
    return selected.select(
        tile.alias("tile"),
        "id",
        col("id").alias("class_id"),
        lit(True).alias("is_probe"),
    )


def _align_tiles(tiles: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return edges (``a``, ``b``) that connect each probe to all its near duplicates in the same tile."""

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            chunks = iter_text_chunks(batch["text"])
            sequences = (
                shingles
                for chunk in chunks
                for shingles in shingle_sequences(chunk, method.shingle_words)
            )
            for member, sequence in zip(
                iter_tuples([batch.drop_columns("text")]), sequences, strict=True
            ):
                yield *member, sequence

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in itertools.groupby(
            with_shingles(batches), key=lambda member: member[0]
        ):
            _, ids, classes, is_probe, sequences = zip(*tile, strict=True)
            for a, b in find_spanning_edges(
                sequences, classes, sum(is_probe), method.threshold
            ):
                yield ids[a], ids[b]

    members = tiles.join(texts, "id").select(
        "tile", "id", "class_id", "is_probe", "text"
    )
    num_partitions = estimate_task_count(texts, shuffle_partitions(texts.sparkSession))
    partitioned = members.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", desc("is_probe"), "id"
    )
    return materialize(
        map_to_tuples(partitioned, align_partition, "a long, b long").distinct()
    )


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id``, defaulting to the row's own ``id`` if it has no edges."""
    joined = skew_join(df, classes, on="id", how="left", unique=True)
    return joined.withColumn("class_id", coalesce("class_id", "id"))


def _unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of multi-class buckets, flagging those outside the largest class as ``is_outsider``.

    Buckets with the same largest class are merged to avoid reprocessing that class for each bucket.
    """
    if members.isEmpty():
        return members
    members = materialize(_with_class_id(members.drop("slices"), classes))
    largest_class = F.max(struct("count", "class_id"))["class_id"]
    buckets = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(largest_class, count("*"))
    )
    multi_class_buckets = buckets.toDF("bucket", "largest", "classes").where(
        col("classes") > 1
    )
    joined = skew_join(
        members, materialize(multi_class_buckets), on="bucket", unique=True
    )
    merged = joined.selectExpr(
        "largest AS bucket",
        "id",
        "size",
        "class_id",
        "class_id <> largest AS is_outsider",
    )
    return materialize(merged.distinct())


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep only members that share enough shingles with other classes to possibly gain an edge.

    At threshold ``t``, both texts of a pair must match a fraction ``t`` of their shingles, and the
    shorter one ``2t / (1 + t)``. Members that could be the shorter text are flagged ``is_core``.
    """

    def list_shingles(chunk: pa.Array) -> pa.Array:
        sequences = shingle_sequences(chunk, method.shingle_words)
        return pa.array(
            [sequence.view(np.int64) for sequence in sequences], pa.list_(pa.int64())
        )

    candidates = members.select("id", "class_id").distinct().join(texts, "id")
    shingled = candidates.select(
        "id",
        "class_id",
        map_texts(col("text"), list_shingles, "array<long>").alias("shingles"),
    )
    occurrences = materialize(shingled).select(
        "id", "class_id", explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("class_id") != F.max("class_id")).alias("is_shared")
    )
    shared_shingles = materialize(shingle_flags.where("is_shared").select("shingle"))
    shared_occurrences = skew_join(
        occurrences.drop("class_id"),
        shared_shingles,
        on="shingle",
        how="left_semi",
        unique=True,
    )
    with_counts = members.join(shared_occurrences.groupBy("id").count(), "id")
    shared_ratio = col("count") / col("size") + TOLERANCE
    threshold = method.threshold
    is_core = shared_ratio >= 2 * threshold / (1 + threshold)
    return materialize(
        with_counts.where(shared_ratio >= threshold)
        .withColumn("is_core", is_core)
        .drop("count")
    )


def _build_remaining_tiles(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build tiles covering every pair in a bucket with at least one outsider and at least one core member.

    Each bucket has two comparisons: core outsiders probe all members, and other outsiders probe the
    core members of the largest class. Both sides are split into blocks, with one tile per block pair.
    """
    is_core = col("is_core")
    is_outsider = col("is_outsider")
    is_probe = col("is_probe")

    def build_role(comparison_index: int, probe_flag: Column) -> Column:
        return struct(
            xxhash64("bucket", lit(comparison_index)).alias("comparison"),
            probe_flag.alias("is_probe"),
        )

    def explode_blocks(is_own_side: Column, count_col: str) -> Column:
        """Hash a member to one block on its own side, or replicate it to every block on the other side."""
        own_block = array(pmod(xxhash64("id"), count_col))
        return explode(
            when(is_own_side, own_block).otherwise(
                F.sequence(lit(0), col(count_col) - 1)
            )
        )

    roles = array(
        when(is_core & is_outsider, build_role(0, lit(True))),
        build_role(0, lit(False)),
        when(is_core != is_outsider, build_role(1, is_outsider)),
    )
    member_roles = members.select(
        "id", "class_id", "size", inline(array_compact(roles))
    )
    grids = member_roles.groupBy("comparison").agg(
        _required_block_count(is_probe, method).alias("rows"),
        _required_block_count(~is_probe, method).alias("columns"),
    )
    tiled = skew_join(
        member_roles, materialize(grids.dropna()), on="comparison", unique=True
    )
    tiled = tiled.withColumn("row", explode_blocks(is_probe, "rows")).withColumn(
        "column", explode_blocks(~is_probe, "columns")
    )
    return tiled.select(
        xxhash64("comparison", "row", "column").alias("tile"),
        "id",
        "class_id",
        "is_probe",
    )
