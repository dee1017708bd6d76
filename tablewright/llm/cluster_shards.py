"""Group similar vectors into overlapping shards using recursive spherical k-means.

Each oversized cluster is split by fitting centroids to a sample and assigning each member to its
nearest few. All clusters at a level are split in parallel, and centroids stay on the executors.
A cluster that barely shrinks consists of near duplicates and is kept as one shard with several parts.

As in beam search, each vector keeps only the nearest candidate children across all of its clusters.
Its shard count therefore grows linearly with depth rather than exponentially.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tablewright.llm.tasks import from_list_array, map_groups
from tablewright.operators.joins import skew_join
from tablewright.operators.stack import union_all
from tablewright.runtime.scratch import leaving_only_result, materialize

# Limits both the sample used to fit a cluster's centroids and the number of vectors assigned per task.
VECTOR_SAMPLE_SIZE = 8192

_KMEANS_ITERATIONS = 6


def normalize_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as L2-normalized float64 rows. They must be finite, non-zero and of equal dimension."""
    vectors = (
        from_list_array(list_array)[0].reshape(len(list_array), -1).astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@leaving_only_result
def overlapping_shards(
    points: DataFrame,
    least_cosine: float,
    overlap: int,
    part_vectors: int,
    most_centres: int = 512,
) -> DataFrame:
    """Shard points by ``vector``, returning one row per ``id`` and ``shard`` with its ``part`` and number of ``parts``.

    Vectors of different dimensions never share a shard. Each part holds at most roughly ``part_vectors``
    rows. At clustering depth n, a vector belongs to at most ``n * overlap`` shards.
    """
    size = col("size")
    vectors = points.select("id", "vector")
    should_split = (size > part_vectors) & coalesce(
        2 * size <= col("parent_size"), lit(True)
    )
    # Target half-full child shards so that few need to be split again.
    num_children = least(
        ceil(2 * size * overlap / part_vectors), lit(most_centres)
    ).alias("children")
    members = vectors.withColumns(
        {"shard": xxhash64(F.size("vector")), "parent_size": lit(None).cast("long")}
    )
    level_dfs = []
    for depth in itertools.count(1):
        shard_sizes = materialize(
            members.groupBy("shard", "parent_size").agg(count("*").alias("size"))
        )
        members = members.drop("parent_size")
        leaf_shards = shard_sizes.where(~should_split).select(
            "shard", ceil(size / part_vectors).alias("parts")
        )
        level_dfs.append(
            skew_join(
                members.select("id", "shard"), leaf_shards, on="shard", unique=True
            )
        )
        shards_to_split = shard_sizes.where(should_split).select(
            "shard", size.alias("parent_size"), num_children
        )
        if shards_to_split.isEmpty():
            break
        members_to_split = skew_join(members, shards_to_split, on="shard", unique=True)
        candidates = _split_shards(
            members_to_split if depth == 1 else members_to_split.join(vectors, "id"),
            least_cosine,
            overlap,
        )
        members = materialize(_keep_nearest_shards(candidates, depth * overlap))
    return union_all(level_dfs).withColumn(
        "part", pmod(xxhash64("id", "shard"), "parts")
    )


def _split_shards(members: DataFrame, least_cosine: float, overlap: int) -> DataFrame:
    """Return the nearest child shards per ``id`` and parent shard, with the ``cosine`` similarity to each centroid."""

    def fit_shard(sample: pa.Table) -> pa.Table:
        vectors = normalize_vectors(sample.sort_by("lot")["vector"])
        centroids = _fit_centroids(vectors, sample["children"][0].as_py(), least_cosine)
        return sample.select(["shard", "parent_size"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def assign_to_centroids(rows: pa.Table, model: pa.Table) -> pa.Table:
        row_indices = np.empty(0, np.int64)
        child_ids = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        if rows.num_rows:
            vectors = normalize_vectors(rows["vector"])
            centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
                -1, vectors.shape[1]
            )
            row_indices, child_ids, cosines = _find_nearest_centroids(
                vectors, centroids, least_cosine, overlap
            )
        candidates = rows.select(["id", "shard", "parent_size"]).take(row_indices)
        return candidates.append_column("child", pa.array(child_ids)).append_column(
            "cosine", pa.array(cosines)
        )

    row_hash = xxhash64("shard", "id")
    num_salts = ceil(col("parent_size") / VECTOR_SAMPLE_SIZE)
    sample = members.withColumn("lot", row_hash).where(
        pmod("lot", "parent_size") < VECTOR_SAMPLE_SIZE
    )
    models = map_groups(
        sample, ["shard"], fit_shard, "shard long, parent_size long, centres binary"
    )
    replicated_models = models.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).groupBy("shard", "salt")
    salted_members = members.withColumn("salt", pmod(row_hash, num_salts)).groupBy(
        "shard", "salt"
    )
    schema = "id long, shard long, parent_size long, child long, cosine float"
    assignments = salted_members.cogroup(replicated_models).applyInArrow(
        assign_to_centroids, schema
    )
    return assignments.withColumn("shard", xxhash64("shard", "child")).drop("child")


def _keep_nearest_shards(candidates: DataFrame, max_shards: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("cosine"), "shard"))
    return (
        candidates.withColumn("rank", rank)
        .where(col("rank") <= max_shards)
        .drop("rank", "cosine")
    )


def _fit_centroids(
    sample: np.ndarray, max_centroids: int, least_cosine: float
) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids with spherical k-means.

    A centroid whose similarity to an earlier one is at least ``least_cosine`` is dropped, as it would
    split a group of near duplicates.
    """
    centroids = sample[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        np.add.at(sums, np.argmax(sample @ centroids.T, axis=1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= least_cosine, 1).any(axis=0)
        ]
    return centroids


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, least_cosine: float, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, centroid indices and cosine similarities for each vector's ``overlap`` nearest centroids.

    A centroid is pruned if, by the triangle inequality, it cannot be the nearest for any near duplicate of the vector.
    """
    cosines = (vectors @ centroids.T).astype(np.float32)
    nearest = np.argsort(-cosines)[:, :overlap]
    angles = np.arccos(np.take_along_axis(cosines, nearest, axis=1).clip(-1, 1))
    row_indices, ranks = np.nonzero(
        angles <= angles[:, :1] + 2 * math.acos(least_cosine)
    )
    centroid_indices = nearest[row_indices, ranks]
    return row_indices, centroid_indices, cosines[row_indices, centroid_indices]
