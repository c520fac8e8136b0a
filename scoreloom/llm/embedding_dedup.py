"""Exact near-duplicate detection for embeddings, using tiled pairwise comparison along the principal axes.

Rotating the vectors onto their principal axes preserves cosine similarity but concentrates most of the variance in the
leading dimensions, so most pairs can be pruned early with no false negatives. Identical vectors are deduplicated first.
Each label is then split into tiles, and tile pairs are distributed across the cluster so no task holds more than two.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.classes import find_component_roots
from scoreloom.llm.documents import digest
from scoreloom.llm.kernels.arrays import Ragged, concat_ranges
from scoreloom.llm.kernels.cosine_tiles import (
    LINKS_SCHEMA,
    group_by_dimension,
    compare_tiles,
    normalize_rows,
)
from scoreloom.llm.runtime import (
    MAX_TASKS,
    interim_tables,
    apply_arrow_udf,
    compute_num_partitions,
    ship_library,
)
from scoreloom.storage import materialize

# Dimensions beyond this limit are compared unrotated, which caps the collected and broadcast matrix at 8 MB.
_MAX_PRINCIPAL_AXES = 1024
_TILE_PAIRS_PER_TASK = 8


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each input row `(vec_id, embedding, label)`.

    Two rows are linked if they have the same label and dimension, and a double-precision cosine similarity of at least
    `threshold`. Each connected component keeps its smallest id, which is also its `component_id`. Duplicate rows are
    linked to each other. A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    spark = vectors.sparkSession
    ship_library(spark)
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
    )
    df = df.withColumn(
        "digest",
        F.when(_is_comparable(), digest(F.to_json(F.struct("label", "embedding")))),
    )
    with interim_tables(spark) as materialize_temp:
        df = materialize_temp(df)
        valid_df = df.filter(F.col("digest").isNotNull())
        nodes = valid_df.groupBy(
            "digest", "label", F.size("embedding").alias("length")
        ).agg(
            F.first("embedding").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        nodes = materialize_temp(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        tile_counts = materialize_temp(
            nodes.groupBy("label", "length").agg(
                F.ceil(F.count("*") / tile_rows).alias("n_tiles")
            )
        )
        edges = materialize_temp(_compare_tile_pairs(nodes, tile_counts, threshold))

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = nodes.join(degrees, "node", "left").join(
            find_component_roots(edges, materialize_temp), "node", "left"
        )
        n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
            "n_links"
        )
        nodes = materialize_temp(
            nodes.select(
                "digest", "first_id", n_links, F.coalesce("root", "node").alias("root")
            )
        )
        component_ids = materialize_temp(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        clustered_df = valid_df.join(
            nodes.join(component_ids, "root"), "digest"
        ).select("vec_id", "n_links", "component_id")
        invalid_df = df.filter(F.col("digest").isNull()).select(
            "vec_id", F.lit(0), "vec_id"
        )
        return materialize(
            clustered_df.union(invalid_df).withColumn(
                "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
            )
        )


def _is_comparable() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_keys & all_finite & F.exists("embedding", lambda value: value != 0)


def _compare_tile_pairs(
    nodes: DataFrame, tile_counts: DataFrame, threshold: float
) -> DataFrame:
    n_tiles = F.col("n_tiles")
    max_dim, n_pairs = tile_counts.agg(
        F.max("length"), F.sum(n_tiles * (n_tiles + 1) / 2).cast("long")
    ).first()
    axes = nodes.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(nodes, min(max_dim or 1, _MAX_PRINCIPAL_AXES))
    )

    def rotate(vectors: pa.Array) -> pa.Array:
        n_axes = len(axes.value)
        lengths = np.maximum(vectors.value_lengths(), n_axes)
        rotated = Ragged.of_lengths(np.empty(lengths.sum(), np.float32), lengths)
        for row_indices, matrix in group_by_dimension(vectors):
            head, tail = np.hsplit(normalize_rows(matrix), [n_axes])
            rotated_matrix = np.hstack([head @ axes.value[: head.shape[1]], tail])
            rotated.values[
                concat_ranges(rotated.offsets[row_indices], lengths[row_indices])
            ] = rotated_matrix.ravel()
        return rotated.to_lists()

    tile = F.pmod(F.xxhash64("digest"), n_tiles)
    tile_pairs = F.transform(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda other_tile: F.array_sort(F.array(tile, other_tile)),
    )
    rotated_df = nodes.withColumn(
        "turned", apply_arrow_udf(rotate, "array<float>", "vector")
    ).join(tile_counts, ["label", "length"])
    exploded_df = rotated_df.select(
        "label",
        "length",
        F.explode(tile_pairs).alias("tiles"),
        tile.alias("tile"),
        "node",
        "copies",
        "vector",
        "turned",
    )
    group_keys = "label", "length", "tiles"
    partitioned_df = exploded_df.repartition(
        min(
            compute_num_partitions(nodes.sparkSession, n_pairs, _TILE_PAIRS_PER_TASK),
            MAX_TASKS,
        ),
        *group_keys
    )
    return partitioned_df.groupBy(*group_keys).applyInArrow(
        lambda tile_pair: compare_tiles(tile_pair, threshold), LINKS_SCHEMA
    )


def _compute_principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue.

    Vectors with fewer than `n_axes` dimensions are zero-padded.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_axes, n_axes))
        for _, matrix in (
            group for batch in batches for group in group_by_dimension(batch["vector"])
        ):
            head = normalize_rows(matrix)[:, :n_axes]
            total[: head.shape[1], : head.shape[1]] += head.T @ head
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_moments = nodes.select("vector").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    moments = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    matrix = np.bincount(
        moments["cell"].to_numpy(), moments["moment"].to_numpy(), n_axes**2
    ).reshape(n_axes, n_axes)
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()
