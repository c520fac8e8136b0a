"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Exact duplicates are first collapsed into one *node*. Nodes whose signatures match in a band share a *bucket*. Clusters
are the connected components over all pairs that share a bucket and pass verification, computed without enumerating
those pairs:

1. Each bucket member is verified against the bucket's most central member, which is usually the text the others were
   copied from. This takes linear time and resolves most buckets, and most of even the largest near-duplicate group.
2. Buckets that still contain several clusters are split into tiles of bounded size. Each tile pair is compared in one
   task, which emits only edges that merge clusters. Two tiles of a bucket's largest cluster are never compared.
3. A bucket with many tiles is first compared within random partitions, which grow each pass until one covers the whole
   bucket. Once a member joins the largest cluster it is no longer compared with that cluster, so only members without
   a match there are compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.classes import find_component_roots
from scoreloom.llm.documents import digest, document_id, temp_column_name, sanitize_text
from scoreloom.llm.kernels.arrays import Ragged, rebatch_by_size
from scoreloom.llm.kernels.probminhash import Shingles
from scoreloom.llm.kernels.words import SLICE_BYTES
from scoreloom.llm.runtime import (
    MaterializeFn,
    interim_tables,
    apply_arrow_udf,
    ship_library,
)
from scoreloom.operators.pruning import KeyBloomFilter
from scoreloom.storage import materialize

_EDGES_SCHEMA = "node long, other long"
_MAX_TEXTS_PER_TILE = 256
# Tiles per bucket partition in the first pass, and the growth factor for each later pass.
_PART_GROWTH_FACTOR = 16
# Floating-point tolerance, so that a pair exactly at the threshold passes despite rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters. The defaults miss about 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_slots: int = 5

    def buckets(self, texts: pa.Array) -> pa.Array:
        keys = [np.empty(0, np.int64)]
        for text_slice in Ragged.of_binary(texts).slices(SLICE_BYTES):
            keys.append(
                Shingles.of(text_slice, self.shingle_words)
                .band_keys(self.n_bands, self.band_slots)
                .ravel()
            )
        return Ragged(
            np.concatenate(keys), np.arange(len(texts) + 1) * self.n_bands
        ).to_lists()

    def verify_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pairs in rebatch_by_size(batches, "text", SLICE_BYTES):
            texts = Ragged.concatenate(
                [Ragged.of_binary(pairs[name]) for name in ("text", "other_text")]
            )
            shingles = Shingles.of(texts, self.shingle_words)
            is_similar = [
                self._holds(shingles.similarity(row, len(pairs) + row))
                for row in range(len(pairs))
            ]
            yield from pairs.select(["node", "other"]).filter(is_similar).to_batches()

    def verify_tiles(self, members: pa.Table) -> pa.Table:
        """Return edges that merge the clusters in a tile or tile pair, with the same result as all similar pairs."""
        old_roots = members["root"].to_numpy()
        if (old_roots == old_roots[0]).all():
            return pa.table({"node": old_roots[:0], "other": old_roots[:0]})
        shingles = Shingles.of(Ragged.of_binary(members["text"]), self.shingle_words)
        roots = old_roots.copy()
        is_candidate = np.triu(self._holds(shingles.similarity_bounds()))
        for row in range(len(roots)):
            for other in np.flatnonzero(is_candidate[row] & (roots != roots[row])):
                if roots[row] != roots[other] and self._holds(
                    shingles.similarity(row, other)
                ):
                    roots[roots == roots[other]] = roots[row]
        return pa.table(
            {"node": old_roots[old_roots != roots], "other": roots[old_roots != roots]}
        )

    def _holds(self, similarity: float | np.ndarray) -> bool | np.ndarray:
        return similarity >= self.threshold - _EPSILON


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `(doc_id, class_id, kept, text_digest)` for each input row.

    The document with the smallest id in each cluster is kept, and its id becomes the `class_id`. Null ids sort last,
    and ties between different texts with the same id go to the lower digest.

    Texts are compared word by word, without normalization. A text shorter than one shingle matches only texts with the
    same words, so null, empty and blank texts form one cluster.
    """
    ship_library(docs.sparkSession)
    with interim_tables(docs.sparkSession) as materialize_fn:
        buckets = apply_arrow_udf(config.buckets, "array<long>", sanitize_text())
        rows = materialize_fn(
            docs.select(
                document_id(),
                digest(sanitize_text()).alias("text_digest"),
                buckets.alias("buckets"),
            )
        )
        nodes = rows.groupBy("text_digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
        nodes = materialize_fn(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

        members = _get_bucket_members(nodes, materialize_fn)
        texts = materialize_fn(
            _get_node_texts(
                docs,
                materialize_fn(nodes.drop("buckets").join(members, "node", "semi")),
            )
        )
        pairs = (
            members.filter(F.col("node") != F.col("other"))
            .select("node", "other")
            .distinct()
        )
        pairs = pairs.join(texts, "node").join(
            texts.toDF("other", "other_text"), "other"
        )
        roots = find_component_roots(
            pairs.mapInArrow(
                lambda batches: config.verify_pairs(batches), _EDGES_SCHEMA
            ),
            materialize_fn,
        )
        roots = _resolve_buckets(
            members.drop("other"), texts, roots, config, tile_bytes, materialize_fn
        )
        nodes = materialize_fn(_with_roots(nodes.drop("buckets"), roots))

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_digest"
        )
        representatives = materialize_fn(
            nodes.groupBy("root").agg(F.min(sort_key).alias("keeper"))
        )
        clustered = rows.join(
            nodes.join(representatives, "root").select("text_digest", "keeper"),
            "text_digest",
        )
        is_kept = F.col("keeper").eqNullSafe(sort_key).alias("kept")
        return materialize(
            clustered.select(
                "doc_id",
                F.col("keeper")["doc_id"].alias("class_id"),
                is_kept,
                "text_digest",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one unmodified row per cluster, chosen from the rows that `cluster_near_duplicates` marks as kept."""
    join_key = temp_column_name("key")

    def build_join_key(text_digest: Column | str) -> Column:
        return F.concat(
            text_digest,
            F.coalesce(document_id().cast("string"), F.lit("")).cast("binary"),
        ).alias(join_key)

    representatives = (
        cluster_near_duplicates(docs, config)
        .filter("kept")
        .select(build_join_key("text_digest"))
    )
    matched_docs = docs.select("*", build_join_key(digest(sanitize_text()))).join(
        representatives, join_key, "semi"
    )
    return matched_docs.dropDuplicates([join_key]).drop(join_key)


def _get_bucket_members(nodes: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Return `(bucket, node, other)` for buckets with more than one node.

    `other` is the bucket's centre: the member whose shared buckets have the largest total size.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = materialize_fn(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    # Materialize before the window so that Spark can split skewed buckets in the join.
    members = materialize_fn(members.join(shared_buckets, "bucket"))
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    centres = materialize_fn(
        scored.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("other")
        )
    )
    return materialize_fn(members.drop("count").join(centres, "bucket"))


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(node, text)` for the given nodes.

    A Bloom filter on `doc_id` drops most other rows before the shuffle, including exact duplicates with a different id.
    """
    rows = KeyBloomFilter(nodes, "doc_id").apply(
        docs.select(document_id(), sanitize_text().alias("text"))
    )
    rows = rows.select(
        F.col("doc_id").alias("id"), digest("text").alias("digest"), "text"
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("digest") == F.col("text_digest")
    )
    return (
        rows.join(nodes, join_condition).select("node", "text").dropDuplicates(["node"])
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _resolve_buckets(
    members: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    config: SimilarityConfig,
    tile_bytes: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Run steps 2 and 3, updating `roots` until no bucket contains a similar pair from different clusters."""
    tile_fraction = F.least(
        F.greatest(F.octet_length("text") / tile_bytes, F.lit(1 / _MAX_TEXTS_PER_TILE)),
        F.lit(1.0),
    )
    members = members.join(texts.select("node", tile_fraction.alias("room")), "node")
    tiles_per_part = _PART_GROWTH_FACTOR
    while True:
        members = materialize_fn(_with_roots(members.drop("root"), roots))
        plans = materialize_fn(_plan_tiles(members, tiles_per_part))
        tiles = _explode_tile_pairs(
            members.join(plans, "bucket").join(texts, "node")
        ).groupBy("bucket", "part", "tiles")
        roots = find_component_roots(
            tiles.applyInArrow(
                lambda tile: config.verify_tiles(tile), _EDGES_SCHEMA
            ).union(roots),
            materialize_fn,
        )
        unresolved = plans.filter(F.col("n_parts") > 1)
        if unresolved.isEmpty():
            return roots
        members = members.join(unresolved, "bucket", "semi")
        tiles_per_part = tiles_per_part * _PART_GROWTH_FACTOR


def _plan_tiles(members: DataFrame, tiles_per_part: int) -> DataFrame:
    """Plan the tiling of each bucket that contains more than one cluster.

    A plan gives the number of partitions, and the tiles per partition for the `largest` cluster and for the rest.
    """
    clusters = members.groupBy("bucket", "root").agg(
        F.sum("room").alias("room"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    n_parts = F.ceil(F.sum("room") / tiles_per_part)
    plans = clusters.groupBy("bucket").agg(
        F.max_by("root", "room").alias("largest"),
        n_parts.alias("n_parts"),
        F.ceil(F.max("room") / n_parts).alias("n_large"),
        F.ceil((F.sum("room") - F.max("room")) / n_parts).alias("n_rest"),
        F.bit_xor("content").alias("content"),
    )
    # Near duplicates collide in many bands, so deduplicate buckets with identical members to compare them only once.
    return plans.filter(F.col("n_rest") > 0).dropDuplicates(["largest", "content"])


def _explode_tile_pairs(planned_members: DataFrame) -> DataFrame:
    """Emit each member and its text once per tile pair (`tiles`) that it belongs to."""
    n_rest = F.col("n_rest")
    n_large = F.col("n_large")
    in_largest = F.col("root") == F.col("largest")
    part = F.pmod(F.hash("node", "bucket", "n_parts"), F.col("n_parts"))
    tile_hash = F.xxhash64("node", "bucket")
    tile = F.when(in_largest, n_rest + F.pmod(tile_hash, n_large)).otherwise(
        F.pmod(tile_hash, n_rest)
    )
    other_tiles = F.sequence(
        F.lit(0), n_rest - 1 + F.when(in_largest, 0).otherwise(n_large)
    )
    pairs = F.transform(
        F.array_remove(other_tiles, tile),
        lambda other_tile: F.array_sort(F.array(tile, other_tile)),
    )
    return planned_members.select(
        "bucket", part.alias("part"), F.explode(pairs).alias("tiles"), "root", "text"
    )
