"""Exact substring deduplication with sharded suffix arrays (based on Lee et al., ACL 2022).

A *window* is a substring of `width` bytes within one document. A byte is removed if it lies in a window that also
occurs in a document with a smaller id. A single corpus-wide suffix array cannot be built in parallel, so windows are
partitioned such that identical windows always land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings, so identical windows have the
   same anchor. Each block of documents emits its anchors and gets back those that also occur in another document.
   Only windows with a shared anchor can be duplicates. A hash collision only adds an unnecessary candidate.
2. Each shared anchor gets a *route* (partition key) based on its first occurrence. Adjacent windows of a copied passage
   are therefore shuffled together as one *fragment*, and identical fragments are deduplicated before sorting.
3. To handle skew, an anchor that occurs in very many documents gets its own route. If a route still exceeds the shard
   size, its fragments are split wherever the anchor changes, deduplicated again and routed by anchor. Near-duplicates
   share most of these parts. Only the parts of an anchor that is still oversized are exploded into single windows.
4. Each shard's suffixes are sorted by external induced sorting. A common prefix of `width` bytes identifies identical
   windows, which gives the first document containing each window. That document determines every removal.
"""

from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind_once
from scoreloom.llm.documents import (
    count_blocks,
    digest,
    document_id,
    assign_text_blocks,
    temp_column_name,
    text_key,
    sanitize_text,
    replace_text,
)
from scoreloom.llm.kernels import repeats
from scoreloom.llm.kernels.induced_sort import MAX_LCP
from scoreloom.llm.kernels.spill import Workspace
from scoreloom.llm.runtime import (
    MAX_TASKS,
    MaterializeFn,
    repartition_by_index,
    interim_tables,
    compute_num_partitions,
    ship_library,
)
from scoreloom.llm.spans import EMPTY_SPANS_SQL, slice_outside_spans, span
from scoreloom.storage import materialize, qualify_path, get_shared_dir

# Takes distinct fragments and the width, and returns `repeats.PARTS_SCHEMA` rows. Identical windows get the same route.
_SplitFn = Callable[[DataFrame, int], DataFrame]


def find_repeated_spans(
    docs: DataFrame,
    width: int = 50,
    *,
    block_bytes: int = 8 << 20,
    shard_bytes: int = 4 << 20,
    common_from: int = 1024,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return `(doc_id, text_key, spans)` for each document that repeats earlier text, with sorted, maximal byte spans.

    Null texts are treated as empty. Rows with the same id are not deduplicated against each other, and each is evaluated
    on its own text. Rows with a null id are ignored.

    The keyword-only arguments never affect the result. An anchor gets its own route if it occurs in at least `common_from`
    documents. The sort spills to the `workspace` directory, which must be on a mounted filesystem. It defaults to the
    shared directory; if that is in remote storage, shards are sorted in memory.
    """
    if not 8 <= width <= MAX_LCP:
        raise ValueError(f"width must be from 8 to {MAX_LCP} bytes")
    spark = docs.sparkSession
    ship_library(spark)
    workspace = workspace or Workspace(_get_shared_mount_path(spark))
    docs = docs.filter(F.col("doc_id").isNotNull())
    n_blocks = count_blocks(docs, block_bytes)
    with interim_tables(spark) as materialize_fn:
        fragments = materialize_fn(
            _with_digest_and_size(_build_fragments(docs, width, n_blocks, common_from))
        )
        runs = _find_first_occurrences(
            fragments,
            width,
            shard_bytes,
            workspace,
            materialize_fn,
            [_split_at_anchors, _split_into_windows],
        )
        fragment_runs = (
            fragments.select("block", "digest", "places")
            .join(runs, "digest")
            .drop("digest")
        )
        by_block = repartition_by_index(fragment_runs, "block", n_blocks).groupBy(
            "block"
        )
        return materialize(
            by_block.applyInArrow(
                lambda table: repeats.merge_spans(table, width), repeats.SPANS_SCHEMA
            )
        )


def attach_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Left join the spans from `find_repeated_spans` onto `docs` as `output_col`. Unmatched rows get an empty array."""
    match_col = temp_column_name("found")
    join_condition = (F.col(match_col)["doc_id"] == document_id()) & (
        F.col(match_col)["text_key"] == text_key()
    )
    joined = docs.join(
        spans.select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    return joined.withColumn(
        output_col, F.coalesce(F.col(match_col)["spans"], F.expr(EMPTY_SPANS_SQL))
    ).drop(match_col)


def kept_bytes(spans: Column) -> Column:
    """Return the text's bytes outside the spans. A span may split a character, so the result may not be valid UTF-8."""
    slices = bind_once(
        sanitize_text().cast("binary"), lambda data: slice_outside_spans(data, spans)
    )
    return F.array_join(slices.cast("array<string>"), "").cast("binary")


def remove_repeated_spans(docs: DataFrame, width: int = 50, **options) -> DataFrame:
    """Remove repeated spans from each document, keeping the same columns. Fully duplicated documents are dropped.

    A character is removed only if all its bytes are repeated. Texts without repeats, including null and empty, are unchanged.
    """
    spans_col = temp_column_name("spans")
    docs_with_spans = attach_spans(
        docs, find_repeated_spans(docs, width, **options), spans_col
    )
    aligned_spans = bind_once(
        sanitize_text().cast("binary"),
        lambda data: F.transform(
            spans_col, lambda s: _align_to_char_boundaries(data, s)
        ),
    )
    text = F.when(
        F.size(spans_col) > 0, bind_once(aligned_spans, kept_bytes).cast("string")
    ).otherwise(F.col("text"))
    full_span = span(F.lit(0), F.octet_length(sanitize_text()))
    return replace_text(
        docs_with_spans.filter(~F.array_contains(spans_col, full_span)), text
    ).drop(spans_col)


def _build_fragments(
    docs: DataFrame, width: int, n_blocks: int, common_from: int
) -> DataFrame:
    """Build routed fragments (steps 1 and 2) with `n_blocks` anchor buckets. Both passes reuse one shuffle of the texts."""

    def group_by_block() -> GroupedData:
        # Routes depend on row order within a block, so the order must be deterministic across task retries.
        partitioned = repartition_by_index(
            assign_text_blocks(docs, n_blocks), "block", n_blocks
        )
        keys = ["block", "doc_id", "text_key"]
        return (
            partitioned.dropDuplicates(keys).sortWithinPartitions(keys).groupBy("block")
        )

    anchors = group_by_block().applyInArrow(
        lambda block: repeats.extract_anchors(block, width, n_blocks),
        repeats.ANCHORS_SCHEMA,
    )
    buckets = repartition_by_index(anchors, "bucket", n_blocks).groupBy("bucket")
    routes = buckets.applyInArrow(
        lambda bucket: repeats.route_anchors(bucket, common_from), repeats.ROUTES_SCHEMA
    )
    cogrouped = group_by_block().cogroup(
        repartition_by_index(routes, "block", n_blocks).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_routes: repeats.extract_fragments(
            block, block_routes, width, n_blocks
        ),
        repeats.FRAGMENTS_SCHEMA,
    )


def _find_first_occurrences(
    fragments: DataFrame,
    width: int,
    shard_bytes: int,
    workspace: Workspace,
    materialize_fn: MaterializeFn,
    split_fns: Sequence[_SplitFn],
) -> DataFrame:
    """Return `(digest, runs)`: each distinct fragment's runs of windows with the same first document (steps 3 and 4).

    Fragments on skewed routes share no windows with the other fragments, so they are split by the first of `split_fns`
    and processed separately in a recursive call.
    """
    doc_range_aggs = F.min("first_doc").alias("first_doc"), F.max("last_doc").alias(
        "last_doc"
    )
    route_sizes = materialize_fn(
        fragments.groupBy("route").agg(F.sum("size").alias("load"))
    )
    is_skewed = F.col("load") > shard_bytes if split_fns else F.lit(False)
    n_skewed, unskewed_bytes = route_sizes.agg(
        F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("load")))
    ).first()
    skewed_routes = materialize_fn(route_sizes.filter(is_skewed).select("route"))

    unskewed_fragments = fragments.join(skewed_routes, "route", "anti")
    n_shards = compute_num_partitions(
        unskewed_fragments.sparkSession, unskewed_bytes, shard_bytes
    )
    shards = (
        unskewed_fragments.repartition(min(n_shards, MAX_TASKS), "route")
        .groupBy("route", "digest", "bytes")
        .agg(*doc_range_aggs)
    )
    runs = materialize_fn(
        shards.mapInArrow(
            lambda shard: repeats.find_first_occurrences(shard, width, workspace),
            repeats.RUNS_SCHEMA,
        )
    )

    if n_skewed:
        skewed_fragments = (
            fragments.join(skewed_routes, "route", "semi")
            .groupBy("digest", "bytes")
            .agg(*doc_range_aggs)
        )
        parts = materialize_fn(split_fns[0](skewed_fragments, width))
        distinct_parts = materialize_fn(
            _with_digest_and_size(parts.groupBy("route", "bytes").agg(*doc_range_aggs))
        )
        part_runs = _find_first_occurrences(
            distinct_parts, width, shard_bytes, workspace, materialize_fn, split_fns[1:]
        )
        part_offsets = parts.select(
            "fragment", "offset", digest("bytes").alias("digest")
        )
        fragment_runs = part_offsets.join(part_runs, "digest").select(
            "fragment", "offset", F.inline("runs")
        )
        start, stop = (F.col("offset") + F.col(name) for name in ("start", "stop"))
        runs = runs.union(fragment_runs.select("fragment", start, stop, "first_doc"))
    return materialize_fn(
        runs.groupBy("digest").agg(
            F.collect_list(F.struct("start", "stop", "first_doc")).alias("runs")
        )
    )


def _with_digest_and_size(fragments: DataFrame) -> DataFrame:
    return fragments.withColumns({"digest": digest("bytes"), "size": F.length("bytes")})


def _split_at_anchors(fragments: DataFrame, width: int) -> DataFrame:
    return fragments.mapInArrow(
        lambda batches: repeats.split_at_anchors(batches, width), repeats.PARTS_SCHEMA
    )


def _split_into_windows(fragments: DataFrame, width: int) -> DataFrame:
    exploded = fragments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("bytes") - width))
    )
    windows = exploded.withColumn(
        "bytes", F.substring("bytes", F.col("offset") + 1, width)
    )
    return windows.withColumn("route", F.xxhash64("bytes")).withColumnRenamed(
        "digest", "fragment"
    )


def _align_to_char_boundaries(data: Column, byte_span: Column) -> Column:
    """Shrink a byte span to UTF-8 character boundaries, so that neither end points at a continuation byte."""

    def find_boundary(position: Column, step: int) -> Column:
        candidates = F.sequence(position, position + 3 * step)
        return F.filter(
            candidates,
            lambda offset: ~F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
        )[0]

    return span(
        find_boundary(byte_span["start"], 1), find_boundary(byte_span["stop"], -1)
    )


def _get_shared_mount_path(spark: SparkSession) -> str | None:
    uri = urlparse(qualify_path(spark, get_shared_dir(spark)))
    return uri.path if uri.scheme == "file" else None
