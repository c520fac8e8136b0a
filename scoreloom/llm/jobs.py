"""Jobs that run each corpus operator on a full table in a data directory, reducing large outputs to hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import url_filter
from scoreloom.llm.bpe import BytePairCodec
from scoreloom.llm.cross_entropy import cross_entropy_difference
from scoreloom.llm.documents import sanitize_text
from scoreloom.llm.embedding_dedup import find_embedding_duplicates
from scoreloom.llm.near_dedup import cluster_near_duplicates
from scoreloom.llm.packing import pack_documents
from scoreloom.llm.quality import build_quality_report
from scoreloom.llm.secret_scan import PATTERNS, find_secret_spans
from scoreloom.llm.substring_dedup import attach_spans, kept_bytes, find_repeated_spans
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.tokenizer_files import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    tokenizer_path,
)
from scoreloom.operators.frames import union_by_name
from scoreloom.sources.tables import table_path
from scoreloom.storage import new_temp_path

# Curated URL rules as (verdict, host, path prefix). A rule also applies to the host's subdomains.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return attach_spans(docs, find_repeated_spans(docs), "spans").select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(kept_bytes(F.col("spans")), 256).alias("kept_sha256"),
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to binary files, then read them back and return each document's offset, length and checksum."""
    path = output_dir or new_temp_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), path, tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id",
        "start",
        _count_token_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences with related documents adjacent, returning one row per segment."""
    segments = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path(WORD_LEVEL_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers relative to its language and source."""
    return build_quality_report(read_corpus_table(spark, data_dir)).withColumn(
        "outliers", F.array_join("outliers", ",")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference against the documents labelled high quality and not toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    reference_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir), reference_labels
    )


def bpe_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return its token count and hashes of the ids and decoded text."""
    round_trip = BytePairCodec(
        spark, tokenizer_path(BYTE_LEVEL_TOKENIZER)
    ).encode_and_decode("text")
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", round_trip.alias("coded")
    )
    return encoded.select(
        "doc_id",
        _count_token_ids("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_digest"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a hash of the full pattern matches, plus all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
            ),
            ",",
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    scanned = read_corpus_table(spark, data_dir).select(
        "doc_id", find_secret_spans(whole_matches=True).alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Rules are mined from pages with a known verdict. Curated rules take precedence; otherwise the verdict comes from
    the label joined on page id, and toxic or low-quality pages are blocked.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    curated_rules = url_filter.create_curated_rules(spark, URL_RULES)
    is_bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), is_bad.alias("bad")
    )
    labelled_pages = union_by_name(
        pages.join(labels, "page_id"),
        url_filter.match_curated_rules(pages, curated_rules),
    )
    is_blocked = F.coalesce(
        F.bool_or(F.col("verdict") == url_filter.BLOCK), F.bool_or("bad")
    )
    mined_rules = url_filter.mine_rules(
        labelled_pages.groupBy("url").agg(is_blocked.alias("blocked"))
    )
    return url_filter.classify_urls(pages, curated_rules, mined_rules)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its connected component."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def _count_token_ids(ids_col: str) -> Column:
    return (F.length(ids_col) / 4).cast("long")


JOBS = (
    adaptive_quality,
    bpe_codec,
    cross_entropy_scores,
    embedding_dedup,
    near_duplicates,
    retrieval_packing,
    secret_scan,
    substring_dedup,
    token_files,
    url_verdicts,
)
