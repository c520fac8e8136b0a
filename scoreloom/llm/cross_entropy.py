"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

A target model is trained on in-domain documents and a background model on the full corpus. To make their losses differ
only by training data, both use the same n-gram order, smoothing and vocabulary. The background counts are scaled down
to the target's size instead of drawing a sample of equal size.

Both models stay distributed. Each block of documents shuffles its distinct n-grams to hash buckets and receives their
corpus-wide counts. Even the most frequent word therefore contributes only one entry per block, and nothing is pruned.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from scoreloom.llm.documents import count_blocks, document_id, assign_text_blocks
from scoreloom.llm.kernels import ngrams
from scoreloom.llm.runtime import repartition_by_index, interim_tables, ship_library
from scoreloom.storage import materialize


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    least_count: int = 2,
    prior: float = 1000.0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Return `(doc_id, n_tokens, n_unknown, target_loss, background_loss, score)`. Lower is closer to the target.

    The target set is the documents whose `doc_id` is in `target_ids`. The vocabulary contains the words that occur at
    least `least_count` times in it, an unknown token and an end-of-text token, so a null or empty text is one token.
    Unigrams use add-one smoothing, and each higher-order context gets `prior` pseudo-counts from the next lower order.
    Losses are in bits per token. Scoring is leave-one-out, so a document's own counts cannot bias its score.

    Rows with the same id and text are deduplicated, and rows with a null id are never in the target set. If the target
    set is empty, the two models are identical and all scores are 0.
    """
    if order < 1 or least_count < 1 or prior <= 0:
        raise ValueError("order, least_count and prior must be positive")
    ship_library(docs.sparkSession)
    n_blocks = count_blocks(docs, block_bytes)

    def group_by_index(df: DataFrame, index_col: str) -> GroupedData:
        return repartition_by_index(df, index_col, n_blocks).groupBy(index_col)

    def group_docs_by_block(markers: DataFrame) -> GroupedData:
        combined = assign_text_blocks(docs, n_blocks).unionByName(
            markers, allowMissingColumns=True
        )
        grouped_docs = repartition_by_index(combined, "block", n_blocks).groupBy(
            "block", "doc_id", "text_key"
        )
        deduplicated = grouped_docs.agg(
            F.max("text").alias("text"),
            F.bool_or(F.col("text").isNull()).alias("in_target"),
        )
        return deduplicated.groupBy("block")

    with interim_tables(docs.sparkSession) as materialize_temp:
        # Flag target documents with an extra null-text marker row to keep the text column out of the join.
        markers = materialize_temp(
            assign_text_blocks(docs, n_blocks)
            .drop("text")
            .join(target_ids.select(document_id()), "doc_id", "semi")
        )
        word_counts = group_docs_by_block(markers).applyInArrow(
            lambda block: ngrams.count_words(block, n_blocks), ngrams.COUNTS_SCHEMA
        )
        vocabulary = materialize_temp(
            group_by_index(word_counts, "bucket").applyInArrow(
                lambda bucket: ngrams.select_vocabulary(bucket, least_count),
                ngrams.VOCABULARY_SCHEMA,
            )
        )
        vocab_size = (vocabulary.agg(F.sum("n_entries")).first()[0] or 0) + 2

        with_vocabulary = group_docs_by_block(markers).cogroup(
            group_by_index(vocabulary, "block")
        )
        ngram_counts = with_vocabulary.applyInArrow(
            lambda block, block_vocab: ngrams.count_ngrams(
                block, block_vocab, order, n_blocks
            ),
            ngrams.COUNTS_SCHEMA,
        )
        totals = group_by_index(ngram_counts, "bucket").applyInArrow(
            ngrams.total_counts, ngrams.TOTALS_SCHEMA
        )
        with_totals = group_docs_by_block(markers).cogroup(
            group_by_index(
                totals.unionByName(vocabulary, allowMissingColumns=True), "block"
            )
        )
        losses = with_totals.applyInArrow(
            lambda block, lookup: ngrams.compute_losses(
                block, lookup, order, vocab_size, prior
            ),
            ngrams.LOSSES_SCHEMA,
        )
        return materialize(
            losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )
