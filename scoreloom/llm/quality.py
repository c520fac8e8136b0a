"""Quality filters with adaptive thresholds per language and source.

German has longer words than English, and a programming forum has more symbols than a newspaper, so no fixed threshold
suits them all. Each signal is summarized in a quantile sketch per language and source, and a document is rejected if it
falls far outside its group's interquartile range (IQR). Unlike a percentile cutoff, these Tukey fences remove nothing
from a uniformly clean source.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm import quantile_sketch
from scoreloom.llm.documents import temp_column_name, sanitize_text
from scoreloom.llm.kernels.text_counts import COUNT_COLUMNS, count_texts
from scoreloom.llm.runtime import apply_arrow_udf, ship_library
from scoreloom.storage import materialize


class QualitySignal(NamedTuple):
    """A count normalized by word count.

    `least_spread` is a floor on the IQR, so the fences do not collapse when most documents have the same value.
    """

    count: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", 0.5, can_be_too_low=True),
    "symbol_rate": QualitySignal("n_symbols", 0.03),
    "repeated_line_rate": QualitySignal("n_dup_lines", 0.01),
    "repeated_word_rate": QualitySignal("n_repeat_words", 0.13),
}

# Base rules, applied regardless of group: minimum word count and maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Grouping keys for fitting thresholds, from the most specific to the whole corpus.
_GROUPING_LEVELS = (("lang", "source"), ("lang",), ())


def sketch_signals(
    docs: DataFrame, signals: Mapping[str, QualitySignal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches by `(lang, source, signal)` from the documents that pass the base rules.

    A union of these tables is also a valid sketch table.
    """
    return _build_sketches(_compute_text_counts(docs), signals)


def fit_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, QualitySignal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return `(lang, source, fences)`, where `fences` maps each signal to its lower and upper bound.

    The fences lie `iqr_multiplier` IQRs outside the quartiles. A group with fewer than `min_docs` documents falls back
    to the merged sketch for its language, and then to the whole corpus if that is also too small.
    """
    sketches = materialize(sketches)
    group_keys = F.array(
        *(
            F.to_json(F.struct(F.lit(level), *keys))
            for level, keys in enumerate(_GROUPING_LEVELS)
        )
    )
    exploded = sketches.select("*", F.posexplode(group_keys).alias("level", "peers"))
    keys = ["level", "peers", "signal"]
    quartiles = quantile_sketch.quantiles(
        quantile_sketch.merge(exploded, keys), keys, {"q1": 0.25, "q3": 0.75}
    )
    quartiles = materialize(
        quartiles.filter(
            (F.col("count") >= min_docs) | (F.col("level") == len(_GROUPING_LEVELS) - 1)
        )
    )

    min_iqrs = F.create_map(
        *(
            F.lit(x)
            for name, signal in signals.items()
            for x in (name, signal.least_spread)
        )
    )
    margin = iqr_multiplier * F.greatest(
        F.col("q3") - F.col("q1"), min_iqrs[F.col("signal")]
    )
    fence = F.struct(
        (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high")
    )
    candidates = exploded.join(quartiles.drop("count"), keys)
    most_specific = candidates.groupBy("lang", "source", "signal").agg(
        F.min_by(fence, "level").alias("fence")
    )
    fences = F.map_from_entries(F.collect_list(F.struct("signal", "fence")))
    return materialize(
        most_specific.groupBy("lang", "source").agg(fences.alias("fences"))
    )


def build_quality_report(
    docs: DataFrame, signals: Mapping[str, QualitySignal] = SIGNALS, **fit_kwargs
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed` and `kept` flags, and outlier signals (`outliers`).

    A null text has no words and fails the base rules. A null language or source is treated as its own group. Duplicate
    rows are counted and reported once per occurrence. Thresholds are inclusive.
    """
    doc_counts = materialize(_compute_text_counts(docs))
    joined = _with_thresholds(
        doc_counts,
        fit_thresholds(_build_sketches(doc_counts, signals), signals, **fit_kwargs),
        "group",
    )
    counts = F.col("counts")
    outliers = _outlier_signals(counts, F.col("group")["fences"], signals)
    flag_cols = _fails_base_rules(counts).alias("base_failed"), _passes_quality_rules(
        counts, outliers
    ).alias("kept")
    return joined.select("doc_id", "counts.*", *flag_cols, outliers.alias("outliers"))


def filter_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    signals: Mapping[str, QualitySignal] = SIGNALS,
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as kept, unmodified.

    If `thresholds` is given, groups missing from it are checked against the base rules only. Counts are recomputed
    rather than materialized with the texts, and texts are not shuffled as long as the thresholds are small enough for
    a broadcast join.
    """
    ship_library(docs.sparkSession)
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(docs, signals), signals)
    counts_col = temp_column_name("counts")
    group_col = temp_column_name("group")
    joined = _with_thresholds(
        docs.withColumn(counts_col, _text_counts()), thresholds, group_col
    )
    outliers = _outlier_signals(F.col(counts_col), F.col(group_col)["fences"], signals)
    return joined.filter(_passes_quality_rules(F.col(counts_col), outliers)).drop(
        counts_col, group_col
    )


def _text_counts() -> Column:
    return apply_arrow_udf(
        count_texts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        sanitize_text(),
    )


def _compute_text_counts(docs: DataFrame) -> DataFrame:
    ship_library(docs.sparkSession)
    return docs.select(
        "doc_id",
        *(F.col(name).cast("string") for name in _GROUPING_LEVELS[0]),
        _text_counts().alias("counts"),
    )


def _build_sketches(
    doc_counts: DataFrame, signals: Mapping[str, QualitySignal]
) -> DataFrame:
    counts = F.col("counts")
    values = F.create_map(
        *(
            x
            for name, signal in signals.items()
            for x in (F.lit(name), _signal_rate(counts, signal))
        )
    )
    rates = doc_counts.filter(~_fails_base_rules(counts)).select(
        "lang", "source", F.explode(values).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(
        rates, ["lang", "source", "signal"], F.col("value")
    )


def _with_thresholds(
    docs: DataFrame, thresholds: DataFrame, output_col: str
) -> DataFrame:
    group = F.col(output_col)
    join_condition = group["lang"].eqNullSafe(F.col("lang")) & group[
        "source"
    ].eqNullSafe(F.col("source"))
    return docs.join(
        thresholds.select(F.struct("lang", "source", "fences").alias(output_col)),
        join_condition,
        "left",
    )


def _signal_rate(counts: Column, signal: QualitySignal) -> Column:
    return F.try_divide(counts[signal.count], counts["n_words"])


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _outlier_signals(
    counts: Column, fences: Column, signals: Mapping[str, QualitySignal]
) -> Column:
    def is_outlier(name: str, signal: QualitySignal) -> Column:
        rate = _signal_rate(counts, signal)
        return (rate > fences[name]["high"]) | (
            (rate < fences[name]["low"]) & signal.can_be_too_low
        )

    return F.array_compact(
        F.array(
            *(
                F.when(is_outlier(name, signal), name)
                for name, signal in signals.items()
            )
        )
    )


def _passes_quality_rules(counts: Column, outliers: Column) -> Column:
    return ~_fails_base_rules(counts) & (F.size(outliers) == 0)
