"""Apply scorecards to features using only column expressions, with the model parameters as literals."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.functions.columns import built_once, alias_columns, bind_once
from scoreloom.operators.document_features import (
    count_stale_cards,
    with_document_features,
)
from scoreloom.operators.frames import flatten_structs
from scoreloom.scorecard import Binning, ScoreScaling, Scorecard

MISSING_BIN = -1
SPECIAL_BIN = -2
# Sentinel value for missing features in responses.
MISSING_FILL_VALUE = -1.0

_PREDICTION_TYPE = "struct<model_name:string,probability:double,score:bigint>"


def woe_name(feature: str) -> str:
    return f"woe_{feature}"


def points_name(feature: str) -> str:
    return f"points_{feature}"


@built_once
def bin_of(binning: Binning) -> Column:
    """Return a feature value's bin index: the number of splits at or below it, unless it is missing or special."""
    return _lookup_by_bin(binning, MISSING_BIN, SPECIAL_BIN, range(len(binning.woe)))


@built_once
def woe_of(binning: Binning) -> Column:
    """Return the weight of evidence (WoE) of a feature value."""
    return _lookup_by_bin(
        binning, float(binning.missing_woe), binning.special_woe, binning.woe
    )


@built_once
def log_odds_of(
    scorecard: Scorecard, weight_of: Callable[[Binning], Column] = woe_of
) -> Column:
    """Return the log-odds of default: the intercept plus each feature's WoE times its coefficient."""
    return scorecard.intercept + reduce(
        add, (weight_of(binning) * binning.beta for binning in scorecard.binnings)
    )


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_odds_to_score(log_odds: Column, scaling: ScoreScaling) -> Column:
    """Scale log-odds to a score, rounded half to even and never clamped. Higher scores mean lower risk."""
    return F.rint(scaling.offset - scaling.factor * log_odds).try_cast("bigint")


def scorecard_score(scorecard: Scorecard) -> Column:
    """Compute a scorecard's score directly from the feature columns."""
    return log_odds_to_score(log_odds_of(scorecard), scorecard.scaling)


def woe_to_points(scorecard: Scorecard, binning: Binning, woe: Column) -> Column:
    """Return a feature's score contribution to two decimals. Offset and intercept are split evenly across features."""
    num_features = len(scorecard.binnings)
    scaling = scorecard.scaling
    points = scaling.offset / num_features - scaling.factor * (
        binning.beta * woe + scorecard.intercept / num_features
    )
    return to_hundredths(points) / 100


def to_hundredths(points: Column) -> Column:
    """Convert points to a whole number of hundredths, so that differences are exact."""
    return F.rint(points * 100)


def woe_transform(features: DataFrame, binnings: Sequence[Binning]) -> DataFrame:
    """Add each feature's WoE as `woe_<feature>`."""
    return features.withColumns(
        {woe_name(binning.feature): woe_of(binning) for binning in binnings}
    )


def predict_probability(woe_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `log_odds` and the `probability` of default to the output of `woe_transform`."""
    log_odds_df = woe_df.withColumn("log_odds", log_odds_of(scorecard, _woe_column))
    return log_odds_df.withColumn(
        "probability", log_odds_to_probability(F.col("log_odds"))
    )


def probability_to_score(
    df: DataFrame, scaling: ScoreScaling = ScoreScaling()
) -> DataFrame:
    """Add a `score` from any model's `probability`. The score is null if the probability is exactly 0 or 1."""
    probability = F.col("probability")
    return df.withColumn(
        "score",
        log_odds_to_score(F.log(F.try_divide(probability, 1 - probability)), scaling),
    )


def with_feature_points(woe_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `points_<feature>` to the output of `woe_transform`."""
    return woe_df.withColumns(_points_columns(scorecard))


def with_score(features: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add the WoE columns, `log_odds`, `probability` and `score`."""
    predictions = predict_probability(
        woe_transform(features, scorecard.binnings), scorecard
    )
    return predictions.withColumn(
        "score", log_odds_to_score(F.col("log_odds"), scorecard.scaling)
    )


def fill_missing_features(features: DataFrame) -> DataFrame:
    """Fill missing features with -1. This must run after the WoE transform, as -1 would fall into a regular bin."""
    return features.fillna(MISSING_FILL_VALUE, subset=list(FEATURES))


def responses(
    features: DataFrame, scorecard: Scorecard, keep_columns: Sequence[str]
) -> DataFrame:
    """Score each row and return `keep_columns`, `probability`, `score`, and the `features` and `points` structs.

    If `keep_columns` includes `error`, the four result columns are null for rows that have an error.
    """
    results = {
        "probability": F.col("probability"),
        "score": F.col("score"),
        "features": F.struct(*FEATURES),
        "points": F.struct(
            *(F.col(points_name(feature)).alias(feature) for feature in FEATURES)
        ),
    }
    if "error" in keep_columns:
        results = {
            name: F.when(F.col("error").isNull(), result)
            for name, result in results.items()
        }
    scored = with_feature_points(with_score(features, scorecard), scorecard)
    return fill_missing_features(scored).select(*keep_columns, *alias_columns(results))


def build_request_responses(
    parsed: DataFrame,
    scorecard: Scorecard,
    keep_columns: Sequence[str] = ("report_id",),
    fresh_months: int | None = None,
) -> DataFrame:
    """Build `responses` for parsed requests, including each request's envelope fields and error.

    If `fresh_months` is set, stale cards are masked and counted in `stale_cards`.
    """
    keep_columns = [*keep_columns, "customer_id", "as_of", "error"]
    features = with_document_features(parsed, fresh_months)
    if fresh_months is not None:
        features = features.withColumn(
            "stale_cards",
            F.when(F.col("error").isNull(), count_stale_cards(fresh_months)),
        )
        keep_columns.append("stale_cards")
    return responses(features, scorecard, keep_columns)


def flatten_responses(df: DataFrame) -> DataFrame:
    """Flatten the two structs from `responses` into `<feature>` and `points_<feature>` columns."""
    other_columns = [name for name in df.columns if name not in ("features", "points")]
    return flatten_structs(
        df.select(*other_columns, "features.*", "points"), separator="_"
    )


def bin_features(
    features: DataFrame,
    binnings: Sequence[Binning],
    keep_columns: Sequence[str | Column],
) -> DataFrame:
    """Return one row per input row and feature, with `keep_columns`, `feature`, `value`, `bin` and `woe`."""

    def build_bin_struct(binning: Binning) -> Column:
        name = binning.feature
        fields = {
            "feature": F.lit(name),
            "value": F.col(name),
            "bin": bin_of(binning),
            "woe": woe_of(binning),
        }
        return F.struct(*alias_columns(fields))

    return features.select(
        *keep_columns, F.inline(F.array(*map(build_bin_struct, binnings)))
    )


def score_with_each_model(
    features: DataFrame, scorecards: Sequence[Scorecard]
) -> DataFrame:
    """Return one row per input row and scorecard, adding `model_name`, `probability` and `score`."""
    predictions = F.array(*map(_prediction_struct, scorecards)).cast(
        f"array<{_PREDICTION_TYPE}>"
    )
    return features.select("*", F.inline(predictions))


def score_feature_ablations(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Explode `with_score` output by `feature`, adding `score_without`: the score if that feature were missing."""

    def ablate_feature(binning: Binning) -> Column:
        log_odds_delta = binning.beta * (binning.missing_woe - _woe_column(binning))
        score = log_odds_to_score(F.col("log_odds") + log_odds_delta, scorecard.scaling)
        return F.struct(
            F.lit(binning.feature).alias("feature"), score.alias("score_without")
        )

    return scored.select(
        "*", F.inline(F.array(*map(ablate_feature, scorecard.binnings)))
    )


def score_with_effective_model(
    features: DataFrame, scorecards: Sequence[Scorecard]
) -> DataFrame:
    """Add `model_name`, `probability` and `score` from the latest model in effect at `as_of`, if any."""
    prediction = F.lit(None).cast(_PREDICTION_TYPE)
    dated_scorecards = [
        scorecard for scorecard in scorecards if scorecard.valid_from is not None
    ]
    for scorecard in sorted(
        dated_scorecards, key=lambda scorecard: (scorecard.valid_from, scorecard.name)
    ):
        is_effective = F.col("as_of") >= F.lit(scorecard.valid_from.isoformat()).cast(
            "timestamp_ntz"
        )
        prediction = F.when(is_effective, _prediction_struct(scorecard)).otherwise(
            prediction
        )
    return features.select("*", F.inline(F.array(prediction)))


def compute_reason_codes(
    scored: DataFrame, scorecard: Scorecard, max_reasons: int = 3
) -> DataFrame:
    """Return, per report in `with_feature_points` output, the features furthest below their best regular bin."""

    def build_candidate(binning: Binning) -> Column:
        best_woe = min(binning.woe, key=lambda woe: binning.beta * woe)
        points = F.col(points_name(binning.feature))
        best_points = woe_to_points(scorecard, binning, F.lit(best_woe))
        surplus = to_hundredths(points) - to_hundredths(best_points)
        fields = {
            "surplus": surplus,
            "feature": F.lit(binning.feature),
            "points": points,
            "best_points": best_points,
        }
        return F.struct(*alias_columns(fields))

    shortfalls = F.filter(
        F.array(*map(build_candidate, scorecard.binnings)),
        lambda feature: feature["surplus"] < 0,
    )
    ranked = scored.select(
        "report_id",
        F.posexplode(F.slice(F.sort_array(shortfalls), 1, max_reasons)).alias(
            "index", "reason"
        ),
    )
    return ranked.select(
        "report_id",
        (F.col("index") + 1).alias("reason_rank"),
        "reason.feature",
        "reason.points",
        "reason.best_points",
        (-F.col("reason.surplus") / 100).alias("shortfall"),
    )


def _woe_column(binning: Binning) -> Column:
    return F.col(woe_name(binning.feature))


@built_once
def _points_columns(scorecard: Scorecard) -> dict[str, Column]:
    return {
        points_name(binning.feature): woe_to_points(
            scorecard, binning, _woe_column(binning)
        )
        for binning in scorecard.binnings
    }


@built_once
def _prediction_struct(scorecard: Scorecard) -> Column:
    def build_prediction(log_odds: Column) -> Column:
        fields = {
            "model_name": F.lit(scorecard.name),
            "probability": log_odds_to_probability(log_odds),
            "score": log_odds_to_score(log_odds, scorecard.scaling),
        }
        return F.struct(*alias_columns(fields))

    # Inlining several scorecards would make a single generated method too large for the JVM to compile.
    return bind_once(log_odds_of(scorecard), build_prediction)


def _lookup_by_bin(
    binning: Binning,
    missing_result: float,
    special_result: float,
    bin_results: Sequence[float],
) -> Column:
    value = F.col(binning.feature)
    case_expr = F.when(value.isNull() | value.isNaN(), missing_result)
    if binning.special_values:
        case_expr = case_expr.when(
            F.array_contains(F.lit(list(binning.special_values)), value), special_result
        )
    for split, bin_result in zip(binning.splits, bin_results):
        case_expr = case_expr.when(value < split, bin_result)
    return case_expr.otherwise(bin_results[-1])
