"""A cross-validated random forest on the unbinned features, used as a benchmark for the scorecard."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import FEATURES
from scoreloom.operators.frames import union_by_name
from scoreloom.storage import materialize

# Trees need finite inputs but depend only on ordering, so clamp infinities and impute missing values below that range.
_CLAMP_LIMIT = 1e30
_MISSING_SENTINEL = -2 * _CLAMP_LIMIT
_ROWS_PER_TASK = 200_000


def predict_out_of_fold(
    labelled: DataFrame,
    folds: int = 5,
    trees: int = 60,
    max_depth: int = 6,
    min_leaf: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Add each report's `fold` and the `probability` predicted by a random forest trained on the other folds.

    Folds are grouped by customer to prevent label leakage between a customer's similar reports.
    """
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(folds)).cast("int")
    reports = materialize(labelled.withColumn("fold", fold))
    fold_sizes = dict(reports.groupBy("fold").count().collect())
    num_partitions = max(folds, sum(fold_sizes.values()) // _ROWS_PER_TASK)
    assembled = reports.withColumn(
        "features",
        array_to_vector(
            F.array(*(_clamp_and_impute(F.col(name)) for name in FEATURES))
        ),
    )

    def predict_fold(test_fold: int) -> DataFrame:
        test_df = assembled.filter(F.col("fold") == test_fold)
        train_df = assembled.filter(F.col("fold") != test_fold)
        if not fold_sizes.keys() - {test_fold}:
            return test_df.withColumn("probability", F.lit(0.5))
        forest = RandomForestRegressor(
            predictionCol="probability",
            numTrees=trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf,
            seed=seed,
        )
        # The forest samples by row position, so fix the partitioning and sort order for reproducible trees.
        repartitioned = train_df.repartition(
            num_partitions, "report_id"
        ).sortWithinPartitions("report_id")
        return forest.fit(repartitioned).transform(test_df)

    with ThreadPoolExecutor(folds) as pool:
        predictions = list(
            pool.map(
                inheritable_thread_target(reports.sparkSession)(predict_fold),
                range(folds),
            )
        )
    return union_by_name(*predictions).drop("features")


def _clamp_and_impute(value: Column) -> Column:
    clamped = F.least(F.greatest(value, F.lit(-_CLAMP_LIMIT)), F.lit(_CLAMP_LIMIT))
    return F.when(value.isNull() | value.isNaN(), _MISSING_SENTINEL).otherwise(clamped)
