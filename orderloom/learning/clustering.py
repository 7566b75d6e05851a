"""Deterministic k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from orderloom.runtime.concurrency import run_concurrently

_ROWS_PER_TASK = 20_000
_MAX_TASKS = 20_000


def fit_kmeans(
    df: DataFrame, unique_key: str, count: int, n_init: int = 1, **params
) -> KMeansModel:
    """Fit `KMeans(**params)` to the `features` of `count` rows, keeping the best of `n_init` runs.

    Initial centroids are sampled by row position, so a seed alone doesn't make the result
    reproducible. The rows are therefore partitioned and sorted based only on the data.
    """
    num_partitions = min(count // _ROWS_PER_TASK + 1, _MAX_TASKS)
    sorted_df = df.repartition(num_partitions, unique_key).sortWithinPartitions(
        unique_key
    )
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(solver="row", seed=seed, **params) for seed in range(1, n_init + 1)
    ]
    models = run_concurrently(
        df.sparkSession, [partial(e.fit, sorted_df) for e in estimators]
    )
    # Round the costs so that floating-point noise doesn't affect model selection.
    return min(models, key=lambda model: round(model.summary.trainingCost / count, 6))
