"""Predict each item's delivery delay from the features available at order time.

Suppliers and products vary widely, but their cardinality is too high for a coefficient each. A
model therefore has two parts: target-encoding tables for suppliers and products, which stay
distributed and are joined in, and a small linear model over the encodings and other order features.

    <location>/suppkey_records, <location>/partkey_records    Parquet
    <location>/linear                                         Spark ML pipeline
"""

import datetime as dt

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull

from orderloom.functions.dates import raw_item_delay
from orderloom.functions.forms import DATE, NUMBER
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier, union_all
from orderloom.runtime.scratch import materialize

ITEM_KEY_COLUMNS = ("orderkey", "partkey", "suppkey", "l_linenumber")

_TARGET_ENCODED_KEYS = ("suppkey", "partkey")
_CATEGORICAL_FEATURES = ("shipmode", "priority", "order_month")
_NUMERIC_FEATURES = (
    "lead_days",
    "lead_unknown",
    "size",
    *[f"{key}_record" for key in _TARGET_ENCODED_KEYS],
)
_CATEGORY_HASH_BUCKETS = 1024

# Outlier thresholds in days. Larger values are nearly always typos and would skew a linear model.
MAX_DELAY_DAYS = 45
MAX_LEAD_DAYS = 120

# Smooth each target encoding with this many average deliveries to avoid overfitting rare keys.
_PRIOR_DELIVERIES = 10

# One late and one early synthetic delivery with unknown features. Adding them lets training succeed
# even on an empty or single-class dataset.
_BALANCED_PRIOR_SQL = """
    SELECT explode(array(-1L, 1L)) AS delay, 0 AS lead_days, 1 AS lead_unknown, 0D AS size
"""

# Summation order across tasks introduces floating-point noise, so predictions are rounded.
_PROBABILITY_DECIMALS = 6
_DAY_DECIMALS = 2


def build_order_time_features(
    items: DataFrame, orders: DataFrame, max_lead: int = MAX_LEAD_DAYS
) -> DataFrame:
    """Return each item with the features available at order time and its `delay` target.

    Only `delay` depends on events after the order was placed. Lead time is treated as unknown if
    the commit date is before the order date or more than `max_lead` days after it.
    """
    order_features = aggregate_by_key(
        orders,
        "orderkey",
        F.min(DATE.read("orderdate")).alias("orderdate"),
        expr("max(upper(trim(orderpriority))) AS priority"),
    )
    parsed_items = select_with_pushdown_barrier(
        items,
        *ITEM_KEY_COLUMNS,
        DATE.read("l_commitdate").alias("commitdate"),
        NUMBER.read("l_quantity").alias("quantity"),
        "l_shipmode",
        raw_item_delay().alias("delay"),
    )
    lead_days = "datediff(commitdate, orderdate)"
    is_valid_lead = f"{lead_days} BETWEEN 0 AND {max_lead}"
    return parsed_items.join(order_features, "orderkey", "left").selectExpr(
        *ITEM_KEY_COLUMNS,
        "orderdate",
        "commitdate",
        "delay",
        "upper(trim(l_shipmode)) AS shipmode",
        "priority",
        "CAST(month(orderdate) AS STRING) AS order_month",
        f"IF({is_valid_lead}, {lead_days}, 0) AS lead_days",
        f"IF({is_valid_lead}, 0, 1) AS lead_unknown",
        "ln(1 + greatest(quantity, 0)) AS size",
    )


def split_train_test(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split by commit date: train on known delays before `cutoff`, test on all items from it on."""
    before_cutoff = col("commitdate") < cutoff
    return df.filter(before_cutoff & isnotnull("delay")), df.filter(~before_cutoff)


def train_lateness(
    train_df: DataFrame, location: str, max_delay: int = MAX_DELAY_DAYS
) -> None:
    """Train a late-delivery classifier and save it to a new location.

    Training delays are clipped to `max_delay` days in either direction.
    """
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
    )
    _train(train_df, "IF(delay < 0, 1D, 0D)", estimator, location, max_delay)


def train_delay(
    train_df: DataFrame, location: str, max_delay: int = MAX_DELAY_DAYS
) -> None:
    """Fit a single-pass least-squares model of the delay in days and save it to a new location.

    Training delays are clipped to `max_delay` days in either direction.
    """
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    _train(train_df, "CAST(delay AS DOUBLE)", estimator, location, max_delay)


def predict_lateness(df: DataFrame, location: str) -> DataFrame:
    """Score items with a saved model, returning the actual `late` flag and `late_probability`."""
    probability = F.round(vector_to_array(col("probability"))[1], _PROBABILITY_DECIMALS)
    return _score(df, location).select(
        *ITEM_KEY_COLUMNS,
        expr("delay < 0 AS late"),
        probability.alias("late_probability"),
    )


def predict_delay(df: DataFrame, location: str) -> DataFrame:
    """Score items with a saved model, returning the actual `delay` and `predicted_delay`."""
    predicted = F.round("prediction", _DAY_DECIMALS).alias("predicted_delay")
    return _score(df, location).select(*ITEM_KEY_COLUMNS, "delay", predicted)


def _train(
    train_df: DataFrame,
    label_sql: str,
    estimator: Estimator,
    location: str,
    max_delay: int,
) -> None:
    clipped_delay = expr(f"greatest(least(delay, {max_delay}), -{max_delay})")
    unused_columns = ("orderkey", "l_linenumber", "orderdate", "commitdate")
    clipped_df = train_df.withColumn("delay", clipped_delay).drop(*unused_columns)
    train_df = materialize(
        union_all([clipped_df, train_df.sparkSession.sql(_BALANCED_PRIOR_SQL)]),
        "deliveries",
    )
    mean_delay = train_df.select(avg("delay")).first()[0]

    for key in _TARGET_ENCODED_KEYS:
        aggs = agg_exprs(
            deliveries="count(*)", surplus=f"sum(delay) - count(*) * {mean_delay}D"
        )
        stats_df = train_df.dropna(subset=key).groupBy(key).agg(*aggs)
        stats_df.write.parquet(f"{location}/{key}_records")

    encoded_df = _with_target_encoding(
        train_df, location, own_surplus=f"(delay - {mean_delay}D)"
    )
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="hashed",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(encoded_df.withColumn("label", expr(label_sql)))
    model.save(f"{location}/linear")


def _score(df: DataFrame, location: str) -> DataFrame:
    return PipelineModel.load(f"{location}/linear").transform(
        _with_target_encoding(df, location)
    )


def _with_target_encoding(
    df: DataFrame, location: str, own_surplus: str | None = None
) -> DataFrame:
    """Add supplier and product target encodings: the smoothed deviation from the mean delay.

    For training rows, `own_surplus` enables leave-one-out encoding to prevent target leakage.
    """
    for key in _TARGET_ENCODED_KEYS:
        stats_df = df.sparkSession.read.parquet(f"{location}/{key}_records")
        encoding_sql = f"surplus / (deliveries + {_PRIOR_DELIVERIES})"
        if own_surplus:
            encoding_sql = (
                f"(surplus - {own_surplus}) / (deliveries - 1 + {_PRIOR_DELIVERIES})"
            )
        joined_df = df.join(stats_df, key, "left")
        df = joined_df.selectExpr(
            *df.columns, f"coalesce({encoding_sql}, 0) AS {key}_record"
        )
    return df
