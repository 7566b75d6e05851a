"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, lit

from orderloom.functions.forms import DATE, EXACT
from orderloom.learning.clustering import fit_kmeans
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier
from orderloom.runtime.scratch import materialize

RFM_FEATURES = ("order_rows", "spend", "recency_days")


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, spend, and recency as of the latest order overall."""
    valid_orders = select_with_pushdown_barrier(
        orders.filter("custkey IS NOT NULL"),
        "custkey",
        DATE.read("orderdate").alias("orderdate"),
        EXACT.read("totalprice").alias("totalprice"),
    ).filter("orderdate IS NOT NULL AND totalprice >= 0")
    aggs = agg_exprs(
        order_rows="count(*)",
        spend="CAST(sum(totalprice) AS DOUBLE)",
        last_order="max(orderdate)",
    )
    customers = materialize(
        valid_orders.groupBy("custkey").agg(*aggs), "customer-habits"
    )
    latest_order_date = customers.select(F.max("last_order")).first()[0]
    recency = datediff(lit(latest_order_date), "last_order").cast("bigint")
    return customers.withColumn("recency_days", recency).drop("last_order")


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Assign each customer a `segment` using k-means on standardized, log-scaled RFM features."""
    log_exprs = [f"ln(1 + {feature})" for feature in RFM_FEATURES]
    num_customers, *stats = rfm_df.selectExpr(
        "count(*)",
        *[
            f"array(round(avg({expr}), 9), round(stddev_pop({expr}), 9))"
            for expr in log_exprs
        ],
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", lit(0))
    z_scores = [
        F.expr(f"({expr} - {mean}D) / {stddev}D" if stddev else "0D")
        for expr, (mean, stddev) in zip(log_exprs, stats)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*z_scores)))
    model = fit_kmeans(
        features_df,
        "custkey",
        num_customers,
        n_init,
        k=num_segments,
        maxIter=40,
        tol=1e-3,
    )
    return model.transform(features_df).select(
        *rfm_df.columns, col("prediction").alias("segment")
    )
