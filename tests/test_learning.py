"""Evaluate models on held-out data and check for leakage from future data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.functions.forms import DATE
from orderloom.learning import delays, queries, segments, sentiment, topics
from orderloom.schemas.source import ITEM, ORDER
from orderloom.sources.parquet import read_table
from tests.comparing import connect, rows_of

DELIVERIES_SQL = """
    SELECT TRY_CAST(trim(l_commitdate, '"') AS DATE) AS due,
           due - TRY_CAST(trim(l_receiptdate, '"') AS DATE) AS delay
    FROM dss_lineitem WHERE l_commitdate SIMILAR TO '"\\d{4}-\\d+-\\d+"'
"""


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_lateness_model_exceeds_auc_threshold(spark, medium_dir):
    scored = as_pandas(queries.predict_late_delivery(spark, medium_dir))
    assert scored.late_probability.between(0, 1).all()

    labelled = scored.dropna(subset="late")
    late = labelled.late.astype(bool)
    ranks = labelled.late_probability.rank()
    auc = (ranks[late].mean() - (late.sum() + 1) / 2) / (~late).sum()
    assert auc > 0.85


def test_delay_model_outperforms_median_baseline(spark, medium_dir):
    scored = as_pandas(queries.predict_delay_days(spark, medium_dir))
    deliveries = connect(medium_dir).sql(DELIVERIES_SQL).df()
    median = deliveries.delay[deliveries.due < "2024-07-01"].median()

    assert len(scored) == (deliveries.due >= "2024-07-01").sum()
    error = (scored.delay - scored.predicted_delay).abs()
    baseline = (scored.delay - median).abs()
    assert error.mean() < 0.7 * baseline.mean()


def test_lateness_model_learns_slow_supplier_and_scores_unseen_suppliers(
    spark, tmp_path
):
    def make_item(supplier, due, received):
        return {
            "orderkey": 1,
            "suppkey": supplier,
            "l_commitdate": due,
            "l_receiptdate": received,
        }

    past = [
        make_item(1, '"2024-1-10"', '"2024-1-20"'),
        make_item(2, '"2024-1-10"', '"2024-1-1"'),
    ] * 40
    upcoming = [
        make_item(supplier, '"2024-7-1"', None) for supplier in (1, 2, 3, None, None)
    ]
    invalid = [make_item(2, '"2024-1-10"', "soon"), make_item(2, "", '"2024-8-1"')]
    items = spark.createDataFrame(past + upcoming + invalid, ITEM.schema)
    features = delays.build_order_time_features(
        items, spark.createDataFrame([], ORDER.schema)
    )
    train_df, test_df = delays.split_train_test(features, queries.TRAINING_END)

    delays.train_lateness(train_df, f"{tmp_path}/model")
    scored = delays.predict_lateness(test_df, f"{tmp_path}/model")

    expected = [(1, 1), (2, 0), (3, 0.5), (None, 0.5), (None, 0.5)]
    assert rows_of(scored, "suppkey", "late", "late_probability") == [
        (supplier, None, pytest.approx(probability, abs=0.1))
        for supplier, probability in expected
    ]


def test_max_lead_and_max_delay_are_configurable(spark, tmp_path):
    late_item = {
        "orderkey": 1,
        "l_commitdate": '"2024-6-1"',
        "l_receiptdate": '"2024-9-9"',
    }
    items = spark.createDataFrame([late_item] * 500, ITEM.schema)
    orders = spark.createDataFrame(
        [{"orderkey": 1, "orderdate": '"2024-1-1"'}], ORDER.schema
    )
    assert delays.build_order_time_features(items, orders).first().lead_unknown == 1
    features = delays.build_order_time_features(items, orders, max_lead=200)
    assert features.first().lead_days == 152

    for max_delay, expected in ((45, -45), (365, -100)):
        delays.train_delay(features, f"{tmp_path}/{max_delay}", max_delay)
        predicted = (
            delays.predict_delay(features, f"{tmp_path}/{max_delay}")
            .first()
            .predicted_delay
        )
        assert predicted == pytest.approx(expected, abs=1)


def test_post_order_data_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    items = read_table(spark, awkward_dir, ITEM)
    orders = read_table(spark, awkward_dir, ORDER)
    is_held_out = DATE.read("l_commitdate") >= queries.TRAINING_END
    outcome_columns = (
        "l_shipdate",
        "l_receiptdate",
        "l_returnflag",
        "l_linestatus",
        "l_comment",
    )
    masked_value = when(is_held_out, '"2030-1-1"')
    items = items.withColumns(
        {name: masked_value.otherwise(col(name)) for name in outcome_columns}
    )
    items.repartition(3).write.parquet(f"{tmp_path}/{ITEM.name}.parquet")
    orders = orders.withColumns({"orderstatus": lit("?"), "comment": lit("?")})
    orders.write.parquet(f"{tmp_path}/{ORDER.name}.parquet")

    before, after = (
        rows_of(
            queries.predict_delay_days(spark, data_dir),
            *delays.ITEM_KEY_COLUMNS,
            "predicted_delay",
        )
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert before == after and before
    assert np.isfinite([row[-1] for row in before]).all()


def test_sentiment_is_accurate_on_held_out_orders(spark, medium_dir):
    scored = as_pandas(queries.comment_sentiment(spark, medium_dir))
    comments_sql = (
        "SELECT DISTINCT orderkey, comment FROM dss_order WHERE comment != ''"
    )
    expected = connect(medium_dir).sql(comments_sql).fetchall()
    assert sorted(zip(scored.orderkey, scored.comment)) == sorted(expected)
    assert scored.groupby(scored.comment.str.lower()).predicted.nunique().max() == 1

    held_out = scored[scored.held_out].dropna(subset="label")
    assert (held_out.predicted == held_out.label).mean() > 0.85


def test_order_is_held_out_if_any_row_is_on_or_after_cutoff(spark):
    rows = [
        (1, '"2024-1-1"', "a"),
        (1, '"2024-7-1"', None),
        (2, '"2024-6-30"', "b"),
        (3, "", "c"),
    ]
    orders = spark.createDataFrame(
        rows * 2, "orderkey long, orderdate string, comment string"
    )
    labels = spark.createDataFrame([(1, "neutral")], "orderkey long, sentiment string")
    assert rows_of(
        sentiment.build_labelled_comments(orders, labels, queries.TRAINING_END)
    ) == [
        (1, "a", "neutral", True),
        (2, "b", None, False),
        (3, "c", None, False),
    ]


def test_sentiment_handles_negation_and_does_not_truncate_long_comments(
    spark, tmp_path
):
    # Synthetic test comments.
    examples = [
        ("a mess", "negative"),
        ("not a mess", "positive"),
        ("as listed", "neutral"),
    ] * 10
    labelled = spark.createDataFrame(examples, ["comment", "label"])
    sentiment.train_sentiment(labelled, f"{tmp_path}/m")
    expected = {"NOT REALLY A MESS": "positive", "blah " * 5000 + "a mess": "negative"}
    comments = spark.createDataFrame(
        [(text,) for text in [*expected, "?!"]], ["comment"]
    )

    predicted = dict(sentiment.predict_sentiment(comments, f"{tmp_path}/m").collect())

    assert predicted.pop("?!") in sentiment.SENTIMENTS
    assert predicted == expected


def test_segments_are_compact_and_independent_of_partitioning(spark, medium_dir):
    segmented = queries.customer_segments(spark, medium_dir)
    customers = as_pandas(segmented)
    log_features = np.log1p(customers[list(segments.RFM_FEATURES)])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers.index, customers.segment].sum()
        < 0.35 * (scaled**2).sum().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.98

    shuffled = read_table(spark, medium_dir, ORDER).repartition(7)
    assert rows_of(
        segments.segment_customers(segments.compute_rfm_features(shuffled))
    ) == rows_of(segmented)


def test_segmentation_recovers_synthetic_clusters(spark):
    centroids = [
        (1, 10.0, 700),
        (1, 10.0, 0),
        (30, 1e3, 700),
        (30, 1e5, 5),
        (900, 1e8, 0),
    ]
    rows = [
        (100 * cluster_id + n, order_count, spend + n, recency_days)
        for cluster_id, (order_count, spend, recency_days) in enumerate(centroids)
        for n in range(8)
    ]
    segmented = segments.segment_customers(
        spark.createDataFrame(rows, ["custkey", *segments.RFM_FEATURES])
    )
    assignments = set(rows_of(segmented, "custkey DIV 100", "segment"))
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3, 4]


def test_customers_with_identical_rfm_features_share_a_segment(spark):
    valid = [(key, '"2024-1-1"', "0.10") for key in (1, 2)] * 3
    later_date = '"2025-1-1"'
    invalid = [
        (None, later_date, "1"),
        (1, later_date, "-1"),
        (3, "", "1"),
        (4, later_date, ""),
    ]
    orders = spark.createDataFrame(
        valid + invalid, ["custkey", "orderdate", "totalprice"]
    )
    segmented = segments.segment_customers(segments.compute_rfm_features(orders))
    assert rows_of(segmented) == [(1, 3, 0.3, 0, 0), (2, 3, 0.3, 0, 0)]


def test_topic_model_recovers_synthetic_themes(spark, tmp_path):
    # Synthetic test comments.
    themes = ["pallet swap agreed", "customs form inside", "frágil não empilhar"]
    texts = [
        (theme, f"The {theme.upper()}, no. {n}") for theme in themes for n in range(20)
    ]
    comments = spark.createDataFrame(
        [*texts, ("none", "the 12")], ["planted", "comment"]
    )

    topics.train_topics(comments, f"{tmp_path}/model", topics=3)
    tagged = as_pandas(topics.tag_topics(comments, f"{tmp_path}/model"))

    assert len(tagged) == len(texts) + 1
    for expected_theme, topic, theme in zip(tagged.planted, tagged.topic, tagged.theme):
        if expected_theme == "none":
            assert pd.isna(topic) and theme is None
        else:
            assert set(theme.split()) == set(expected_theme.split())


def test_comments_with_rare_or_unseen_words_get_a_topic(spark, tmp_path):
    comments = spark.range(25_000).selectExpr(
        "concat('the word', id, ' 12') AS comment"
    )
    topics.train_topics(comments, f"{tmp_path}/model", topics=3)
    tagged = topics.tag_topics(
        comments.union(spark.sql("SELECT 'unheard'")), f"{tmp_path}/model"
    )
    assert rows_of(tagged, "count(topic)", "count_if(theme LIKE 'word%')") == [
        (25_001, 25_001)
    ]


def test_comments_without_content_have_no_topic(spark, tmp_path):
    comments = spark.createDataFrame([("the 12",), ("",), (None,)], "comment string")
    topics.train_topics(comments, f"{tmp_path}/model")
    tagged = topics.tag_topics(comments, f"{tmp_path}/model")
    assert rows_of(tagged, "topic", "theme") == [(None, None)] * 3


def test_most_comments_mention_their_theme(spark, small_dir):
    tagged = as_pandas(queries.comment_topics(spark, small_dir)).dropna(subset="theme")
    mentions = [
        any(word in comment.lower() for word in theme.split())
        for comment, theme in zip(tagged.comment, tagged.theme)
    ]
    assert tagged.topic.nunique() > 20 and np.mean(mentions) > 0.8
