"""Topic modelling for comments.

Comments are short and cover a single subject, which is too little for a mixed-membership topic
model. Instead, they are clustered by their L2-normalized TF-IDF vectors. Feature hashing means
every word contributes, regardless of vocabulary size.

    <location>/clusters    Spark ML pipeline
    <location>/themes      Parquet: the top words that label each topic
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    log,
    row_number,
    size,
    struct,
    when,
)

from orderloom.learning.clustering import fit_kmeans
from orderloom.learning.comments import words
from orderloom.operators.nesting import collect_sorted_list
from orderloom.runtime.scratch import materialize

_TOPIC_LABEL_WORDS = 4


def train_topics(
    comments: DataFrame, location: str, topics: int = 50, num_features: int = 1 << 15
) -> None:
    """Cluster the `comment` column into up to `topics` topics and save the model to a new location.

    Comments are deduplicated and weighted by frequency. Words are hashed into `num_features`
    buckets. The model is empty if the comments contain only stop words and numbers.
    """
    texts = _with_words(comments.groupBy("comment").count()).filter("size(words) > 0")
    texts = materialize(texts, "comment-texts")
    stages = []
    if text_count := texts.count():
        tfidf_model = Pipeline(
            stages=[
                HashingTF(
                    inputCol="words",
                    outputCol="present",
                    numFeatures=num_features,
                    binary=True,
                ),
                IDF(inputCol="present", outputCol="weighted"),
                Normalizer(inputCol="weighted", outputCol="features"),
            ]
        ).fit(texts)
        params = {"k": topics, "maxIter": 10, "weightCol": "count"}
        kmeans_model = fit_kmeans(
            tfidf_model.transform(texts), "comment", text_count, **params
        )
        stages = [*tfidf_model.stages, kmeans_model]
    model = PipelineModel(stages)
    model.save(f"{location}/clusters")
    _label_topics(_with_topic(texts, model), text_count).write.parquet(
        f"{location}/themes"
    )


def tag_topics(comments: DataFrame, location: str) -> DataFrame:
    """Add each comment's `topic` and `theme`, a label made of the topic's top-weighted words.

    Both are null for comments that contain only stop words and numbers.
    """
    tagged_df = _with_topic(
        _with_words(comments), PipelineModel.load(f"{location}/clusters")
    )
    topic_labels = comments.sparkSession.read.parquet(f"{location}/themes")
    return tagged_df.join(topic_labels, "topic", "left").select(
        *comments.columns, "topic", "theme"
    )


def _with_words(df: DataFrame) -> DataFrame:
    """Add each comment's distinct `words`, excluding stop words and numbers."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = array_distinct(words(coalesce("comment", lit(""))))
    content_words = F.filter(
        tokens, lambda word: ~word.isin(stop_words) & word.rlike(r"\p{L}")
    )
    return df.withColumn("words", content_words)


def _with_topic(df: DataFrame, model: PipelineModel) -> DataFrame:
    cluster_id = col("prediction") if model.stages else lit(None).cast("int")
    return model.transform(df).withColumn("topic", when(size("words") > 0, cluster_id))


def _label_topics(texts: DataFrame, text_count: int) -> DataFrame:
    """Label each topic with its top words by TF-IDF weight."""
    grouped = texts.select("topic", "count", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    word_counts = grouped.agg(
        F.sum("count").alias("comments"), count("*").alias("texts")
    )
    idf = log((text_count + 1) / F.sum("texts").over(Window.partitionBy("word")))
    weighted_df = word_counts.withColumn("weight", col("comments") * idf)

    rank_window = Window.partitionBy("topic").orderBy(desc("weight"), "word")
    ranked_df = weighted_df.withColumn("place", row_number().over(rank_window))
    return (
        ranked_df.filter(col("place") <= _TOPIC_LABEL_WORDS)
        .withColumn("telling", col("weight") >= first("weight").over(rank_window) / 2)
        .filter("telling")
        .groupBy("topic")
        .agg(
            array_join(collect_sorted_list(struct("place", "word"))["word"], " ").alias(
                "theme"
            )
        )
    )
