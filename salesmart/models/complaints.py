"""Topic modelling of negative reviews, with breakdowns by seller and category."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.datasets import CATEGORY, COMMENT, REVIEWS
from salesmart.functions.columns import ratio
from salesmart.models.store import ModelStore
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import cleaning
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.facts import build_order_headers
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.reports.service import LOW_SCORE_THRESHOLD
from salesmart.sources.exports import read_export
from salesmart.sources.scratch import materialize

# Vocabulary thresholds: a word's document frequency in negative reviews, and its lift over others.
MIN_MENTIONS = 3
MIN_LIFT = 1.5
WORDS_PER_TOPIC = 6
# Allocate enough hash buckets per vocabulary word to keep collisions rare.
FEATURES_PER_WORD = 64
MAX_FEATURES = 2**18

COMPLAINT_SCHEMA = "order_id string, topic int, topic_words string, weight double"


def tokenize_comments(raw_reviews: DataFrame) -> DataFrame:
    """Split scored comments into distinct words and flag reviews whose own score is low."""
    words = F.regexp_extract_all(F.lower(COMMENT), F.lit(r"[\p{L}\p{M}]{2,}+"), 0)
    reviews = cleaning.REVIEWS.apply(raw_reviews)
    return reviews.filter(
        F.isnotnull(COMMENT) & F.col("review_score").between(1, 5)
    ).select(
        "review_id",
        "order_id",
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("bad"),
        F.array_distinct(words).alias("words"),
    )


def build_complaint_vocabulary(comments: DataFrame) -> DataFrame:
    """Select words overrepresented in negative reviews; generic words add noise to the topics."""
    review_counts = dict(comments.groupBy("bad").count().collect())
    negative_rate = F.col("in_bad") / review_counts.get(True, 1)
    other_rate = F.col("in_others") / review_counts.get(False, 1)
    return (
        StopWordsRemover(inputCol="words", outputCol="meaningful", locale="en")
        .transform(comments)
        .withColumn("word", F.explode("meaningful"))
        .groupBy("word")
        .agg(
            F.count_if("bad").alias("in_bad"),
            F.count_if(~F.col("bad")).alias("in_others"),
        )
        .filter(
            (F.col("in_bad") >= MIN_MENTIONS) & (negative_rate >= MIN_LIFT * other_rate)
        )
    )


def assign_complaint_topics(
    comments: DataFrame, store: ModelStore, num_topics: int = 6
) -> DataFrame:
    """Assign each negative review its dominant LDA ``topic`` and that topic's top words.

    Comments with no vocabulary words get a null topic. The vocabulary table has no size limit.
    """
    vocabulary = store.save_table(build_complaint_vocabulary(comments), "vocabulary")
    negative_reviews = comments.filter("bad").withColumn(
        "review", F.struct("review_id")
    )
    tokens = negative_reviews.select(
        "review", "order_id", F.explode("words").alias("word")
    )
    terms_by_review = skew_safe_join(tokens, vocabulary, "word", "semi").groupBy(
        "review", "order_id"
    )
    complaints = materialize(terms_by_review.agg(F.collect_list("word").alias("words")))
    unmatched_reviews = negative_reviews.join(complaints, "review", "anti").to(
        StructType.fromDDL(COMPLAINT_SCHEMA)
    )
    vocab_size = vocabulary.count()
    if not vocab_size:
        return unmatched_reviews
    num_features = min(FEATURES_PER_WORD * vocab_size, MAX_FEATURES)
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="features"
    )
    lda = LDA(k=num_topics, maxIter=12, subsamplingRate=1.0, seed=1)
    # Empty hash buckets must carry no weight: scale the prior down to the vocabulary size, and
    # use a small learning offset so the first iteration overwrites the random initialisation.
    lda.setTopicConcentration(
        min(vocab_size / num_features, 1) / num_topics
    ).setLearningOffset(1e-3)
    model = Pipeline(stages=[hashing_tf, lda]).fit(complaints)

    labels = _build_topic_labels(model, vocabulary)
    distributions = model.transform(complaints).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    topic = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    assignments = distributions.select(
        "order_id",
        topic.alias("topic"),
        F.lit(labels)[topic].alias("topic_words"),
        F.array_max("mix").alias("weight"),
    )
    saved_complaints = store.save_table(
        assignments.unionByName(unmatched_reviews), "complaints"
    )
    metrics = saved_complaints.selectExpr(
        "count(*) AS complaints", "avg(weight) AS main_topic_weight"
    )
    store.publish(metrics, model)
    return saved_complaints


def _build_topic_labels(model: PipelineModel, vocabulary: DataFrame) -> list[str]:
    """Label each topic with the most frequent word in each of its top-weighted hash buckets."""
    hashing_tf, lda_model = model.stages
    topics = sorted(lda_model.describeTopics(WORDS_PER_TOPIC).collect())
    top_features = [topic.termIndices for topic in topics]
    feature_words = (
        hashing_tf.transform(vocabulary.withColumn("words", F.array("word")))
        .withColumn("feature", F.unwrap_udt("features")["indices"][0])
        .filter(
            F.col("feature").isin(
                [feature for topic in top_features for feature in topic]
            )
        )
        .groupBy("feature")
        .agg(F.max_by("word", F.struct("in_bad", "word")))
    )
    word_by_feature = dict(feature_words.collect())
    return [
        ", ".join(word_by_feature[i] for i in topic if i in word_by_feature)
        for topic in top_features
    ]


def compute_topic_distribution(complaints: DataFrame, silver: Silver) -> DataFrame:
    """Count orders per complaint topic: overall, by seller and by category.

    ``share`` is the topic's fraction of the complaints in that scope. A share well above the
    overall share indicates a problem specific to that seller or category.
    """
    order_topics = complaints.select("order_id", "topic", "topic_words").distinct()
    order_topics = order_topics.join(build_order_headers(silver), "order_id", "semi")
    items = silver.table(
        "order_items", "order_id", "product_id", "seller_id"
    ).distinct()
    items = with_attributes(
        skew_safe_join(items, order_topics, "order_id"), silver, DIM_PRODUCT, CATEGORY
    )
    scopes = F.expr(
        f"stack(3, 'overall', NULL, 'seller', seller_id, 'category', {CATEGORY})"
    )
    scope_total = F.sum("orders").over(Window.partitionBy("scope", "name"))
    return (
        items.select("order_id", "topic", "topic_words", scopes.alias("scope", "name"))
        .groupBy("scope", "name", "topic", "topic_words")
        .agg(F.count_distinct("order_id").alias("orders"))
        .withColumn("share", ratio("orders", scope_total))
    )


def analyze_complaints(
    raw_reviews: DataFrame, silver: Silver, store: ModelStore
) -> DataFrame:
    """Extract topics from negative reviews and compute their distribution in each scope."""
    return compute_topic_distribution(
        assign_complaint_topics(materialize(tokenize_comments(raw_reviews)), store),
        silver,
    )


def review_comment_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report complaint topics for an export directory: overall, by seller and by category."""
    store = ModelStore(spark, out_dir, "complaint_topics")
    reviews = read_export(spark, data_dir, REVIEWS)
    return analyze_complaints(reviews, from_exports(spark, data_dir), store)
