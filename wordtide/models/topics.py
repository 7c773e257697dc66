"""Topic clustering of pages using spherical k-means over TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.ranking import get_top_words
from wordtide.session import cached
from wordtide.storage import checkpointed

DEFAULT_TOPICS = 8
MAX_FEATURES = 1 << 20
TOP_WORDS_SCHEMA = "topic INT, rnk BIGINT, word STRING, n_pages BIGINT, score DOUBLE"


def assign_topics(
    page_words: DataFrame,
    n_topics: int = DEFAULT_TOPICS,
    max_features: int = MAX_FEATURES,
    iterations: int = 10,
) -> DataFrame:
    """Cluster the pages of a materialised (url, word, cnt) table and return (url, n_words, topic).

    Words are hashed into a feature space about twice the vocabulary size. `max_features` caps the model size,
    which is 8 bytes per feature per topic; hash collisions increase as the vocabulary outgrows the cap.
    """
    pages = page_words.groupBy("url").agg(
        F.sum("cnt").alias("n_words"),
        F.flatten(
            F.collect_list(F.array_repeat("word", F.col("cnt").cast("int")))
        ).alias("words"),
    )
    vocab_size = page_words.agg(F.approx_count_distinct("word")).first()[0]
    if not vocab_size:
        return pages.select("url", "n_words", F.lit(0).alias("topic"))
    n_features = min(1 << (2 * vocab_size).bit_length(), max_features)
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    with cached(hashing_tf.transform(pages).drop("words")) as hashed:
        # Add an epsilon so that a page whose words all occur on every page does not become a zero vector.
        idf_weights = Vectors.dense(
            IDF(inputCol="counts").fit(hashed).idf.toArray() + 1e-6
        )
        vectors = ElementwiseProduct(
            scalingVec=idf_weights, inputCol="counts", outputCol="features"
        ).transform(hashed)
        kmeans = KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            maxIter=iterations,
            seed=1,
            predictionCol="topic",
        )
        return checkpointed(
            kmeans.fit(vectors).transform(vectors).select("url", "n_words", "topic")
        )


def get_top_topic_words(
    page_words: DataFrame, topics: DataFrame, n: int = 10
) -> DataFrame:
    """Return (topic, rnk, word, n_pages, score) for the top `n` words common on a topic's pages and rare elsewhere."""
    doc_freqs = (
        page_words.join(topics, "url")
        .groupBy("topic", "word")
        .agg(F.count("*").alias("n_pages"))
    )
    topic_fraction = F.col("n_pages") / F.sum("n_pages").over(
        Window.partitionBy("word")
    )
    return get_top_words(
        doc_freqs.withColumn("score", F.col("n_pages") * topic_fraction**2),
        ["topic"],
        n,
        "score",
    )
