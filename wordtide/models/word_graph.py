"""Word centrality in the co-occurrence graph (TextRank; Mihalcea and Tarau, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import skew_join
from wordtide.operators.phrases import extract_neighbour_pairs
from wordtide.session import cached, repartition_for_work
from wordtide.storage import checkpointed

DAMPING = 0.85
ITERATIONS = 20
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_SCORE = 48
_ITERATIONS_PER_CHECKPOINT = 5


def build_cooccurrence_edges(df: DataFrame, reach: int = 1) -> DataFrame:
    """Return symmetric (word, other, weight) edges counting co-occurrences of different `words` within `reach` positions."""
    first = F.col("first_word")
    second = F.col("second_word")
    symmetric_edges = F.array(
        F.struct(F.col("low").alias("word"), F.col("high").alias("other")),
        F.struct(F.col("high").alias("word"), F.col("low").alias("other")),
    )
    return (
        extract_neighbour_pairs(df, reach)
        .filter(first != second)
        .groupBy(
            F.least(first, second).alias("low"), F.greatest(first, second).alias("high")
        )
        .agg(F.count("*").alias("weight"))
        .select(F.inline(symmetric_edges), "weight")
    )


def rank_words(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (word, strength, score) after `iterations` rounds of TextRank, with scores initialised to 1.

    If the measured vocabulary fits in `max_broadcast_bytes`, edges are partitioned by word and cached, and scores
    are broadcast, so iterations need no shuffle. Otherwise each iteration uses a join salted for high-degree words.
    """
    edges = checkpointed(edges)
    scores = checkpointed(
        edges.groupBy("word").agg(
            F.sum("weight").alias("strength"), F.lit(1.0).alias("score")
        )
    )
    n_bytes = (
        scores.agg(F.sum(F.octet_length("word") + _BYTES_PER_SCORE)).first()[0] or 0
    )
    can_broadcast = n_bytes <= max_broadcast_bytes

    contribution_cols = [
        F.col("word").alias("other"),
        (F.col("score") / F.col("strength")).alias("offer"),
    ]
    score = (1 - DAMPING) + DAMPING * F.sum(F.col("offer") * F.col("weight"))
    agg_exprs = [F.sum("weight").alias("strength"), score.alias("score")]
    with cached(
        repartition_for_work(edges, "word") if can_broadcast else edges
    ) as cached_edges:
        for iteration in range(1, iterations + 1):
            if can_broadcast:
                contributions = cached_edges.join(
                    F.broadcast(scores.select(contribution_cols)), "other"
                )
            else:
                contributions = skew_join(
                    cached_edges,
                    scores.select(contribution_cols),
                    ["other"],
                    ["word"],
                    "inner",
                )
            scores = contributions.groupBy("word").agg(*agg_exprs)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpointed(scores)
    return scores
