"""Word embeddings and approximate nearest-neighbour search for words used in similar contexts."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.numbers import integer_divide
from wordtide.operators.joins import skew_join
from wordtide.operators.ordered import with_row_number
from wordtide.operators.ranking import get_top_rows
from wordtide.session import parallelism, repartition_for_work
from wordtide.storage import checkpointed

_SIGNATURE_BITS = 32
_NEIGHBOURS_SCHEMA = "word STRING, related STRING, similarity DOUBLE"


def train_word_vectors(
    edges: DataFrame, rank: int = 24, iterations: int = 5
) -> DataFrame:
    """Train embeddings and return (word, vector) for every word in `edges`.

    The matrix of positive pointwise mutual information (PMI) is factorised (Levy and Goldberg, 2014) by
    alternating least squares, which keeps both the matrix and the vectors distributed.
    """
    edges = checkpointed(edges)
    strengths = checkpointed(
        edges.groupBy("word").agg(F.sum("weight").alias("strength"))
    )
    words = checkpointed(with_row_number(strengths, [], ["word"], "id"))
    context_words = words.toDF("other", "other_strength", "other_id")
    pairs = skew_join(edges, words, ["word"], ["other"], "inner")
    pairs = skew_join(pairs, context_words, ["other"], ["word"], "inner", like=edges)
    total_weight = edges.agg(F.sum("weight")).scalar()
    pmi = F.log(
        F.col("weight") / F.col("strength") * total_weight / F.col("other_strength")
    )
    # Clamp to a small positive value so that a word with no positive PMI entries keeps its row.
    matrix = checkpointed(
        pairs.select("id", "other_id", F.greatest(pmi, F.lit(1e-3)).alias("rating"))
    )
    if matrix.isEmpty():
        return words.select(
            "word", F.array().cast("array<float>").alias("vector")
        ).limit(0)

    n_blocks = parallelism(edges.sparkSession)
    als = ALS(
        userCol="id",
        itemCol="other_id",
        implicitPrefs=True,
        rank=rank,
        maxIter=iterations,
        regParam=0.05,
        seed=1,
    ).setNumBlocks(n_blocks)
    factors = als.fit(matrix).userFactors
    return checkpointed(
        factors.join(words, "id").select("word", F.col("features").alias("vector"))
    )


def find_nearest_words(
    vectors: DataFrame,
    n: int = 5,
    cell_words: int = 2048,
    n_signatures: int = 8,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return (word, rnk, related, similarity) for each word's approximate `n` nearest neighbours by cosine similarity.

    `vectors` should be materialised. Words are sorted by random-hyperplane LSH signatures (Charikar, 2002) to bring
    similar vectors together, then searched exactly within buckets of `cell_words` words; equal sizes prevent skew.
    Any single sort order separates some neighbours, more so with more buckets. The search therefore repeats with
    `n_signatures` new signatures per word until the fraction of neighbours improved is at most `tolerance`.
    """
    neighbours = None
    for attempt in count():
        candidates = _search_cells(
            vectors, n, cell_words, n_signatures, attempt
        ).withColumn("attempt", F.lit(attempt))
        pairs = (
            candidates
            if neighbours is None
            else candidates.unionByName(neighbours.drop("rnk"))
        ).groupBy("word", "related")
        deduped = pairs.agg(
            F.max("similarity").alias("similarity"), F.min("attempt").alias("attempt")
        )
        neighbours = checkpointed(
            get_top_rows(
                deduped,
                ["word"],
                [F.round("similarity", 9).desc(), "attempt", "related"],
                n,
            )
        )
        if (
            neighbours.agg(F.avg((F.col("attempt") == attempt).cast("int"))).first()[0]
            or 0
        ) <= tolerance:
            return neighbours.select("word", "rnk", "related", "similarity")


def _search_cells(
    vectors: DataFrame, n: int, cell_words: int, n_signatures: int, seed: int
) -> DataFrame:
    def compute_signatures(column: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize_rows(column)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], n_signatures * _SIGNATURE_BITS)
        )
        bits = (unit_vectors @ hyperplanes > 0).reshape(-1, _SIGNATURE_BITS)
        signatures = bits @ (1 << np.arange(_SIGNATURE_BITS))
        return pa.ListArray.from_arrays(
            np.arange(0, len(signatures) + 1, n_signatures, dtype=np.int32), signatures
        )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalize_rows(bucket["vector"].combine_chunks())
        similarities = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarities, -np.inf)
        n_neighbours = min(n, len(unit_vectors) - 1)
        rows = np.repeat(np.arange(len(unit_vectors)), n_neighbours)
        columns = np.argpartition(-similarities, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        arrays = [
            bucket["word"].take(rows),
            bucket["word"].take(columns),
            similarities[rows, columns],
        ]
        return pa.table(arrays, ["word", "related", "similarity"])

    signature = F.posexplode(
        F.arrow_udf(compute_signatures, "array<bigint>")("vector")
    ).alias("order_no", "signature")
    hashed = checkpointed(vectors.select("word", "vector", signature))
    numbered = with_row_number(hashed, ["order_no"], ["signature", "word"], "position")
    bucketed = numbered.withColumn(
        "cell", integer_divide(F.col("position") - 1, cell_words)
    )
    bucketed = repartition_for_work(bucketed, "order_no", "cell")
    return bucketed.groupBy("order_no", "cell").applyInArrow(
        search_bucket, _NEIGHBOURS_SCHEMA
    )


def _l2_normalize_rows(column: pa.Array) -> np.ndarray:
    matrix = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
