"""An exact self-join of texts by the Jaccard similarity of their word shingles, and the groups that it forms.

1. Texts with the same set become one class, named by its least id.
2. A class with too many shingles that no other has cannot have a partner. In a typical corpus that is
   most of them, and only the rest are stored with their shingles.
3. The size-aware search of `set_signatures` proposes candidates among those.
4. Each candidate is checked on its whole sets.

Nothing is sampled or capped, and no link is lost. Only counts and a bounded histogram are collected.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm import set_signatures
from wordtide.llm.components import connected_components
from wordtide.llm.frames import (
    split_by_bloom_filter,
    materialize,
    sanitize_text,
    with_struct_fields,
    anti_join_keys,
)
from wordtide.llm.set_signatures import (
    meets_jaccard_threshold,
    find_multi_group_buckets,
    scan_buckets,
)
from wordtide.llm.shingles import count_unshared_shingles, shingle_set
from wordtide.operators.joins import skew_join

_FINGERPRINT_COLUMNS = ["owner", "check"]


class JaccardJoin:
    """Texts link if the Jaccard similarity of their sets of `width`-word shingles is at least `threshold`.

    `shingles` defines the sets, of whole texts of any length. A similarity of exactly the threshold links.
    Null and wordless texts link with nothing. `key` is a whole number that identifies a document: repeated
    rows get the same result, and different texts whose least key is the same count as linked. A row with a
    null key belongs to the class of an equal text that has one, or else to none. No rows give no rows.

    Sets of up to `boundary` shingles enumerate subsets of `subset_size` tokens; by default the boundary is
    chosen by cost. These and `block_size` decide how work is divided and never change the result.
    `docs` is read three times and never shuffled, so it should be a scan or be checkpointed.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        key: str = "doc_id",
        text: str = "text",
        subset_size: int = 2,
        boundary: int | None = None,
        block_size: int = 256,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and up to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_size = block_size
        texts = docs.select(
            F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
        )
        self._documents = materialize(
            with_struct_fields(texts, shingle_set(F.col("text"), width)).drop("text")
        )
        self._classes = materialize(
            self._documents.filter(F.col("size") > 0)
            .groupBy(*_FINGERPRINT_COLUMNS, "size")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("n_rows"))
            .filter(F.col("id").isNotNull())
        )
        self._sets = materialize(self._sets_with_hope(texts, width))

        # Different sets that link share at least t / (1 - t) tokens, so no larger subset can be required.
        if self._threshold < 1:
            subset_size = min(
                subset_size, math.ceil(self._threshold / (1 - self._threshold))
            )
        prefixed = materialize(
            set_signatures.prefixes(self._sets, self._threshold, subset_size)
        )
        self.boundary = (
            set_signatures.choose_size_boundary(prefixed, subset_size)
            if boundary is None
            else boundary
        )
        self._postings = set_signatures.build_postings(
            prefixed, self._threshold, subset_size, self.boundary
        )

    def members(self) -> DataFrame:
        """For every row: `doc_id`, `n_shingles` and `class_id`, the least id with the same non-empty set."""
        return self._label_documents(
            self._classes.withColumn("label", F.col("id")), "class_id"
        )

    def links(self) -> DataFrame:
        """Every link between classes: `a` < `b`, `n_shared` and `similarity`. `members` names their documents.

        A group of near copies has quadratically many links. Use `components` if only the groups matter.
        """
        apart = self._postings.withColumn("group", F.col("id"))
        return self._verified(
            self._scan(apart, materialize(find_multi_group_buckets(apart)))
        )

    def link_counts(self) -> DataFrame:
        """The `members` with `n_links`: how many other rows each links with, its own copies included."""
        links = materialize(self.links().select("a", "b"))
        sizes = self._classes.select(F.col("id").alias("b"), "n_rows")
        linked = skew_join(
            links.union(links.select("b", "a")), sizes, ["b"], ["a"], "inner"
        ).select("a", "n_rows")
        counts = linked.union(sizes.select("b", F.col("n_rows") - 1)).groupBy(
            F.col("a").alias("class_id")
        )
        totals = materialize(
            counts.agg(F.sum("n_rows").alias("n_links")).filter(F.col("n_links") > 0)
        )
        return skew_join(
            materialize(self.members()), totals, ["class_id"], ["doc_id"]
        ).fillna({"n_links": 0})

    def components(self) -> DataFrame:
        """For every row: `doc_id`, `n_shingles` and `component_id`, the least id that it reaches by links.

        Each bucket first compares one leader with its other members, which connects most of a group of
        near copies in linear work. Only members that are still in different components are then compared
        with each other. While that would be much work, and further leaders cut it down, they go first.
        """
        remaining = self._postings
        links = None
        previous_work = math.inf
        for attempt in count():
            # The set with the most tokens left is likely the original. If that fails, draw typical members.
            preference = F.xxhash64("id", F.lit(attempt)) if attempt else F.col("reach")
            candidates, remaining = self._follow_leaders(remaining, preference)
            found = materialize(self._verified(candidates))
            links = found if links is None else links.union(found)
            roots = connected_components(links).withColumnRenamed("node", "id")
            grouped = materialize(
                remaining.join(roots, "id", "left").withColumn(
                    "group", F.coalesce("root", "id")
                )
            )
            mixed = materialize(find_multi_group_buckets(grouped))
            n_postings = F.col("n_postings").cast("double")
            work, size = mixed.agg(
                F.sum(n_postings * (n_postings - F.col("n_main"))), F.sum(n_postings)
            ).first()
            if (
                not work
                or work <= 8 * self._block_size * size
                or work > 0.75 * previous_work
            ):
                break
            previous_work = work

        rest = materialize(self._verified(self._scan(grouped, mixed)))
        roots = connected_components(links.union(rest)).withColumnRenamed("node", "id")
        labelled = self._classes.join(roots, "id", "left").withColumn(
            "label", F.coalesce("root", "id")
        )
        return self._label_documents(labelled, "component_id")

    def _sets_with_hope(self, texts: DataFrame, width: int) -> DataFrame:
        """The `id`, `size`, `shingles` and `parity` of the classes that share enough with the rest of the corpus."""
        n_shingles = self._documents.agg(F.sum("size")).first()[0] or 0
        n_shared = F.col("size") - F.coalesce("n_unshared", F.lit(0))
        shares_enough = (
            self._threshold.denominator * n_shared
            >= self._threshold.numerator * F.col("size")
        )
        # Should two classes ever have the same owner number, its count proves nothing about either.
        is_ambiguous = F.count("*").over(Window.partitionBy("owner")) > 1
        hopeful = materialize(
            self._classes.join(
                count_unshared_shingles(texts, width, n_shingles), "owner", "left"
            )
            .withColumn("has_hope", shares_enough | is_ambiguous)
            .filter("has_hope")
            .select(*_FINGERPRINT_COLUMNS, "id")
        )
        likely, _ = split_by_bloom_filter(texts, F.col("doc_id"), hopeful.select("id"))
        sets = with_struct_fields(
            likely, shingle_set(F.col("text"), width, with_shingles=True)
        ).drop("doc_id", "text")
        return (
            sets.dropDuplicates(_FINGERPRINT_COLUMNS)
            .join(hopeful, _FINGERPRINT_COLUMNS)
            .drop(*_FINGERPRINT_COLUMNS)
        )

    def _follow_leaders(
        self, postings: DataFrame, preference: Column
    ) -> tuple[DataFrame, DataFrame]:
        """The candidates that each bucket's leader forms, and the postings that still have others to meet."""
        leader = F.max(
            F.struct("probes", preference.alias("preference"), "id", "size", "reach")
        )
        leaders = materialize(
            postings.groupBy("bucket")
            .agg(leader.alias("leader"), F.count("*").alias("n_members"))
            .filter((F.col("n_members") > 1) & F.col("leader.probes"))
        )
        followers = materialize(
            skew_join(postings, leaders, ["bucket"], ["id"], "inner").filter(
                "id != leader.id"
            )
        )
        in_reach = meets_jaccard_threshold(
            self._threshold,
            F.col("size"),
            F.col("leader.size"),
            F.least("reach", "leader.reach"),
        )
        candidates = followers.filter(in_reach).select(
            F.col("leader.id").alias("a"), F.col("id").alias("b")
        )
        return candidates, followers.filter(F.col("n_members") > 2).select(
            postings.columns
        )

    def _scan(self, grouped: DataFrame, mixed: DataFrame) -> DataFrame:
        return scan_buckets(
            grouped, mixed, self._sets, self._threshold, self._block_size
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = materialize(candidates.distinct())
        left, right = (
            self._sets.select(
                F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")
            )
            for side in "ab"
        )
        with_sets = skew_join(
            skew_join(pairs, right, ["b"], ["a"], "inner"),
            left,
            ["a"],
            ["b"],
            "inner",
            like=pairs,
        )
        size_a = F.size("shingles_a").cast("long")
        size_b = F.size("shingles_b").cast("long")
        # As a generator's output, the intersection is not pushed into the join and computed twice.
        n_shared = F.explode(
            F.array(F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long"))
        )
        return (
            with_sets.withColumn("n_shared", n_shared)
            .filter(
                meets_jaccard_threshold(
                    self._threshold, size_a, size_b, F.col("n_shared")
                )
            )
            .withColumn(
                "similarity", F.col("n_shared") / (size_a + size_b - F.col("n_shared"))
            )
            .select("a", "b", "n_shared", "similarity")
        )

    def _label_documents(self, classes: DataFrame, name: str) -> DataFrame:
        shared = classes.filter((F.col("n_rows") > 1) | (F.col("label") != F.col("id")))
        labelled = skew_join(
            self._documents,
            materialize(shared.select(*_FINGERPRINT_COLUMNS, "label")),
            _FINGERPRINT_COLUMNS,
            ["doc_id"],
        )
        return labelled.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("label", "doc_id").alias(name),
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the least `key` of each component of the `JaccardJoin`, with all its columns.

    Wordless texts and rows with a null key stay, and rows with the same key stay or go together.
    """
    components = JaccardJoin(docs, width, threshold, key, text).components()
    dropped = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return anti_join_keys(docs, F.col(key).cast("long"), dropped)
