"""Redirect chain resolution for stored fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.urls import MAX_REDIRECTS
from wordtide.operators.joins import skew_join
from wordtide.storage import checkpointed


def resolve_redirects(fetches: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Resolve redirects using each stored URL's latest fetch, returning (url, outcome, final_url, hops).

    The outcome is 'resolved', 'dead_end' if a target URL was never stored, or 'too_many' if the chain
    exceeds `max_hops`, as in a redirect loop. Each iteration joins every unresolved path to the path
    starting at its endpoint (pointer jumping), so lengths double and 20 hops take five iterations.
    Only redirecting URLs take part in the iterations.
    """
    target = F.when(F.col("http_status").between(300, 399), F.col("redirect_to"))
    url_targets = checkpointed(
        fetches.groupBy("url").agg(F.max_by(target, "fetch_id").alias("final_url"))
    )
    is_redirect = F.col("final_url").isNotNull()

    target_outcomes = url_targets.select(
        F.col("url").alias("final_url"),
        F.when(is_redirect, "too_many").otherwise("resolved").alias("outcome"),
    )
    first_hops = skew_join(
        url_targets.filter(is_redirect), target_outcomes, ["final_url"], ["url"]
    ).fillna({"outcome": "dead_end"})
    paths = checkpointed(first_hops.withColumn("hops", F.lit(1).cast("bigint")))

    is_unresolved = F.col("outcome") == "too_many"
    for _ in range((max_hops - 1).bit_length()):
        if paths.filter(is_unresolved).isEmpty():
            break
        next_paths = paths.select(
            F.col("url").alias("final_url"),
            F.struct("outcome", "final_url", "hops").alias("rest"),
        )
        extended_paths = skew_join(
            paths.filter(is_unresolved), next_paths, ["final_url"], ["url"], "inner"
        ).select(
            "url",
            "rest.outcome",
            "rest.final_url",
            (F.col("hops") + F.col("rest.hops")).alias("hops"),
        )
        paths = checkpointed(paths.filter(~is_unresolved).unionByName(extended_paths))

    is_complete = ~is_unresolved & (F.col("hops") <= max_hops)
    redirected_urls = paths.select(
        "url",
        F.when(is_complete, F.col("outcome")).otherwise("too_many").alias("outcome"),
        *[
            F.when(is_complete, F.col(name)).alias(name)
            for name in ("final_url", "hops")
        ],
    )
    direct_urls = url_targets.filter(~is_redirect).select(
        "url",
        F.lit("resolved").alias("outcome"),
        F.col("url").alias("final_url"),
        F.lit(0).alias("hops"),
    )
    return redirected_urls.unionByName(direct_urls)
