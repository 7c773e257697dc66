"""One-minute-ahead count forecasts for the most frequent words."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_S, interval_start
from wordtide.operators.ranking import word_counts
from wordtide.operators.sliding import filter_valid_events
from wordtide.operators.ticks import generate_ticks
from wordtide.storage import checkpointed

# Each feature is a moving average of a word's count over the given number of preceding minutes.
_LOOKBACK_MINUTES = {
    "last_1": 1,
    "last_3": 3,
    "last_10": 10,
    "last_30": 30,
    "last_240": 240,
}


def forecast_volumes(
    events: DataFrame, n_words: int = 100, test_minutes: int = 60
) -> DataFrame:
    """Return (word, minute_s, actual, predicted) for the last `test_minutes`, training on the preceding minutes.

    A single linear model, shared by the most frequent words in the training period, estimates a rate from
    moving averages. The prediction is the Poisson median for that rate, which minimises absolute error.
    """
    minute = F.col("minute_s")
    bucketed_events = filter_valid_events(events).withColumn(
        "minute_s", interval_start("ts", MINUTE_S)
    )
    counts = checkpointed(word_counts(bucketed_events, ["minute_s"]))
    first_s, last_s = (
        value or 0 for value in counts.agg(F.min(minute), F.max(minute)).first()
    )
    is_training = minute <= last_s - test_minutes * MINUTE_S

    word_totals = (
        counts.filter(is_training)
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
        .orderBy(F.desc("cnt"), "word")
    )
    time_ranges = word_totals.limit(n_words).select(
        "word",
        F.lit(first_s).cast("bigint").alias("from_s"),
        F.lit(last_s).cast("bigint").alias("to_s"),
        F.lit(MINUTE_S).alias("period_s"),
    )
    word_window = Window.partitionBy("word").orderBy(minute)
    series = checkpointed(
        generate_ticks(time_ranges)
        .select("word", F.col("tick_s").alias("minute_s"))
        .join(counts, ["word", "minute_s"], "left")
        .select("word", minute, F.coalesce("cnt", F.lit(0)).alias("actual"))
        .withColumns(
            {
                name: F.avg("actual").over(word_window.rowsBetween(-lookback, -1))
                for name, lookback in _LOOKBACK_MINUTES.items()
            }
        )
        .dropna()
    )

    examples = VectorAssembler(
        inputCols=list(_LOOKBACK_MINUTES), outputCol="features"
    ).transform(series)
    # Count variance is proportional to the mean, so without weights the most frequent word would dominate the fit.
    training = examples.filter(is_training).withColumn(
        "weight", 1 / (1 + F.greatest(*_LOOKBACK_MINUTES))
    )
    if training.filter(F.col("actual") > 0).isEmpty():
        rates = series.withColumn("rate", F.col("last_10"))
    else:
        regression = LinearRegression(
            labelCol="actual",
            weightCol="weight",
            predictionCol="rate",
            solver="normal",
            regParam=1e-6,
        )
        rates = regression.fit(training).transform(examples)
    return rates.filter(~is_training).select(
        "word", minute, "actual", _poisson_median(F.col("rate")).alias("predicted")
    )


def _poisson_median(rate: Column) -> Column:
    return F.floor(F.greatest(rate, F.lit(0.0)) + 1 / 3).cast("double")
