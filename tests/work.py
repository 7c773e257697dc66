"""Test helper for counting the rows a job reads."""

from contextlib import contextmanager

from wordtide.storage import checkpointed_for_now


class ReadCounter:
    """Counts rows read from instrumented DataFrames. A row is counted again each time it is scanned."""

    def __init__(self, spark):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def n_rows(self):
        return self._total.value

    def watch(self, df):
        accumulator = self._total

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    @contextmanager
    def checkpointed_for_now(self, df):
        with checkpointed_for_now(df) as checkpointed_df:
            yield self.watch(checkpointed_df)
