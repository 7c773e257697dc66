"""Apply user-defined functions to the rows of each sliding window, in arrival order."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.functions.clock import align_down, interval_end
from wordtide.operators.sliding import SlidingWindow
from wordtide.session import repartition_for_work

WindowFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]
STRETCH_COLUMNS = (
    "n_rows BIGINT, stretch_rows BIGINT, first_seq BIGINT, last_seq BIGINT"
)
_RESULTS_PER_BATCH = 10_000
_WINDOWS_PER_SERIES = 12
_SERIES_BYTES_IN_MEMORY = 128 << 20
_PANE = "_pane_end_s"


def apply_window_function(
    events: DataFrame, window: SlidingWindow, func: WindowFunction, columns: str
) -> DataFrame:
    """Apply `func` to each non-empty window and return the rows it yields.

    `func` receives all events in the window in seq order, as a lazy iterator of Arrow batches, so a window
    need not fit in memory. Each window still runs in a single task; for order-independent logic,
    aggregating over `sliding.assign_rows_to_windows` parallelizes better.

    Overlapping windows are partitioned into short series of consecutive windows, so an event is shuffled and
    sorted once per series that contains it, not once per window.

    Output columns: window_end_s, `columns`.
    """
    schema = StructType.fromDDL(f"window_end_s BIGINT, {columns}")
    arrow_schema = to_arrow_schema(schema)
    overlap_s = window.length_s - window.slide_s
    series_s = window.slide_s * (_WINDOWS_PER_SERIES if overlap_s else 1)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for first_end_s, keyed_batches in groupby(
            _split_batches_by_series(batches), itemgetter(0)
        ):
            window_ends = range(first_end_s, first_end_s + series_s, window.slide_s)
            for end_s, window_batches in _iter_series_windows(
                map(itemgetter(1), keyed_batches), window_ends, overlap_s
            ):
                yield from ((end_s, *row) for row in func(window_batches))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_results(batches), _RESULTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    pane_end = interval_end("ts", window.slide_s)
    # A series is keyed by the end of its first window until a task splits it into individual windows.
    series_keys = F.sequence(
        align_down(pane_end, series_s),
        align_down(pane_end + overlap_s, series_s),
        F.lit(series_s),
    )
    exploded = events.withColumn("window_end_s", F.explode(series_keys))
    partitioned = repartition_for_work(exploded, "window_end_s", fan_out=window.n_panes)
    return (
        partitioned.sortWithinPartitions("window_end_s", "seq")
        .withColumn(_PANE, pane_end)
        .mapInArrow(process_partition, schema)
    )


def longest_unrepeated_stretch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a window's row count and its longest run of rows without a duplicate word, as `STRETCH_COLUMNS`.

    Ties resolve to the earliest run.
    """
    current_run = deque()
    words_in_run = set()
    n_rows = 0
    longest_run = (0, 0, 0)
    for batch in batches:
        n_rows += len(batch)
        for seq, word in zip(
            batch["seq"].to_numpy().tolist(),
            batch["word"].to_numpy(zero_copy_only=False),
        ):
            while word in words_in_run:
                words_in_run.remove(current_run.popleft()[1])
            current_run.append((seq, word))
            words_in_run.add(word)
            if len(current_run) > longest_run[0]:
                longest_run = len(current_run), current_run[0][0], seq
    yield n_rows, *longest_run


def _split_batches_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        series_keys, offsets = np.unique(
            batch["window_end_s"].to_numpy(), return_index=True
        )
        for series_key, (start, stop) in zip(
            series_keys.tolist(), pairwise([*offsets, len(batch)])
        ):
            yield series_key, batch[start:stop]


def _iter_series_windows(
    batches: Iterator[pa.RecordBatch], window_ends: range, overlap_s: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield the end time and record batches of each non-empty window in a series.

    The series is read once into a compressed buffer, which spills to disk only if it exceeds the memory limit.
    """

    def build_window_mask(batch: pa.RecordBatch, end_s: int) -> np.ndarray:
        pane_ends = batch[_PANE].to_numpy()
        return (pane_ends >= end_s - overlap_s) & (pane_ends <= end_s)

    def iter_window_batches(
        source_batches: Iterator[pa.RecordBatch], end_s: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in source_batches:
            rows = batch.drop_columns(_PANE).filter(build_window_mask(batch, end_s))
            field_index = rows.schema.get_field_index("window_end_s")
            yield rows.set_column(
                field_index, rows.field(field_index), pa.repeat(end_s, len(rows))
            )

    first_batch = next(batches)
    batch_indices_by_window = defaultdict(list)
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(_SERIES_BYTES_IN_MEMORY) as buffer:
        with pa.ipc.new_file(
            buffer, first_batch.schema, options=write_options
        ) as writer:
            for batch_index, batch in enumerate(chain([first_batch], batches)):
                writer.write_batch(batch)
                for end_s in window_ends:
                    if build_window_mask(batch, end_s).any():
                        batch_indices_by_window[end_s].append(batch_index)
        reader = pa.ipc.open_file(
            buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        for end_s, batch_indices in sorted(batch_indices_by_window.items()):
            yield end_s, iter_window_batches(
                map(reader.get_batch, batch_indices), end_s
            )
