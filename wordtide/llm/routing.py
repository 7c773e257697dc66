"""Route (value, owner) pairs to buckets in rows that stay densely packed regardless of the bucket count."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordtide.llm.arrays import pack_by_bucket, slices_by_size, unpack_column

PACKED_SCHEMA = "bucket int, values binary, owners binary"
# A slice of texts has about 300,000 shingles, or roughly ten per packed row at this fan-out.
MAX_FAN_OUT = 1 << 15


@dataclass(frozen=True)
class BucketRouter:
    """Routes unsigned 32-bit values and their 64-bit owners to buckets: call `pack` in tasks, then `delivered`.

    With more than `max_fan_out` buckets, a task would emit barely more than one pair per bucket. Pairs are
    then shuffled to a region of adjacent buckets first and redistributed from there, so each stage has a
    fan-out of about the square root of `n_buckets`. A pair's final bucket is the same in both modes.
    """

    n_buckets: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def schema(self) -> str:
        """The output schema of `pack`."""
        return PACKED_SCHEMA if self._is_direct else f"{PACKED_SCHEMA}, places binary"

    def pack(
        self, buckets: np.ndarray, values: np.ndarray, owners: np.ndarray
    ) -> pa.RecordBatch:
        if self._is_direct:
            return pack_by_bucket(buckets, values=values, owners=owners)
        regions, bucket_offsets = np.divmod(buckets, self._region_size)
        return pack_by_bucket(
            regions,
            values=values,
            owners=owners,
            places=bucket_offsets.astype(np.uint16),
        )

    def delivered(self, packed_df: DataFrame) -> DataFrame:
        """Convert the output of `pack` to `PACKED_SCHEMA` rows, ready to be grouped by their final `bucket`."""
        if self._is_direct:
            return packed_df
        regions_df = packed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        return regions_df.mapInArrow(self._deal_regions, PACKED_SCHEMA)

    @property
    def _is_direct(self) -> bool:
        return self.n_buckets <= self.max_fan_out

    @property
    def _region_size(self) -> int:
        return math.isqrt(self.n_buckets)

    def _deal_regions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = pc.binary_length(batch["places"]).to_numpy()
            for row_slice in slices_by_size(n_bytes):
                regions, values, owners, bucket_offsets = batch[row_slice].columns
                region_starts = np.repeat(
                    regions.to_numpy() * self._region_size,
                    n_bytes[row_slice] // np.uint16().nbytes,
                )
                buckets = region_starts + unpack_column(bucket_offsets, np.uint16)
                yield pack_by_bucket(
                    buckets,
                    values=unpack_column(values, np.uint32),
                    owners=unpack_column(owners, np.int64),
                )
