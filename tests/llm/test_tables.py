"""Intermediate results kept as files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from barflow.llm.tables import kept


def test_rows_of_megabytes_are_written_and_read_a_few_at_a_time(spark):
    """Random bytes, as they don't get smaller when compressed."""
    def large(batches):
        for _ in batches:
            for _ in range(40):
                yield pa.RecordBatch.from_arrays([pa.array([os.urandom(1 << 20)], pa.binary())], names=["data"])

    stored = kept(spark.range(1, numPartitions=1).mapInArrow(large, "data binary"), "large_rows")
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in groups for i in range(m.num_row_groups)]
    assert stored.count() == 40 and max(sizes) < 20 << 20
