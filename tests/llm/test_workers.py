"""Tests for peak memory usage and memory release in Python workers."""

import os
import subprocess
import tracemalloc

import pyarrow as pa
import pytest

from freightstar.llm.terms import distinct_terms
from freightstar.llm.workers import make_batched_udf, map_batches, split_batch
from tests.llm.corpus import generate_text

MB = 1 << 20


@pytest.mark.parametrize("kind", ["batches", "column"])
def test_worker_releases_temporary_arrays_after_task(spark, kind):
    def get_rss_bytes(pid):
        return 1024 * int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)]))

    def allocate_and_measure(_):
        arrays = [pa.repeat(1, MB // 8) for _ in range(100)]
        return pa.array(
            [
                [
                    os.getpid(),
                    get_rss_bytes(os.getpid()),
                    sum(array.nbytes for array in arrays),
                ]
            ]
        )

    def measure_batches(batches):
        return (
            pa.record_batch({"usage": allocate_and_measure(batch)}) for batch in batches
        )

    input_df = spark.range(0, 1, 1, 1)
    if kind == "batches":
        usage_df = map_batches(input_df, measure_batches, "usage array<long>")
    else:
        usage_df = input_df.select(
            make_batched_udf(spark, allocate_and_measure, "array<long>")("id")
        )
    worker_pid, active_rss_bytes, allocated_bytes = usage_df.collect()[0][0]
    assert get_rss_bytes(worker_pid) < active_rss_bytes - allocated_bytes / 2


def test_term_extraction_on_large_batch_has_bounded_peak_memory():
    texts = pa.array([generate_text(1, 300)] * 4000)
    tracemalloc.start()
    try:
        row_count = sum(len(distinct_terms(chunk)) for chunk in split_batch(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_count == len(texts)
    assert peak_bytes < 16 * MB
