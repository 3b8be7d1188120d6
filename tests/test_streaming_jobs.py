"""Streaming jobs on made-up landing files: a continuous run returns at once and can be stopped."""

from __future__ import annotations

import os
import tempfile

from collospark.streaming import jobs
from tests.corpus import GOLDEN_UNIGRAMS, golden, record_lines


def test_continuous_run_returns_and_counts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    record_lines(spark, GOLDEN_UNIGRAMS).write.parquet(os.path.join(landing, "part-1"))
    _, _, stop = golden(spark)
    trigger = jobs.Trigger(processing_time="1 second")
    uni = jobs.record_stream(spark, os.path.join(landing, "*"), trigger)
    log = jobs.decade_totals_stream(uni, stop, os.path.join(root, "totals"), os.path.join(root, "ckpt"), trigger)
    running = [q for q in spark.streams.active if q.name == "collospark-decade-totals"]
    assert len(running) == 1
    try:
        running[0].processAllAvailable()
    finally:
        running[0].stop()
    assert sorted(map(tuple, log.read().collect())) == [(199, 100), (200, 40)]


def test_first_deliveries_keep_no_state_per_line(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    line = "tea\t1991\t5\t1\t1"
    _, big, _ = golden(spark)
    big.limit(0).write.parquet(f"{root}/big/1")
    for part, ids in (("1", [7, 8]), ("2", [3, 4])):
        record_lines(spark, [line, line], ids[0]).write.parquet(f"{root}/uni/{part}")
        uni, none = (jobs.record_stream(spark, f"{root}/{name}/*") for name in ("uni", "big"))
        log = jobs.first_deliveries_stream(uni, none, f"{root}/first", f"{root}/ckpt")
        assert [r.rec_id for r in log.read().collect()] == [ids[0]]
    assert not os.path.exists(f"{root}/ckpt/state")
