"""The command line lists the jobs and runs one into a new Parquet path."""

from __future__ import annotations

from tests.conftest import as_multiset
from tierlake.cli import available_jobs, main
from tierlake.plans import reads


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("daily_tier_totals", "offload_restart", "stream_kv_upsert", "key_filter"):
        assert name in jobs


def test_run_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/key_filter"
    # The command builds its session with getOrCreate, so it shares this one;
    # put back the settings it applies.
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        assert main(["run", "key_filter", sf001, "--out", out]) == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(reads.key_filter(spark, sf001).collect())
