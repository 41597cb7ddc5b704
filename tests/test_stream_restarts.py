"""Streams stopped between batches end with the same result as those that run through. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tierlake.streaming import jobs


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


@pytest.mark.parametrize("stops", [False, True])
def test_watermark_survives_restarts(spark, scratch, stops):
    batches = [[at(1, 3), at(1, 20), at(1, 1)], [at(1, 17), at(1, 18), at(2, 9)], [], [at(1, 23), at(2, 7), None, at(2, 6)]]
    os.mkdir(f"{scratch}/feed")
    source = jobs.stream_table(spark, f"{scratch}/feed", "transaction_date timestamp, amount decimal(12,2)", max_files=1)

    def drain():
        jobs.run_until_drained(jobs.start_watermarked_totals(source, f"{scratch}/log", f"{scratch}/checkpoint"))

    for rows in batches:
        frame = spark.createDataFrame([(t, Decimal("1.50")) for t in rows], "transaction_date timestamp, amount decimal(12,2)")
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if stops:
            drain()
    drain()
    got = {(r.window_start.day, r.window_start.hour): (r.transactions, r.amount)
           for r in jobs.hourly_totals(spark, f"{scratch}/log").collect()}
    # 17:00 on day 1 ends at the second batch's watermark of 18:00; the last batch's is 07:00 on day 2.
    one = (1, Decimal("1.50"))
    assert got == {(1, 3): one, (1, 20): one, (1, 1): one, (1, 18): one, (2, 9): one, (2, 7): one}


def test_running_stream_reads_its_log_only_at_the_start(spark, scratch, monkeypatch):
    reads = []
    read = jobs.read_if_there
    monkeypatch.setattr(jobs, "read_if_there", lambda spark, schema, path: reads.append(path) or read(spark, schema, path))
    schema = "transaction_date timestamp, amount decimal(12,2)"
    os.mkdir(f"{scratch}/feed")
    # No rows, no time, then rows that the watermark has passed in a batch of their own, and one that it hasn't.
    for rows in ([], [None], [at(3, 1)], [at(1, 1), at(1, 2)], [None], [at(1, 5), at(3, 0)]):
        frame = spark.createDataFrame([(t, Decimal("1.50")) for t in rows], schema)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    source = jobs.stream_table(spark, f"{scratch}/feed", schema, max_files=1)
    jobs.run_until_drained(jobs.start_watermarked_totals(source, f"{scratch}/log", f"{scratch}/checkpoint"))
    assert reads == [f"{scratch}/log"]
    assert {r.window_start for r in jobs.hourly_totals(spark, f"{scratch}/log").collect()} == {at(3, 1), at(3, 0)}


def test_records_are_written_once_for_any_batches(spark, scratch):
    schema = "user_id long, transaction_id long, transaction_date timestamp, transaction_day date, amount decimal(12,2)"
    rows = [(u, i, at(d, 1), dt.date(2026, 3, d), a and Decimal(a)) for i, (u, d, a) in enumerate(
        [(1, 2, 6), (1, 2, 5), (1, 1, 9), (2, 2, 9), (3, 2, 9), (1, 3, None), (1, 3, 7)])]
    archive = spark.createDataFrame([(1, 0, at(1, 1), dt.date(2026, 3, 1), Decimal(5)), (1, 0, None, None, None),
                                     (3, 0, at(1, 1), dt.date(2026, 3, 1), None)], schema)
    os.mkdir(f"{scratch}/feed")
    source = jobs.stream_table(spark, f"{scratch}/feed", schema, max_files=1)
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if row[1] in (1, 4, 6):
            # Restarts see what the archive held at the first start, whatever it holds by now.
            jobs.run_until_drained(jobs.start_record_purchases(
                source, archive if row[1] == 1 else archive.limit(0), f"{scratch}/out", f"{scratch}/checkpoint", f"{scratch}/known"))
    got = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.transaction_id, r.archived_max) for r in got.collect()) == [(0, 5), (6, 5)]
