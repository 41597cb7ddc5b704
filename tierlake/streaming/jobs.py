"""Structured Streaming jobs over the hot tier.

All jobs keep their progress in a checkpoint folder under the session's
work root, and write through sinks that make a replayed micro-batch harmless,
so a job stopped at any point and restarted with the same checkpoint ends
with every input row applied exactly once:

- the Parquet file sink commits each batch's files in its own log;
- ``foreachBatch`` writers overwrite a folder named after the batch id, so a
  replay of batch *n* replaces what the first attempt wrote.

Results whose value is independent of batch boundaries (a maximum, a sum of
disjoint batches) are combined when read, which keeps each micro-batch's work
proportional to its own rows, never to the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.plans.kv import KV_COLUMNS, UPDATE_COLUMNS, WRITE_ORDER, as_table_rows
from tierlake.operators.upsert import settle_batch, upsert
from tierlake.plans.tables import HOT_TRANSACTION_COLUMNS, hot, lake
from tierlake.session import new_path
from tierlake.sources.files import read_if_there

AMOUNT_SUM = "decimal(22,2)"
# Default trigger: process everything available, then stop. Pass for example
# {"processingTime": "1 minute"} to keep a query running.
DRAIN = {"availableNow": True}


def stream_table(spark: SparkSession, folder: str, schema, table: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """The Parquet files of ``folder``, or of ``table`` in it, read as a stream.

    New files landing there are picked up by later micro-batches;
    ``max_files`` caps the files taken per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if table:
        # As a pattern the path may be a single file, which a stream refuses otherwise, or a folder of files.
        folder = f"{folder.rstrip('/')}/{table}.parque[t]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing batch *n* to ``out/batch=n``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


# ---------------------------------------------------------------- key-value upserts


def start_kv_upsert(updates: DataFrame, changes: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Settle each micro-batch of key-value writes and log the winners per batch.

    NULL keys are rejected. The log holds, per batch, one row per key: the
    batch's winning write.
    """
    settled = updates.select(*UPDATE_COLUMNS).where(F.col("k").isNotNull())
    return (
        settled.writeStream.foreachBatch(
            lambda df, n: batch_folder_writer(changes)(settle_batch(df, ["k"], WRITE_ORDER), n)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def kv_table_with_changes(spark: SparkSession, table: DataFrame, changes: str) -> DataFrame:
    """The table with the logged writes applied: per key the winning write
    across all batches replaces the stored row whole."""
    logged = read_if_there(spark, "k string, v bigint, w string, written_at timestamp, ttl_seconds int", changes)
    winners = settle_batch(logged.select(*UPDATE_COLUMNS), ["k"], WRITE_ORDER)
    return upsert(table.select(*KV_COLUMNS), as_table_rows(winners), ["k"])


def compact_kv_log(spark: SparkSession, table: DataFrame, changes: str, out: str) -> DataFrame:
    """Fold the change log into the table and write it as a new version at ``out``.

    Reads of :func:`kv_table_with_changes` get slower as the log grows; a
    compacted version becomes the table of later reads, and a stream can keep
    logging to a fresh change folder from then on. ``out`` must be new; the
    earlier version and the log are left as they are.
    """
    kv_table_with_changes(spark, table, changes).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def stream_kv_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Apply the stream of key-value writes to the table; return the table after it."""
    work = work or new_path(spark, "kv_stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/kv_updates.parquet").schema
    source = stream_table(spark, data_dir, schema, table="kv_updates")
    query = start_kv_upsert(source, f"{work}/changes", f"{work}/checkpoint")
    run_until_drained(query)
    return kv_table_with_changes(spark, hot(spark, data_dir, "kv_store"), f"{work}/changes")


# ---------------------------------------------------------------- completed-row offload


def start_offload_completed(rows: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append rows with status exactly 'completed' to ``out``, partitioned by day."""
    return (
        rows.where(F.col("status") == F.lit("completed"))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("transaction_day")
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def stream_offload_completed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream completed hot transactions into day partitions of the lake, exactly once."""
    work = work or new_path(spark, "completed_stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/user_transactions.parquet").schema
    source = stream_table(spark, data_dir, schema, table="user_transactions")
    run_until_drained(start_offload_completed(source, f"{work}/lake",
                                              f"{work}/checkpoint"))
    return read_if_there(spark, schema, f"{work}/lake").select(*HOT_TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- hourly totals


def on_time_rows(rows: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Rows with their hourly window, keeping those written before the window's
    end plus ``lateness``; later rows are dropped."""
    w = rows.withColumn("window", F.window("transaction_date", "1 hour"))
    return w.where(F.col("written_at") < F.col("window.end") + F.expr(f"INTERVAL {lateness}"))


def _window_sums(rows: DataFrame, *more: Column) -> DataFrame:
    """Count, amount and ``more`` aggregates per ``window``."""
    sums = rows.groupBy("window").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_SUM).alias("amount"), *more,
    )
    return sums.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       *sums.columns[1:])


def start_hourly_totals(rows: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours",
                        trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, hourly counts and amounts of the on-time rows.

    Each batch's partial totals go to the log under its batch id; the totals
    of a window are the sum over batches. The lateness rule is a property of
    each row (its write time against its window), so the result does not
    depend on how rows are cut into batches.
    """
    partial = on_time_rows(rows, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        _window_sums(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        partial.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals per window summed over all logged batches; none before the first batch."""
    logged = read_if_there(
        spark, "window_start timestamp, window_end timestamp, transactions bigint, amount decimal(22,2)", out)
    return logged.groupBy("window_start", "window_end").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("amount").cast(AMOUNT_SUM).alias("amount"),
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hourly transaction counts and amounts from the stream, two hours' lateness allowed."""
    work = work or new_path(spark, "hourly_stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/user_transactions.parquet").schema
    source = stream_table(spark, data_dir, schema, table="user_transactions")
    run_until_drained(start_hourly_totals(source, f"{work}/totals",
                                          f"{work}/checkpoint"))
    return hourly_totals(spark, f"{work}/totals")


# ---------------------------------------------------------------- hourly totals behind a watermark


def land_by_day(rows: DataFrame, day: Column, folder: str) -> int:
    """Write a table as the feed that it once was: one file per ``day``, in order, so that a stream takes a day at a time
    with ``max_files=1``. Returns the number of days."""
    rows = rows.withColumn("__day", day)
    # One row per calendar day. File sources read files by their time of writing, so days are written in turn.
    days = sorted(r[0] for r in rows.select("__day").distinct().collect())
    for d in days:
        rows.where(F.col("__day") == F.lit(d)).drop("__day").repartition(1).write.mode("append").parquet(folder)
    return len(days)


def start_watermarked_totals(rows: DataFrame, out: str, checkpoint: str, delay: str = "2 hours",
                             trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, hourly counts and amounts of the rows whose window the watermark has not passed.

    A batch's watermark is the latest ``transaction_date`` of all earlier batches less ``delay``; the first has none. It
    stays fixed within a batch, and a row is dropped when its window ends at or before it. Each batch logs its totals and
    each window's latest time under its batch id. So the watermark comes from the log: it survives restarts, and a
    replayed batch sees the same one. (Dropped rows are older than the watermark, so they can't move it.) A running
    query learns it from the rows as it writes them, and reads the log only when it starts.
    """
    spark = rows.sparkSession
    latest: dict[int, int | None] = {}  # up to and with a batch, in microseconds

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id - 1 not in latest:
            logged = read_if_there(spark, "latest bigint, batch int", out).where(F.col("batch") < batch_id)
            latest[batch_id - 1] = logged.agg(F.max("latest")).first()[0]
        before = latest.pop(batch_id - 1)
        windows = batch.withColumn("window", F.window("transaction_date", "1 hour"))
        if before is not None:
            windows = windows.where(F.col("window.end") > F.timestamp_micros(F.lit(before)) - F.expr(f"INTERVAL {delay}"))
        newest = F.max(F.unix_micros("transaction_date")).alias("latest")
        written = Observation()
        sums = _window_sums(windows, newest).coalesce(1).observe(written, F.max("latest").alias("latest"))
        sums.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        latest[batch_id] = max((t for t in (before, written.get["latest"]) if t is not None), default=None)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def stream_hourly_totals_watermarked(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hourly transaction counts and amounts from the stream of writes, a day at a time, behind a watermark of two hours."""
    work = work or new_path(spark, "watermarked_stream")
    table = hot(spark, data_dir, "user_transactions")
    written_day = F.date_from_unix_date(F.floor(F.unix_micros("written_at") / F.lit(86_400_000_000)).cast("int"))
    if land_by_day(table.select("transaction_date", "amount", "written_at"), written_day, f"{work}/feed"):
        source = stream_table(spark, f"{work}/feed", "transaction_date timestamp, amount decimal(12,2)", max_files=1)
        run_until_drained(start_watermarked_totals(source, f"{work}/log", f"{work}/checkpoint"))
    return hourly_totals(spark, f"{work}/log")


# ---------------------------------------------------------------- record purchases


def start_record_purchases(rows: DataFrame, archived: DataFrame, out: str, checkpoint: str, known: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write each streamed purchase that is larger than all that its user has in ``archived`` to ``out``, exactly once.

    Only rows of days after the archive's last are new. Every user's largest archived amount is worked out once and
    kept at ``known``; a restart with the same path goes on from it, so it gives the same answers. The stream joins that
    small table, and the file sink commits each batch's files in its own log.
    """
    spark = rows.sparkSession
    largest = archived.where(F.col("amount").isNotNull()).groupBy("user_id").agg(F.max("amount").alias("archived_max"))
    last = archived.agg(F.max("transaction_day").alias("last_day"))
    for name, table in (("largest", largest), ("last", last)):
        # Kept whole by an earlier start, or written anew.
        table.write.mode("ignore").parquet(f"{known}/{name}")
    last_day = spark.read.parquet(f"{known}/last").first()["last_day"]
    new = rows if last_day is None else rows.where(F.col("transaction_day") > F.lit(last_day))
    records = new.join(spark.read.parquet(f"{known}/largest"), "user_id").where(F.col("amount") > F.col("archived_max"))
    return (
        records.select(*RECORD_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


RECORD_COLUMNS = ["user_id", "transaction_id", "transaction_date", "amount", "archived_max"]


def stream_record_purchases(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Flag new purchases that are larger than anything in their user's archived history, as hot rows stream in."""
    work = work or new_path(spark, "record_stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/user_transactions.parquet").schema
    source = stream_table(spark, data_dir, schema, table="user_transactions")
    run_until_drained(start_record_purchases(source, lake(spark, data_dir, "archived_transactions"), f"{work}/records",
                                             f"{work}/checkpoint", f"{work}/known"))
    return read_if_there(spark, "user_id bigint, transaction_id bigint, transaction_date timestamp, amount decimal(12,2), "
                                "archived_max decimal(12,2)", f"{work}/records").select(*RECORD_COLUMNS)


# Result SQL: plain-SQL statements of what the jobs above return once the
# stream is drained, over the tables registered under their own names.
STREAM_OFFLOAD_COMPLETED_SQL = "SELECT * FROM user_transactions WHERE status = 'completed'"

STREAM_HOURLY_TOTALS_SQL = """
WITH w AS (
  SELECT to_timestamp(floor(epoch(transaction_date) / 3600) * 3600) AS window_start, amount, written_at
  FROM user_transactions WHERE transaction_date IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transactions,
       coalesce(sum(amount), 0) AS amount
FROM w WHERE written_at < window_start + INTERVAL 3 HOUR
GROUP BY window_start
"""

# A day of writes is a batch. Its watermark is the latest transaction of all earlier days, less two hours.
STREAM_HOURLY_TOTALS_WATERMARKED_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS batch, amount, transaction_date,
                  to_timestamp(floor(epoch(transaction_date) / 3600) * 3600) AS window_start FROM user_transactions),
b AS (SELECT batch, max(max(transaction_date)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 2 HOUR AS watermark FROM t GROUP BY batch)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transactions, coalesce(sum(amount), 0) AS amount
FROM t JOIN b USING (batch) WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark
GROUP BY window_start
"""

STREAM_RECORD_PURCHASES_SQL = """
WITH m AS (SELECT user_id, max(amount) AS archived_max FROM archived_transactions GROUP BY user_id)
SELECT t.user_id, t.transaction_id, t.transaction_date, t.amount, m.archived_max
FROM user_transactions t JOIN m ON m.user_id = t.user_id AND t.amount > m.archived_max
WHERE t.transaction_day > (SELECT max(transaction_day) FROM archived_transactions)
"""
