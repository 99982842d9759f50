"""Structured Streaming jobs over arriving order-line files.

All jobs read Parquet files of order lines as a stream with a declared schema;
the stream's checkpoint records which files each micro-batch consumed, so a
restart resumes where the last committed batch ended.

- ``ingest_order_lines``: two queries on the same source write typed usable
  lines and quarantined lines through Spark's file sink, whose commit log makes
  each batch land exactly once.
- ``incremental_period_features``: per client and day state appended per batch;
  the clients a batch touches get their period features rebuilt from that
  state, so late lines update their own period.
- ``late_lines_by_period``: a streaming aggregate per period of how many lines
  arrived after the period had ended.

Inside ``foreachBatch`` every attempt of batch ``n`` writes a new version folder
under ``batch-n`` (see ``sources.versions``); readers take, per batch, the
newest committed attempt, so a replayed batch is counted once and nothing is
deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.periods import period_end
from churnlens.operators import lines as line_ops
from churnlens.operators import validation
from churnlens.session import checkpoint_dir, fresh_dir
from churnlens.sources import schemas, versions
from churnlens.sources.readers import InputTables, conform_order_lines
from churnlens.operators.daily import (
    day_deltas,
    merge_days,
    merge_totals,
    periods_from_days,
    state_values,
    with_value_counts,
)

TYPED_COLUMNS = [
    "client_id",
    "date_order",
    "date_invoice",
    "product_id",
    "branch_id",
    "order_channel",
    "sales_net",
    "ingested_at",
]


def order_line_stream(spark: SparkSession, folder: str, file_glob: str = "order_lines*.parquet",
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Order-line files arriving in ``folder`` (matching ``file_glob``) as a stream."""
    return (
        spark.readStream.schema(schemas.ORDER_LINES)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def order_table_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 256 << 20) -> DataFrame:
    """The files of the table ``order_lines.parquet`` in ``data_dir`` as a stream.

    The table may be one file or a folder of files.  Its path is given as a pattern, as a
    stream takes a plain path for a folder.
    """
    return (
        spark.readStream.schema(schemas.ORDER_LINES)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(f"{data_dir.rstrip('/')}/order_lines.parque[t]")
    )


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    versions.write_version(df.withColumn("batch", F.lit(batch_id).cast("long")), _batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Newest committed attempt of every batch under ``root``, as one table."""
    fs_paths = versions.child_folders(spark, root, prefix="batch-")
    paths = [p for p in (versions.latest_version(spark, f) for f in fs_paths) if p]
    return spark.read.parquet(*paths) if paths else None


def read_batch_buckets(spark: SparkSession, root: str, buckets: list[int], upto: int) -> DataFrame:
    """Day state of the given buckets as of batch ``upto``.

    Reads the newest committed snapshot under ``root/compacted`` taken at or
    before ``upto`` and the newest committed attempt of every later batch up to
    ``upto``; only the folders of the given buckets are listed and read.
    """
    wanted = {f"bucket={b}" for b in buckets}

    def bucket_leaves(version: str) -> list[str]:
        return [p for p in versions.child_folders(spark, version, prefix="bucket=") if p.rsplit("/", 1)[-1] in wanted]

    since, leaves = -1, []
    for folder in reversed(versions.child_folders(spark, f"{root}/compacted", prefix="upto-")):
        taken = int(folder.rsplit("-", 1)[-1])
        snapshot = versions.latest_version(spark, folder)
        if snapshot and taken <= upto:
            since, leaves = taken, bucket_leaves(snapshot)
            break
    for folder in versions.child_folders(spark, root, prefix="batch-"):
        batch_no = int(folder.rsplit("-", 1)[-1])
        latest = versions.latest_version(spark, folder)
        if latest and since < batch_no <= upto:
            leaves += bucket_leaves(latest)
    return spark.read.parquet(*leaves)


def _run_to_sink(df: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


def ingest_order_lines(stream: DataFrame, store: str, quarantine: str, checkpoint: str) -> None:
    """Append typed usable lines to ``store``; lines without client, or with a missing
    or unreadable order day, go to ``quarantine`` with their problem."""
    flagged = conform_order_lines(stream).withColumn("problem", validation.line_problem(stream))
    excluded = F.col("problem").isin(*validation.EXCLUDING_PROBLEMS)
    good = line_ops.parse_dates(flagged.where(~excluded | F.col("problem").isNull())).select(*TYPED_COLUMNS)
    _run_to_sink(good, store, f"{checkpoint}/lines")
    _run_to_sink(flagged.where(excluded), quarantine, f"{checkpoint}/quarantine")


FEATURE_COLUMNS = (
    "client_id long, date date, sales_net double, order_time long, n_channels long, n_branches long, "
    "n_products long, n_order long, payment_time long"
)

# Client hash buckets of the per-day state; a batch reads only the buckets of the
# clients it touched, so small batches read a small share of the state.
STATE_BUCKETS = 64


def incremental_period_features(
    stream: DataFrame,
    coded_relationships: DataFrame,
    state: str,
    checkpoint: str,
    period: str = "3mo",
    compact_every: int = 16,
) -> None:
    """Keep per-client period features current as lines arrive.

    Per batch: typed lines with a readable order day join the (static) coded
    relationships; their per-day partial aggregates are appended under
    ``state/days``, partitioned by client hash bucket; the touched clients'
    features are rebuilt from all their day rows (read from the touched buckets
    only) and appended under ``state/features`` with the batch id.  The current
    features of a client are those of the latest batch that touched it.

    Every ``compact_every`` batches the merged day state is written once under
    ``state/compacted``; later batches read that snapshot plus newer deltas, so
    the number of folders a batch reads does not grow with the stream's age.
    """
    days_root, features_root = f"{state}/days", f"{state}/features"
    spark = stream.sparkSession
    bucket = F.pmod(F.xxhash64("client_id"), F.lit(STATE_BUCKETS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = line_ops.parse_dates(conform_order_lines(batch)).where(F.col("date_order").isNotNull())
        joined = line_ops.join_relationships(typed.select(*line_ops.LINE_COLUMNS), coded_relationships)
        deltas = day_deltas(joined).withColumns({"batch": F.lit(batch_id).cast("long"), "bucket": bucket})
        # Clustered by bucket, each bucket folder of the batch gets about one file.
        written = versions.write_version(deltas.repartition("bucket"), _batch_path(days_root, batch_id), partition_by="bucket")
        this_batch = spark.read.schema(deltas.schema).parquet(written)
        # At most STATE_BUCKETS values reach the driver.
        buckets = [r[0] for r in this_batch.select("bucket").distinct().collect()]
        if not buckets:
            # No line of this delivery can be used or has a relationship row.
            return
        all_days = read_batch_buckets(spark, days_root, buckets, batch_id)
        touched = this_batch.select("client_id").distinct()
        own_days = all_days.join(touched, "client_id", "left_semi")
        days = with_value_counts(merge_totals(own_days), state_values(own_days), period)
        _write_batch(periods_from_days(days, period), features_root, batch_id)
        if (batch_id + 1) % compact_every == 0:
            snapshot = merge_days(read_batch_buckets(spark, days_root, list(range(STATE_BUCKETS)), batch_id))
            versions.write_version(
                snapshot.withColumns({"batch": F.lit(batch_id).cast("long"), "bucket": bucket}).repartition("bucket"),
                f"{days_root}/compacted/upto-{batch_id:012d}",
                partition_by="bucket",
            )

    _run_available(stream, handle, checkpoint)


def current_features(spark: SparkSession, state: str) -> DataFrame:
    """Latest features per client: rows from the newest batch that rebuilt the client.

    There are none as long as no line has a relationship row.
    """
    rows = read_batches(spark, f"{state}/features")
    if rows is None:
        return spark.createDataFrame([], FEATURE_COLUMNS)
    latest = rows.groupBy("client_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["client_id", "batch"], "left_semi").drop("batch")


def late_lines_by_period(stream: DataFrame, output: str, checkpoint: str, period: str = "3mo") -> None:
    """Per period: lines, lines that arrived on or after the period's end day, and the
    largest delay in whole days.  The running totals live in the stream's state
    store (one row per period) and the complete table is rewritten per batch."""
    typed = line_ops.parse_dates(stream).where(F.col("date_order").isNotNull())
    end = period_end("date_order", period)
    micros_per_day = 86_400_000_000
    delay = F.unix_micros("ingested_at") - F.unix_date(end).cast("long") * F.lit(micros_per_day)
    late = delay >= 0
    totals = (
        typed.withColumn("date", end)
        .withColumn("late", late)
        .withColumn("delay_days", F.when(late, F.floor(delay / F.lit(micros_per_day))))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("late"), 1)).alias("n_late"),
            F.max("delay_days").cast("long").alias("max_delay_days"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, output, batch_id)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_batch(spark: SparkSession, output: str) -> DataFrame:
    """The complete table written by the newest batch of ``late_lines_by_period``."""
    folders = versions.child_folders(spark, output, prefix="batch-")
    return spark.read.parquet(versions.require_latest(spark, folders[-1])).drop("batch")


# Runnable jobs over a folder of input tables: the folder's order lines are
# streamed as the arriving files, each job is run and then restarted once from
# its checkpoint, and the final stored result is returned.


def _stream_of(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return order_table_stream(spark, data_dir)


def stream_order_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines ingested from a stream, unusable lines quarantined."""
    root = fresh_dir(spark, "stream-ingest")
    for _ in range(2):
        ingest_order_lines(_stream_of(spark, data_dir), f"{root}/lines", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/lines").select(*TYPED_COLUMNS)


def stream_period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly features kept current from a stream of order lines."""
    root = fresh_dir(spark, "stream-features")
    relationships = InputTables(spark, data_dir).relationships()
    coded = line_ops.code_relationships(relationships, line_ops.encode_relationship(relationships))
    coded = coded.checkpoint(eager=True)
    for _ in range(2):
        incremental_period_features(_stream_of(spark, data_dir), coded, f"{root}/state", f"{root}/checkpoint")
    return current_features(spark, f"{root}/state")


def stream_late_lines_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, lines that arrived after the quarter ended, from a stream."""
    root = fresh_dir(spark, "stream-late-lines")
    for _ in range(2):
        late_lines_by_period(_stream_of(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return latest_batch(spark, f"{root}/out")



# Reference SQL (DuckDB) of the streamed results once all input is consumed.
def _reference_sql() -> dict[str, str]:
    from churnlens.plans.datasets import REFERENCE_SQL as batch_sql

    parsed = line_ops.PARSED_LINES_SQL
    # A null parsed order day means a missing or unreadable one.
    ingest = f"SELECT * FROM ({parsed}) WHERE client_id IS NOT NULL AND date_order IS NOT NULL"
    # Epoch microseconds keep the comparison independent of the session time zone.
    delay = "(epoch_us(ingested_at) - epoch_us(CAST(date AS TIMESTAMP)))"
    late = (
        f"WITH parsed AS ({parsed}) SELECT date, count(*) AS n_lines, "
        f"count(*) FILTER (WHERE {delay} >= 0) AS n_late, "
        f"CAST(max(CASE WHEN {delay} >= 0 THEN floor({delay} / 86400000000) END) AS BIGINT) AS max_delay_days "
        "FROM (SELECT *, CAST(date_trunc('quarter', date_order) + INTERVAL 3 MONTH AS DATE) AS date FROM parsed "
        "WHERE date_order IS NOT NULL) GROUP BY date"
    )
    return {
        "stream_order_lines_ingest": ingest,
        "stream_period_features": batch_sql["period_features"],
        "stream_late_lines_by_period": late,
    }


REFERENCE_SQL = _reference_sql()
