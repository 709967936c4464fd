"""Incrementally maintained reports over arriving store rows.

Each job is a stateful Structured Streaming aggregation keyed by the report's
grouping key, run without a watermark so that rows arriving late, however
old, still count. Progress and aggregation state live in the query's
checkpoint; with the RocksDB state store the state spills to local disk and
is snapshotted to the checkpoint, so it can outgrow executor memory.

Output is a change table: every micro-batch writes the keys it changed,
with their new totals, into its own folder `batch=<id>` in overwrite mode.
A batch replayed after a failure rewrites exactly its own folder, so a
restarted job never counts a row twice. Readers take, per key, the row of
the highest batch. Reading never depends on how the input was split into
batches.

`compact` writes the current state as a snapshot tagged with the last batch
it covers and then records that batch in a one-row marker table. Readers
take the marked snapshot plus only the batch folders after it (a partition
filter, so older folders are not opened). Nothing is deleted; if a
compaction stops before its marker is written, readers keep using the
previous snapshot, which is still correct.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import line_revenue, money_sum, plus_one_year
from encore.operators.cleaning import LINE_KEYS
from encore.session import checkpoint_root
from encore.sources.store import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamPaths:
    """Where a maintained table keeps its change folders and its checkpoint."""

    table: str
    checkpoint: str

    @property
    def snapshots(self) -> str:
        return os.path.join(os.path.dirname(self.table), "snapshots")

    @property
    def marker(self) -> str:
        return os.path.join(os.path.dirname(self.table), "snapshot_marker")

    @staticmethod
    def under(root: str, name: str) -> "StreamPaths":
        return StreamPaths(os.path.join(root, name, "table"), os.path.join(root, name, "checkpoint"))

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        """A new location under the session's shared checkpoint folder."""
        return StreamPaths.under(os.path.join(checkpoint_root(spark), "streams", uuid.uuid4().hex), name)


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one store table from `source` (a folder or
    a file pattern) with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _write_changes(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))

    return write


def run_changes(aggregated: DataFrame, paths: StreamPaths, available_now: bool = True, processing_time: str | None = None):
    """Start a stateful aggregation writing its changed rows per batch.

    With `available_now` the query processes everything present and stops
    (blocking); otherwise it runs on `processing_time` and the handle is
    returned to the caller.
    """
    spark = aggregated.sparkSession
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_changes(paths.table))
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _marked_snapshot(spark: SparkSession, paths: StreamPaths) -> int | None:
    try:
        row = spark.read.parquet(paths.marker).first()
    except AnalysisException:
        return None
    return None if row is None else int(row["batch"])


def latest(spark: SparkSession, paths: StreamPaths, keys: list[str], values: list[str],
           upto: int | None = None) -> DataFrame:
    """Current table: per key, the values written by the highest batch
    (up to batch `upto` when given), starting from the marked snapshot."""
    changes = spark.read.parquet(paths.table)
    if upto is not None:
        changes = changes.filter(F.col("batch") <= upto)
    snap = _marked_snapshot(spark, paths)
    if snap is not None:
        base = spark.read.parquet(os.path.join(paths.snapshots, f"batch={snap}")).withColumn("batch", F.lit(snap))
        changes = changes.filter(F.col("batch") > snap).select(*base.columns).unionByName(base)
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, paths: StreamPaths, keys: list[str], values: list[str]) -> int | None:
    """Snapshot the state up to the last written batch and mark it; returns
    that batch id (None when nothing has been written yet). Batches written
    while it runs stay visible to readers."""
    try:
        last = spark.read.parquet(paths.table).agg(F.max("batch")).first()[0]
    except AnalysisException:
        return None
    if last is None:
        return None
    snap = _marked_snapshot(spark, paths)
    if snap is not None and snap >= last:
        return snap
    state = latest(spark, paths, keys, values, upto=int(last))
    state.write.mode("overwrite").parquet(os.path.join(paths.snapshots, f"batch={last}"))
    spark.createDataFrame([(int(last),)], "batch bigint").write.mode("overwrite").parquet(paths.marker)
    return int(last)


# ---------------------------------------------------------------- de-duplicated lines


def dedupe_lines_changes(lines: DataFrame) -> DataFrame:
    """Per duplicate key, the lowest line id seen so far."""
    return lines.groupBy(*LINE_KEYS).agg(F.min("invoice_line_id").alias("invoice_line_id"))


DEDUPE_KEYS, DEDUPE_VALUES = list(LINE_KEYS), ["invoice_line_id"]


def read_deduped_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = latest(spark, paths, DEDUPE_KEYS, DEDUPE_VALUES)
    return t.select("invoice_line_id", *LINE_KEYS)


# ---------------------------------------------------------------- monthly trend


def monthly_changes(lines: DataFrame) -> DataFrame:
    """Running line count and line revenue per invoice.

    The stream carries no join: the invoice's month is looked up once, when
    the maintained table is read, instead of joining every micro-batch to
    the whole invoice table.
    """
    return lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("revenue")
    )


MONTHLY_KEYS, MONTHLY_VALUES = ["invoice_id"], ["lines", "revenue"]


def read_monthly(spark: SparkSession, paths: StreamPaths, invoice: DataFrame) -> DataFrame:
    """Monthly rows: per-invoice totals joined to their invoice (lines of a
    missing invoice drop out) and rolled up by calendar month."""
    per_invoice = latest(spark, paths, MONTHLY_KEYS, MONTHLY_VALUES)
    dated = per_invoice.join(invoice.select("invoice_id", "invoice_date"), "invoice_id")
    return dated.groupBy(
        F.year("invoice_date").alias("purchase_year"), F.month("invoice_date").alias("purchase_month")
    ).agg(
        F.count(F.lit(1)).alias("sales_count"),
        money_sum("revenue").alias("revenue_gen"),
        F.sum("lines").cast("bigint").alias("tracks_bought"),
    )


def publish_monthly(spark: SparkSession, paths: StreamPaths, invoice: DataFrame) -> DataFrame:
    """Write the current monthly rows to the `monthly` table beside the
    change table (replacing the previous version) and return them as
    written. Run it after each trigger or on a schedule."""
    target = os.path.join(os.path.dirname(paths.table), "monthly")
    read_monthly(spark, paths, invoice).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- geography


GEO_KEYS = ["billing_country", "billing_state", "billing_city"]
GEO_VALUES = ["total_revenue", "number_of_invoices"]


def geography_changes(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy(*GEO_KEYS).agg(
        money_sum("total").alias("total_revenue"), F.count(F.lit(1)).alias("number_of_invoices")
    )


def read_geography(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths, GEO_KEYS, GEO_VALUES)


# ---------------------------------------------------------------- per-track revenue


def track_changes(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per track; partial aggregation before the
    state shuffle keeps the best seller from flooding one task."""
    return lines.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )


TRACK_KEYS, TRACK_VALUES = ["track_id"], ["line_count", "units", "revenue"]


def read_track_revenue(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths, TRACK_KEYS, TRACK_VALUES)


# ---------------------------------------------------------------- churn alerts

DAY_KEYS, DAY_VALUES = ["customer_id"], ["days"]


def purchase_day_changes(invoices: DataFrame) -> DataFrame:
    """The purchase days of each customer so far, in order. Several invoices on
    a day count once, so a customer's state is bounded by the days of the data."""
    return invoices.groupBy("customer_id").agg(F.sort_array(F.collect_set(F.to_date("invoice_date"))).alias("days"))


def read_churn_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per purchase after which a customer stayed away for over a year,
    with the date on which that was certain and the next purchase, if any.

    The present is the latest purchase day of anyone. A customer's last purchase
    so raises an alert as soon as others' purchases show that its year is over.
    A late invoice that fills a gap changes its customer's days, and the alert
    is gone or corrected.
    """
    days = latest(spark, paths, DAY_KEYS, DAY_VALUES)
    present = days.agg(F.max(F.array_max("days"))).scalar()
    steps = F.transform("days", lambda day, i: F.struct(
        day.alias("last_purchase_date"), plus_one_year(day).alias("churn_date"), F.get("days", i + 1).alias("return_date")))
    return days.select("customer_id", F.inline(steps)).where(
        F.col("churn_date") < F.coalesce(F.col("return_date"), F.lit(present)))


def publish_churn_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Write the current alerts to the `alerts` table beside the change table and
    return them as written. Older changes are compacted first, so the work does
    not grow with the number of batches. Run it after each trigger."""
    compact(spark, paths, DAY_KEYS, DAY_VALUES)
    target = os.path.join(os.path.dirname(paths.table), "alerts")
    read_churn_alerts(spark, paths).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
