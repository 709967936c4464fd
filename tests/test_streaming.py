"""Maintained tables equal their batch reports whatever the batch split, and
a restarted job neither loses nor repeats rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.operators import leaderboards
from encore.sources.store import SCHEMAS, load_store
from encore.streaming import incremental
from tests.conftest import data_folder


def _arrow_type(t):
    name = t.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(t.precision, t.scale)
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
            "timestamp_ntz": pa.timestamp("us")}[name]


def _write_parts(folder, rows, schema, parts, start=0):
    """Write `rows` as `parts` Parquet files named part-<n>.parquet."""
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    for k in range(parts):
        chunk = rows[k::parts]
        table = pa.table({f.name: [r[i] for r in chunk] for i, f in enumerate(schema.fields)}, schema=arrow_schema)
        pq.write_table(table, os.path.join(folder, f"part-{start + k:03d}.parquet"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_geography_stream_equals_batch_report(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    folder = data_folder("sf0.001")
    inv = spark.read.schema(SCHEMAS["invoice"]).parquet(os.path.join(folder, "invoice.parquet"))
    rows = [tuple(r) for r in inv.collect()]
    rows.reverse()  # newest first: late entries with old dates arrive last
    _write_parts(str(src), rows, SCHEMAS["invoice"], 4)
    paths = incremental.StreamPaths.under(str(tmp_path / "out"), "geo")
    stream = incremental.read_stream(spark, str(src), "invoice", max_files_per_trigger=1)
    incremental.run_changes(incremental.geography_changes(stream), paths)
    expected = leaderboards.revenue_by_geography(load_store(spark, folder))
    assert _sorted(incremental.read_geography(spark, paths)) == _sorted(expected)


def test_monthly_and_track_streams_equal_batch(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    folder = data_folder("sf0.001")
    db = load_store(spark, folder)
    rows = [tuple(r) for r in db.invoice_line.collect()]
    _write_parts(str(src), rows, SCHEMAS["invoice_line"], 3)
    monthly = incremental.StreamPaths.under(str(tmp_path / "out"), "monthly")
    tracks = incremental.StreamPaths.under(str(tmp_path / "out"), "tracks")
    stream = incremental.read_stream(spark, str(src), "invoice_line", max_files_per_trigger=1)
    incremental.run_changes(incremental.monthly_changes(stream), monthly)
    incremental.run_changes(incremental.track_changes(stream), tracks)
    assert _sorted(incremental.read_monthly(spark, monthly, db.invoice)) == _sorted(leaderboards.monthly_sales_trend(db))
    published = incremental.publish_monthly(spark, monthly, db.invoice)
    assert _sorted(published) == _sorted(leaderboards.monthly_sales_trend(db))
    expected = db.invoice_line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))
    assert _sorted(incremental.read_track_revenue(spark, tracks)) == _sorted(expected)


def test_compaction_keeps_results_and_skips_old_batches(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    folder = data_folder("sf0.001")
    db = load_store(spark, folder)
    rows = [tuple(r) for r in db.invoice_line.collect()]
    paths = incremental.StreamPaths.under(str(tmp_path / "out"), "tracks")
    keys, values = incremental.TRACK_KEYS, incremental.TRACK_VALUES
    assert incremental.compact(spark, paths, keys, values) is None

    _write_parts(str(src), rows[: len(rows) // 2], SCHEMAS["invoice_line"], 3)
    stream = incremental.read_stream(spark, str(src), "invoice_line", max_files_per_trigger=1)
    incremental.run_changes(incremental.track_changes(stream), paths)
    marked = incremental.compact(spark, paths, keys, values)
    assert marked == 2
    assert incremental.compact(spark, paths, keys, values) == 2

    _write_parts(str(src), rows[len(rows) // 2:], SCHEMAS["invoice_line"], 2, start=3)
    incremental.run_changes(incremental.track_changes(stream), paths)
    got = incremental.read_track_revenue(spark, paths)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "(batch#" in plan
    expected = db.invoice_line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))
    assert _sorted(got) == _sorted(expected)
    incremental.compact(spark, paths, keys, values)
    assert _sorted(incremental.read_track_revenue(spark, paths)) == _sorted(expected)


def _lapses(rows):
    """Each purchase day followed by more than a year without one."""
    by, end = {}, max(r[2].date() for r in rows)
    for r in rows:
        by.setdefault(r[1], set()).add(r[2].date())
    for customer, days in by.items():
        days = sorted(days)
        for day, after in zip(days, [*days[1:], None]):
            due = day.replace(year=day.year + 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year + 1)
            if due < (after or end):
                yield customer, day, due, after
