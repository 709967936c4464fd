"""Data-quality reports: missing values, duplicate keys, dangling
references and header totals that disagree with their lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import half_up_ratio, line_revenue, money_sum, to_double
from encore.sources.store import TABLE_NAMES, StoreTables

REFERENCES = (
    ("track", "album_id", "album"),
    ("track", "genre_id", "genre"),
    ("track", "media_type_id", "media_type"),
    ("album", "artist_id", "artist"),
    ("invoice", "customer_id", "patron"),
    ("invoice_line", "invoice_id", "invoice"),
    ("invoice_line", "track_id", "track"),
    ("playlist_track", "playlist_id", "playlist"),
    ("playlist_track", "track_id", "track"),
)

DUPLICATE_KEYS = (
    ("invoice_line", ("invoice_id", "track_id", "unit_price", "quantity")),
    ("playlist", ("name",)),
    ("playlist_track", ("playlist_id", "track_id")),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_value_profile(db: StoreTables) -> DataFrame:
    """NULL count and share for every column of every store table.

    Each table is scanned once: one aggregate computes the row count and a
    NULL count per column, and `stack` turns that single row into one row
    per column.
    """
    parts = []
    for table in TABLE_NAMES:
        df = getattr(db, table)
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c.lower()}', coalesce(_n{i}, 0L)" for i, c in enumerate(cols))
        long = agg.selectExpr("row_count", f"stack({len(cols)}, {pairs}) as (column_name, null_count)")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count"))
    out = _union(parts)
    pct = F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(
        to_double(half_up_ratio(F.col("null_count") * 100, F.col("row_count"), 2, scale=0))
    )
    return out.select(
        "table_name", "column_name", F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"), pct.alias("null_percent"),
    )


def duplicate_row_profile(db: StoreTables) -> DataFrame:
    """Rows, distinct keys, rows beyond the first per key and keys held by
    more than one row, for the duplicate keys of lines, playlists and
    memberships (NULLs compare equal)."""
    parts = []
    for table, keys in DUPLICATE_KEYS:
        per_key = getattr(db, table).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("_c") > 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("duplicate_groups"),
        ))
    return _union(parts).select(
        "table_name", "row_count", "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_rows"), "duplicate_groups",
    )


def referential_integrity_check(db: StoreTables) -> DataFrame:
    """Per reference child.column -> parent: child rows, NULL references,
    references to a missing parent key and the distinct missing ids.
    Orphans are reported, never dropped.

    Child rows are first counted per referenced value (map-side combined),
    so the parent lookup joins one row per distinct id rather than one per
    child row, and a hot id such as the best-selling track is a single row.
    """
    parts = []
    for child, column, parent in REFERENCES:
        pdf = getattr(db, parent)
        keys = pdf.select(F.col(pdf.columns[0]).alias("_key")).distinct().withColumn("_hit", F.lit(True))
        per_value = getattr(db, child).groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        joined = per_value.join(keys, per_value["_ref"] == keys["_key"], "left")
        orphan = F.col("_ref").isNotNull() & F.col("_hit").isNull()
        parts.append(joined.agg(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
            F.count(F.when(orphan, F.lit(1))).alias("orphan_ids"),
        ))
    return _union(parts)


def invoice_total_reconciliation(db: StoreTables) -> DataFrame:
    """Invoices whose header total differs from the exact sum of their lines
    (0.00 without lines)."""
    lines = db.invoice_line.groupBy("invoice_id").agg(
        money_sum(line_revenue()).alias("_lt"), F.count(F.lit(1)).alias("_lc")
    )
    joined = db.invoice.select("invoice_id", "total").join(lines, "invoice_id", "left")
    line_total = F.coalesce(F.col("_lt"), F.lit(0).cast("decimal(38,2)"))
    return joined.select(
        "invoice_id", "total",
        line_total.alias("line_total"),
        F.coalesce(F.col("_lc"), F.lit(0)).cast("bigint").alias("line_count"),
        (F.col("total") - line_total).cast("decimal(38,2)").alias("difference"),
    ).filter(F.col("difference") != 0)
