"""Build small store tables in memory for hand-worked cases."""

from __future__ import annotations

from encore.sources.store import SCHEMAS, TABLE_NAMES, StoreTables


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def store(spark, **tables: list[dict]) -> StoreTables:
    return StoreTables(**{n: table(spark, n, tables.get(n, [])) for n in TABLE_NAMES})
