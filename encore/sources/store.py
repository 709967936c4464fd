"""Declared schemas of the ten store tables and a lazy loader.

Tables are read with their declared schema. A file that lacks a declared
column is refused, since Spark would read it as NULLs, and the Parquet scan
only materialises the columns a query asks for.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.session import bound_tasks

_MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "media_type": T.StructType([
        T.StructField("media_type_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "album": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "track": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("media_type_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", _MONEY),
    ]),
    "playlist": T.StructType([
        T.StructField("playlist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "playlist_track": T.StructType([
        T.StructField("playlist_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
    ]),
    "patron": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", _MONEY),
    ]),
    "invoice_line": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", _MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Location of one table under a store folder (`<folder>/<name>.parquet`)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one store table with its declared schema. Raises ValueError if the
    stored files lack one of its columns; their metadata is enough to tell.
    Tasks of queries on it are kept small (`bound_tasks`)."""
    bound_tasks(spark)
    path = table_path(folder, name)
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    if missing := [f.name for f in SCHEMAS[name].fields if f.name.lower() not in stored]:
        raise ValueError(f"table {name} at {path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class StoreTables:
    """The ten store tables as lazy DataFrames.

    Operators take this bundle and touch only the tables they need; nothing
    is read until an action runs, and then only the referenced columns.
    """

    genre: DataFrame
    media_type: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    playlist: DataFrame
    playlist_track: DataFrame
    patron: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame

    def replace(self, **tables: DataFrame) -> "StoreTables":
        """A copy with some tables swapped, e.g. cleaned invoice lines."""
        current = {name: getattr(self, name) for name in TABLE_NAMES}
        current.update(tables)
        return StoreTables(**current)


class StoredTables:
    """The store tables under a folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self._open = lambda name: read_table(spark, folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = self._open(name)
        self.__dict__[name] = table
        return table

    replace = StoreTables.replace


def load_store(spark: SparkSession, folder: str) -> StoredTables:
    """The store tables under `folder`; a report opens only those it needs."""
    return StoredTables(spark, folder)


def store_from_frames(frames: dict[str, DataFrame]) -> StoreTables:
    """Build a bundle from in-memory DataFrames (tests, notebooks)."""
    return StoreTables(**{name: frames[name] for name in TABLE_NAMES})
