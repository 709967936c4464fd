"""Adding computed columns to a table batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of an Arrow batch to BATCH_BYTES, unless the session has
    a limit. By Spark's limit on rows alone, long texts would fill a worker's
    memory."""
    if not spark.conf.get(BATCH_BYTES_KEY, None):
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def with_computed(rows: DataFrame, fields: str,
                  start: Callable[[], Callable[[pa.RecordBatch], Sequence]]) -> DataFrame:
    """`rows` with the columns `fields` (a DDL list) added, or replaced where
    the names clash.

    `start` is called once in each task, to load what the task needs, and
    returns a function from a batch to the values of the new columns.
    """
    bound_batches(rows.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [f for f in rows.schema.fields if f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            old = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch)]
            yield pa.RecordBatch.from_arrays([*old, *made], [*(f.name for f in kept), *new.names])

    return rows.mapInArrow(run, StructType([*kept, *new.fields]))
