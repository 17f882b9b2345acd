"""Helpers for running Python in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.session import configure

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_llm_session(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and cap the Arrow batch size for long texts, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return configure(spark)


def batch_udf(
    setup: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF. ``setup`` runs once per task and returns the function applied to each batch."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or setup()
            yield transform(batch)

    return _mark_nondeterministic(F.arrow_udf(apply, return_type))


def row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with the values of each row."""
    result_type = ddl_to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), result_type
        )

    return _mark_nondeterministic(F.arrow_udf(apply, return_type))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and flatten the results. It may yield any number of rows."""
    row_type = ddl_to_arrow_type(schema)

    def apply(batches: Batches) -> Batches:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in iter_rows(batch):
                for row in func(*values):
                    buffer.append(row)
                    buffer_bytes += sum(
                        len(value) if isinstance(value, (bytes, str)) else 64
                        for value in row
                    )
                    if buffer_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(apply, schema)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def _mark_nondeterministic(udf):
    # Prevent the optimiser from duplicating the UDF call in every filter and projection that uses its result.
    return udf.asNondeterministic()
