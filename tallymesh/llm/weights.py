"""Read and write a small model's weights as Parquet on any file system Spark can write to."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def _to_npy_bytes(values: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def write_weights(
    spark: SparkSession, weights: Mapping[str, ArrayLike], path: str
) -> None:
    """Write one ``name, npy`` row per array to a new directory."""
    table = pa.table(
        {"name": list(weights), "npy": list(map(_to_npy_bytes, weights.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def read_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_weights``. Pickle is disabled to prevent code execution."""
    rows = spark.read.parquet(path).collect()
    return {row.name: np.load(io.BytesIO(row.npy), allow_pickle=False) for row in rows}
