"""Intermediate tables and index files in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from eventflow.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under ``spark.checkpoint.dir``, used by nobody else.

    Only a session without that setting (a local one) gets a temporary folder instead.
    """
    base = checkpoint_dir(spark) or checkpoint_dir(spark, fallback=tempfile.mkdtemp(prefix="eventflow-"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files, so a lost executor costs a re-read, not a recomputation.
    """
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Store numpy arrays in one Arrow file. A repeated task replaces the file as a whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    schema = pa.schema([pa.field(k, pa.large_binary(), metadata={"dtype": v.dtype.str}) for k, v in arrays.items()])
    row = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), 1, [None, pa.py_buffer(np.array([0, v.nbytes], np.int64)), pa.py_buffer(np.ascontiguousarray(v))])
           for v in arrays.values()]
    with store.open_output_stream(part) as out, pa.ipc.new_file(out, schema) as writer:
        writer.write_batch(pa.record_batch(row, schema=schema))
    store.move(part, f"{path}/{name}")


def open_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of :func:`write_arrays`; memory-mapped where the folder is a mounted file system."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        source = pa.memory_map(f"{path}/{name}")
    else:
        source = store.open_input_file(f"{path}/{name}")
    batch = pa.ipc.open_file(source).get_batch(0)
    out = {}
    for field, column in zip(batch.schema, batch.columns, strict=True):
        dtype, data = np.dtype(field.metadata[b"dtype"].decode()), column.buffers()[2]
        out[field.name] = np.frombuffer(data, dtype) if data is not None and data.size >= dtype.itemsize else np.empty(0, dtype)
    return out
