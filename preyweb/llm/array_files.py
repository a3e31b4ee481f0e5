"""Task-side I/O for named NumPy arrays stored as Arrow IPC files on shared storage."""

import os
import re
import shutil
from collections.abc import Mapping
from hashlib import sha256
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles


def write_arrays(
    location: str, arrays: Mapping[str, np.ndarray], compress: bool = False
) -> None:
    """Write to a temporary file and rename it, so failed or retried tasks can't corrupt output."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    fs, path = _locate(location)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
    fs.move(temp_path, path)


def read_arrays(location: str) -> dict[str, np.ndarray]:
    """Load the arrays in a file. Uncompressed files on a local filesystem are memory-mapped."""
    fs, path = _locate(location)
    is_local = isinstance(fs, LocalFileSystem)
    options = pa.ipc.IpcReadOptions(use_threads=False)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
        batch = pa.ipc.open_file(source, options=options).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Like `read_arrays`, but download remote files first so they can be memory-mapped.

    Workers on an executor share the cached copy, which Spark deletes when the application ends.
    """
    fs, path = _locate(location)
    if isinstance(fs, LocalFileSystem):
        return read_arrays(location)
    info = fs.get_file_info(path)
    cache_key = sha256(f"{location} {info.size} {info.mtime_ns}".encode()).hexdigest()
    cache_path = Path(
        SparkFiles.getRootDirectory(), f"arrays-{cache_key}.arrow"
    ).absolute()
    if not cache_path.exists():
        temp_path = f"{cache_path}.{uuid4().hex}.draft"
        with fs.open_input_stream(path) as source, open(temp_path, "wb") as sink:
            shutil.copyfileobj(source, sink)
        os.replace(temp_path, cache_path)
    return read_arrays(f"file:{cache_path}")


def _locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))
