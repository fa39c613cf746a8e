"""Writing one file for each row of a table, from the tasks that hold the rows."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task-side functions of this module travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _opened(folder: str):
    """The file system of ``folder`` and the folder's path there."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_files(files: DataFrame, folder: str) -> int:
    """Write ``content`` of each row as the file ``name`` in ``folder``; returns how many rows there were.

    ``content`` may be text or bytes and is written as it is; null writes an empty
    file. A file appears under its name once it is complete, so a task that runs
    again, or a later run with the same rows, leaves whole files and no others.
    All machines must see ``folder``: a path on shared storage, or an address that
    Arrow can open.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                unfinished = f"{root}/_{uuid.uuid4().hex}"
                with system.open_output_stream(unfinished) as out:
                    out.write(content.as_py() or b"")
                system.move(unfinished, f"{root}/{name.as_py()}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    rows = files.select("name", F.col("content").cast("binary").alias("content"))
    return rows.mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
