"""Folders with very many small files, such as one for each song.

Spark lists every file on its driver and takes most of a millisecond to open one. On a local or mounted
disk the tasks find and read small files themselves, so the driver holds a few folder names only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fewer files are left to Spark's own readers.
MANY_FILES = 1000
# Folders to share out among the tasks, and bytes that a task hands over at once.
ENOUGH_FOLDERS = 1000
BATCH_BYTES = 4 << 20


def _visible(name: str) -> bool:
    """Whether Spark's readers would look at a file or folder of this name."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


def _start_points(root: str) -> list[str]:
    """Folders and files that together hold all files under ``root``."""
    points, folders = [], [root]
    while folders and len(folders) < ENOUGH_FOLDERS:
        below = []
        for folder in folders:
            with os.scandir(folder) as entries:
                for entry in entries:
                    if _visible(entry.name):
                        (below if entry.is_dir() else points).append(entry.path)
        folders = below
    return points + folders


def files_below(point: str) -> Iterator[str]:
    """The files that Spark's readers would see under a local folder, or the file itself."""
    if not os.path.isdir(point):
        yield point
        return
    for folder, below, names in os.walk(point, followlinks=True):
        below[:] = filter(_visible, below)
        yield from (os.path.join(folder, name) for name in names if _visible(name))


def small_files(spark: SparkSession, root: str, pattern: str, most_bytes: int) -> tuple[DataFrame, int] | None:
    """``content`` and address (``_file``) of the files under the local folder ``root`` that have up to
    ``most_bytes``, and the number of larger ones. None if there are too few to be worth it."""
    points = spark.createDataFrame([(p,) for p in _start_points(root)], "point string").repartition(
        4 * spark.sparkContext.defaultParallelism)

    def matching(batches):
        for batch in batches:
            for point in batch.column(0).to_pylist():
                yield from (f for f in files_below(point) if fnmatchcase(os.path.basename(f), pattern))

    def count(batches):
        sizes = [os.path.getsize(f) for f in matching(batches)]
        small = [size for size in sizes if size <= most_bytes]
        yield pa.RecordBatch.from_pydict({"small": [len(small)], "bytes": [sum(small)],
                                          "large": [len(sizes) - len(small)]})

    def read(batches):
        def packed():
            return pa.RecordBatch.from_pydict({"content": pa.array(contents, pa.binary()),
                                               "_file": pa.array(names, pa.string())})
        contents, names, held = [], [], 0
        for name in matching(batches):
            if os.path.getsize(name) > most_bytes:
                continue
            with open(name, "rb") as handle:
                contents.append(handle.read())
            names.append("file://" + quote(name))
            held += len(contents[-1])
            if held > BATCH_BYTES:
                yield packed()
                contents, names, held = [], [], 0
        yield packed()

    found = points.mapInArrow(count, "small long, bytes long, large long").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("small", "bytes", "large")]).first()
    if found["small"] < MANY_FILES or not found["bytes"]:
        return None
    return points.mapInArrow(read, "content binary, _file string"), found["large"]
