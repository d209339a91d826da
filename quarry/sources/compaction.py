"""Putting many small files together, in place."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.compare import fingerprint
from quarry.sources.footprint import storage_footprint
from quarry.sources.versions import file_system

MEGABYTE = 1 << 20
REPORT = "rows_before BIGINT, rows_after BIGINT, files_before BIGINT, files_after BIGINT, bytes_before BIGINT, bytes_after BIGINT"


def _size(spark: SparkSession, path: str) -> tuple[int, int]:
    found = storage_footprint(spark, {"data": path}).first()
    return found["file_count"], found["total_bytes"]


def replace_folder(spark: SparkSession, path: str, new: str) -> str:
    """Put folder ``new`` in the place of ``path`` and return where the old one is now.  Both moves are single
    renames; if the second fails, the first is undone."""
    files, make = file_system(spark, path)
    old = f"{path.rstrip('/')}-replaced-{uuid.uuid4().hex[:8]}"
    if not files.rename(make(path), make(old)):
        raise OSError(f"cannot move {path}")
    if not files.rename(make(new), make(path)):
        files.rename(make(old), make(path))
        raise OSError(f"cannot move {new} to {path}")
    return old


def restore_folder(spark: SparkSession, path: str) -> bool:
    """Bring back what a job that stopped between the two moves of :func:`replace_folder` left beside
    ``path``; true if there was need to."""
    files, make = file_system(spark, path)
    if files.exists(make(path)):
        return False
    left = files.globStatus(make(f"{path.rstrip('/')}-replaced-*")) or []
    last = max(left, key=lambda f: f.getModificationTime(), default=None)
    return last is not None and files.rename(last.getPath(), make(path))


def compact(spark: SparkSession, path: str, file_bytes: int = 128 * MEGABYTE) -> DataFrame:
    """Rewrite the Parquet dataset at ``path`` (without partition folders) in files of about ``file_bytes``.

    The new files are written beside the old ones, and change places with them only when they hold the same
    rows, names and types.  The old files are kept, in a folder whose name starts like ``path``, for the
    owner to delete.  One row comes back: rows, files and bytes before and after.
    """
    restore_folder(spark, path)
    old = spark.read.parquet(path)
    expected, (files_before, bytes_before) = fingerprint(old), _size(spark, path)
    new, source, size = "", old, bytes_before
    while True:  # packed together, rows may take much less room, and then fewer files do
        wanted = max(1, -(-size // file_bytes))
        new = f"{path.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
        source.repartition(wanted).write.parquet(new)
        files_after, bytes_after = _size(spark, new)
        if files_after <= max(1, -(-bytes_after // file_bytes)) or bytes_after >= size:
            break
        source, size = spark.read.parquet(new), bytes_after
    copy = spark.read.parquet(new)
    found = fingerprint(copy) if copy.schema == old.schema else None
    if found != expected:
        raise ValueError(f"{new} does not hold the rows of {path}; nothing was replaced")
    replace_folder(spark, path, new)
    return spark.createDataFrame([(expected[0], found[0], files_before, files_after, bytes_before, bytes_after)], REPORT)
