"""Quarterly ZIP archives expanded into archive-member rows.

Archives are loaded with Spark's ``binaryFile`` source and each is opened
inside a task with ``zipfile``. Every file entry at any depth becomes one row
``(archive, member, landed_at, content)``, the layout the member decoders
read. ``archive`` is the archive's file name, ``member`` the entry path and
``landed_at`` the archive file's modification time. Nested archives stay
members of their own (the decoders ignore them) and are not opened. A file
that is not a readable ZIP yields one row without a member, which
:func:`archive_status` reports and :func:`read_archives` drops.

One task holds one archive's bytes (``binaryFile`` reads files up to 2 GB).
Members are yielded a few at a time, so a task never holds more than one
archive plus a small batch of decompressed members.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Python workers unpickle the reader by value, so they need no copy of this package.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

ARCHIVE_MEMBER_SCHEMA = "path string, archive string, member string, landed_at timestamp, status string, content binary"

# Members per pandas batch handed back to Spark.
MEMBERS_PER_BATCH = 16

_COLUMNS = ["path", "archive", "member", "landed_at", "status", "content"]
# Bit of an entry's flags that says a password is needed.
_ENCRYPTED = 1


def _entries(data: bytes) -> Iterator[tuple]:
    """``(member, status, content)`` of each file name inside an archive; the last entry of a name counts."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        infos = {i.filename: i for i in zf.infolist() if not i.is_dir()}
    except (zipfile.BadZipFile, OSError, ValueError):
        yield None, "unreadable", None
        return
    with zf:
        for name, info in infos.items():
            if info.flag_bits & _ENCRYPTED:
                yield name, "encrypted", None
                continue
            try:
                yield name, "read", zf.read(info)
            except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError):
                yield name, "damaged", None


def expand_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: archive files ``(path, modificationTime, content)`` to member rows."""
    for batch in batches:
        for rec in batch.itertuples(index=False):
            path, chunk = str(rec.path), []
            for member, status, content in _entries(bytes(rec.content)):
                chunk.append((path, posixpath.basename(path), member, rec.modificationTime, status, content))
                if len(chunk) >= MEMBERS_PER_BATCH:
                    yield pd.DataFrame.from_records(chunk, columns=_COLUMNS)
                    chunk = []
            if chunk:
                yield pd.DataFrame.from_records(chunk, columns=_COLUMNS)


def archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archive files under ``path`` (searched recursively) as ``binaryFile`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def expanded(files: DataFrame) -> DataFrame:
    """One row per file inside each archive of ``binaryFile`` rows, with its ``status``.

    ``read``, ``encrypted`` (needs a password) or ``damaged`` (fails to unpack or its
    checksum); content is null unless read.  A file that is no ZIP archive gives one
    ``unreadable`` row without a member.
    """
    return files.select("path", "modificationTime", "content").mapInPandas(expand_archives, ARCHIVE_MEMBER_SCHEMA)


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Every member of every archive under ``path``, in the archive-member layout."""
    return expanded(archive_files(spark, path, glob)).filter("status = 'read'").select("archive", "member", "landed_at", "content")


def archive_status(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per archive file: ``readable`` and its number of members."""
    rows = expanded(archive_files(spark, path, glob))
    return rows.groupBy("archive", "landed_at").agg(
        (F.count_if(F.col("member").isNull()) == 0).alias("readable"),
        F.count("member").alias("n_members"),
    )
