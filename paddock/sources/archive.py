"""Zipped CSV dumps to landing folders.

A dump is a zip of CSV files, one per dataset (``results.csv`` and so on).
Each member is copied, as bytes and unchanged, to
``<landing_root>/<dataset>/<archive>__<member>``: the folder is the member's
name less its extension, and the archive's name in the file name keeps every
delivery's file unique, because the stream source ignores a path it has already
loaded. Spark first lists the members of all archives, reading only their tables
of contents; then every member is a task of its own, or shares one where there are
very many. Tasks seek to a member's place in the archive and stream it, so that
neither archives nor members are held in memory.
"""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ranking import number_in_order
from paddock.session import cut_lineage

MEMBERS_SCHEMA = "archive string, place int, member string"
# Tasks for all members together, as starting one takes longer than copying a small file.
MOST_TASKS = 256
LANDED_SCHEMA = "archive string, dataset string, file_name string, bytes long, lines long"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    scheme, colon, rest = path.partition(":/")
    if not colon:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files in each archive by their place in its table of contents."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            fs, at = _filesystem(path)
            with fs.open_input_file(at) as source, zipfile.ZipFile(source) as archive:
                files = [(i, info.filename) for i, info in enumerate(archive.infolist()) if not info.is_dir()]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(files), pa.string()), pa.array([i for i, _ in files], pa.int32()),
                                              pa.array([name for _, name in files], pa.string())], ["archive", "place", "member"])


def _copier(landing_root: str):
    def copy(path: str, place: int, member: str) -> tuple[str, str, str, int, int]:
        name = PurePosixPath(member).name
        dataset = name.rsplit(".", 1)[0]
        fs, base = _filesystem(landing_root.rstrip("/"))
        fs.create_dir(f"{base}/{dataset}", recursive=True)
        target = f"{base}/{dataset}/{PurePosixPath(path).stem}__{name}"
        # readers of the folder skip names that begin with an underscore, so they never see half a file
        partial = f"{base}/{dataset}/_{uuid.uuid4().hex}"
        size = lines = 0
        source_fs, at = _filesystem(path)
        with source_fs.open_input_file(at) as source, zipfile.ZipFile(source) as archive:
            with archive.open(archive.infolist()[place]) as src, fs.open_output_stream(partial) as dst:
                while chunk := src.read(1 << 20):
                    size, lines = size + len(chunk), lines + chunk.count(b"\n")
                    dst.write(chunk)
        fs.move(partial, target)
        return path, dataset, target, size, lines

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in copy(*row)],
                                                 ["archive", "dataset", "file_name", "bytes", "lines"])

    return run


def archive_to_landing(spark: SparkSession, archive_folder: str, landing_root: str) -> DataFrame:
    """Copy every member of every ``.zip`` in ``archive_folder`` to its place below ``landing_root``.

    Returns one row per landed file, kept in the shared checkpoint folder so
    that the copies are made once.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archive_folder).select("path")
    # kept, as ordering them reads them twice and every archive would be opened again
    listed = cut_lineage(archives.mapInArrow(_members, MEMBERS_SCHEMA))
    members = number_in_order(listed, [F.col("archive"), F.col("place")], "n")
    tasks = max(1, min(members.count(), MOST_TASKS))
    landed = members.repartitionById(tasks, (F.col("n") - 1) % tasks).select("archive", "place", "member") \
        .mapInArrow(_copier(landing_root), LANDED_SCHEMA)
    return cut_lineage(landed)
