"""Stata data files as a Spark data source, plain or zipped.

Raw filings arrive as many ``.dta`` files, some inside ``.zip`` archives.  The
source lists the folder on the driver (names and headers only).  A plain file
is planned as ranges of rows, so that many executors decode one large file; a
zip member can only be read from its start and is one partition.  Archives of
large files are better unpacked once with ``unpack_archives``.  Each partition
reads its rows in chunks with pandas' Stata reader and yields Arrow record
batches; no file is held in memory whole, and no row passes through the driver.

Register it once per session with ``register(spark)``, then read with
``spark.read.format("stata").schema(...).load(folder)``.  Every missing number
(Stata missing value, NaN) becomes NULL.  Stata has no missing string, so a
text column never holds NULL.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from bankpanel.session import ship_package
from bankpanel.sources.parquet import FILING_SCHEMA

CHUNK_ROWS = 50_000
# Bytes of rows that one partition reads of a plain file.
RANGE_BYTES = 64 << 20
# Newer files begin with a short header and a map of where their sections lie; the data is the tenth.
_HEADER_BYTES, _DATA_SECTION = 4096, 9


@dataclass
class StataFile(InputPartition):
    """One Stata file, a range of its rows, or one ``.dta`` member of a zip archive."""

    path: str
    member: str | None = None
    start: int = 0
    rows: int | None = None
    """Rows to read from ``start`` on; None for all."""


@dataclass
class RowLayout:
    """Where a Stata file keeps its rows, all equally long."""

    start: int
    size: int
    rows: int

    @classmethod
    def of(cls, handle) -> RowLayout | None:
        """The layout that the file's own map gives; None for older files, which have no map."""
        head = handle.read(_HEADER_BYTES)
        if b"<map>" not in head or b"<N>" not in head:
            return None
        order = "little" if b"<byteorder>LSF" in head else "big"
        rows = int.from_bytes(head[head.index(b"<N>") + 3 : head.index(b"</N>")], order)
        places = head.index(b"<map>") + 5
        start, end = (int.from_bytes(head[places + 8 * k : places + 8 * k + 8], order) for k in (_DATA_SECTION, _DATA_SECTION + 1))
        size = end - start - len(b"<data></data>")
        return cls(start + len(b"<data>"), size // rows, rows) if rows and size > 0 else None


class RowRange(io.RawIOBase):
    """A Stata file as it would be if its rows began at row ``first``."""

    def __init__(self, handle, layout: RowLayout, first: int):
        self.handle, self.place = handle, 0
        self.data = range(layout.start, layout.start + layout.size * layout.rows)
        self.skipped = first * layout.size

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.place

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base = {io.SEEK_SET: 0, io.SEEK_CUR: self.place, io.SEEK_END: self.handle.size() if whence == io.SEEK_END else 0}[whence]
        self.place = base + offset
        return self.place

    def read(self, size: int = -1) -> bytes:
        self.handle.seek(self.place + (self.skipped if self.place in self.data else 0))
        found = self.handle.read(size) if size >= 0 else self.handle.read()
        self.place += len(found)
        return found


def filesystem_of(path: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _ranges(filesystem, path: str, uri: str, range_bytes: int) -> Iterator[StataFile]:
    with filesystem.open_input_file(path) as handle:
        layout = RowLayout.of(handle)
    if layout is None:
        yield StataFile(uri)
        return
    step = max(1, range_bytes // max(1, layout.size))
    for start in range(0, layout.rows, step):
        yield StataFile(uri, None, start, min(step, layout.rows - start))


def list_stata_files(folder: str, range_bytes: int = RANGE_BYTES) -> list[StataFile]:
    """Ranges of every ``.dta`` file, and every ``.dta`` member of a ``.zip`` file, under ``folder``."""
    from pyarrow import fs

    filesystem, root = filesystem_of(folder)
    infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    found: list[StataFile] = []
    for info in sorted(infos, key=lambda i: i.path):
        if info.type != fs.FileType.File:
            continue
        name = info.path.lower()
        uri = info.path if "://" not in folder else folder.split("://")[0] + "://" + info.path
        if name.endswith(".dta"):
            found += _ranges(filesystem, info.path, uri, range_bytes)
        elif name.endswith(".zip"):
            with filesystem.open_input_file(info.path) as handle, zipfile.ZipFile(handle) as archive:
                for member in sorted(archive.namelist()):
                    if member.lower().endswith(".dta"):
                        found.append(StataFile(uri, member))
    return found


def read_chunks(part: StataFile, chunk_rows: int, columns: Collection[str]) -> Iterator:
    """The rows of one file in chunks, with those of ``columns`` that it has (if none, all it has)."""
    import pandas as pd

    filesystem, path = filesystem_of(part.path)
    with filesystem.open_input_file(path) as handle:
        left = part.rows
        if part.member is None:
            source = handle if left is None else RowRange(handle, RowLayout.of(handle), part.start)
            archive = None
        else:
            archive = zipfile.ZipFile(handle)
            source = io.BufferedReader(archive.open(part.member))
        try:
            with pd.read_stata(
                source,
                chunksize=chunk_rows,
                convert_dates=False,
                convert_categoricals=False,
                preserve_dtypes=True,
            ) as reader:
                wanted = [name for name in reader.variable_labels() if name in columns] or None
                while left is None or left > 0:
                    try:
                        chunk = reader.read(chunk_rows if left is None else min(chunk_rows, left), columns=wanted)
                    except StopIteration:  # every row was read
                        break
                    if not len(chunk):
                        break
                    left = left if left is None else left - len(chunk)
                    yield chunk
        finally:
            if archive is not None:
                archive.close()


def _to_batch(chunk, schema: StructType):
    import numpy as np
    import pyarrow as pa

    arrays = []
    for field in schema.fields:
        kind = field.dataType.typeName()
        col = chunk[field.name] if field.name in chunk.columns else None
        if col is None:
            arrays.append(pa.nulls(len(chunk)))
        elif kind in ("long", "integer", "short"):
            values = col.to_numpy(dtype="float64", na_value=np.nan)
            arrays.append(pa.array(values, from_pandas=True).cast(pa.int64()))
        elif kind in ("double", "float"):
            arrays.append(pa.array(col.to_numpy(dtype="float64", na_value=np.nan), from_pandas=True))
        else:
            arrays.append(pa.array(col.astype(object), type=pa.string(), from_pandas=True))
    return pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())


class StataReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.folder = options.get("path")
        self.schema = schema
        self.chunk_rows = int(options.get("chunkRows", CHUNK_ROWS))
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))

    def partitions(self):
        return list_stata_files(self.folder, self.range_bytes)

    def read(self, partition: StataFile):
        for chunk in read_chunks(partition, self.chunk_rows, self.schema.fieldNames()):
            yield _to_batch(chunk, self.schema)


class StataDataSource(DataSource):
    """``format("stata")``: a folder of Stata files, plain or zipped."""

    @classmethod
    def name(cls) -> str:
        return "stata"

    def schema(self) -> StructType:
        return FILING_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return StataReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Makes ``format("stata")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(StataDataSource)


def scan_stata(spark: SparkSession, folder: str, schema: StructType = FILING_SCHEMA, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All rows of every Stata file in ``folder``; only the columns of ``schema`` are decoded."""
    register(spark)
    return spark.read.format("stata").schema(schema).option("rangeBytes", str(range_bytes)).load(folder)


def unpack_archives(spark: SparkSession, folder: str, target: str) -> int:
    """Copies every zipped Stata file under ``folder`` to the new folder ``target``, one task for each.

    ``target`` must be on storage that all executors share.  Returns the number of files.
    """
    packed = [(i, part.path, part.member) for i, part in enumerate(list_stata_files(folder)) if part.member is not None]
    if not packed:
        return 0
    ship_package(spark)

    def unpack(frames):
        import shutil
        import uuid

        for frame in frames:
            for number, path, member in frame.itertuples(index=False):
                source, place = filesystem_of(path)
                written, root = filesystem_of(target)
                written.create_dir(root)
                # A task may run twice; each attempt writes by itself and then takes the name.
                part = f"{root}/.{number:06d}-{uuid.uuid4().hex}"
                with source.open_input_file(place) as handle, zipfile.ZipFile(handle) as archive:
                    with archive.open(member) as data, written.open_output_stream(part) as out:
                        shutil.copyfileobj(data, out, 1 << 20)
                written.move(part, f"{root}/{number:06d}.dta")
            yield frame[["number"]]

    listed = spark.createDataFrame(packed, "number int, path string, member string").repartition(len(packed))
    return len(listed.mapInPandas(unpack, "number int").collect())
