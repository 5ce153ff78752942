"""Read a legacy lake with one `data_<run_id>.parquet` file per run, where the run id appears only in the path."""

import re
from collections import defaultdict
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.runtime import repartition_evenly, materialize_to_parquet
from shelfwatch.schemas import TEXT, schema
from shelfwatch.sources.files import Folder, walk

ROWS_PER_BATCH = 8192
_FILE_NAME = "data_*.parquet"
_LISTING_SCHEMA = pa.schema({"folder": pa.string(), "file": pa.string()})
# Names that Spark treats as hidden, and characters that it percent-encodes in reported paths.
_HIDDEN = re.compile(r"\.|_[^=]*\Z")
_ESCAPED = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_RUN_ID = r"\Adata_(.*)\.parquet\z"
_LIST_ID = r"\A(-?[0-9]+)/year="
_VECTORISED_READER_CONF = "spark.sql.parquet.enableVectorizedReader"


def read_run_files(
    spark: SparkSession, root: str, columns: StructType, list_id: int = 1
) -> DataFrame:
    """Read one layer's run files with the `columns` schema, adding a `source_file` path relative to `root`.

    If a file has no `list_id` column, the value is parsed from its path prefix, as in
    `100/year=2026/...`. Single-list lakes fall back to the `list_id` argument.
    """
    df = spark.read.schema(_file_schema(columns)).parquet(
        root, pathGlobFilter=_FILE_NAME, recursiveFileLookup=True
    )
    depth = urlsplit(Folder(spark, root).uri).path.count("/")
    rel_path = regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]*){{0,{depth}}}/", ""
    )
    return _restore_path_columns(
        df, rel_path, col("_metadata.file_name"), columns, list_id
    )


def compact_run_files(
    spark: SparkSession, root: str, columns: StructType, list_id: int = 1
) -> DataFrame:
    """Compact run files into one table on shared storage, opening each only once. Output matches `read_run_files`.

    Accepts all-null string columns that were stored as integers by a writer using type inference.
    Spark's reader would list all files in one process and launch a task for every few dozen, so the executors
    list and read the files directly whenever PyArrow can access the directory.
    """
    uri = Folder(spark, root).uri
    if not _is_arrow_folder(uri):
        return _compact_with_row_reader(spark, root, columns, list_id)
    files_df = repartition_evenly(
        walk(spark, partial(_list_folders, uri), _LISTING_SCHEMA)
        .select("file")
        .dropna()
    )
    file_schema = _file_schema(columns)
    path = col("source_file")
    cards = files_df.mapInArrow(
        partial(_read_files, uri, to_arrow_schema(file_schema)),
        schema(*file_schema, source_file=TEXT),
    )
    return materialize_to_parquet(
        _restore_path_columns(
            cards, path, substring_index(path, "/", -1), columns, list_id
        )
    )


def _compact_with_row_reader(
    spark: SparkSession, root: str, columns: StructType, list_id: int
) -> DataFrame:
    """Compact with the vectorized Parquet reader disabled, as only the row-based reader accepts misinferred types."""
    previous_value = spark.conf.get(_VECTORISED_READER_CONF)
    spark.conf.set(_VECTORISED_READER_CONF, False)
    try:
        return materialize_to_parquet(read_run_files(spark, root, columns, list_id))
    finally:
        spark.conf.set(_VECTORISED_READER_CONF, previous_value)


def _file_schema(columns: StructType) -> StructType:
    return schema(*(field for field in columns if field.name != "run_id"))


def _restore_path_columns(
    cards: DataFrame, path: Column, name: Column, columns: StructType, list_id: int
) -> DataFrame:
    path_cols = {
        "list_id": coalesce(
            "list_id", regexp_extract(path, _LIST_ID, 1).try_cast("long"), lit(list_id)
        ),
        "run_id": regexp_extract(name, _RUN_ID, 1),
        "source_file": path,
    }
    return cards.withColumns(path_cols).select(*columns.names, "source_file")


def _is_arrow_folder(uri: str) -> bool:
    try:
        fs, base = FileSystem.from_uri(uri)
        return fs.get_file_info(base).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each directory's subdirectories and run files. Like Spark, skip hidden entries and empty files."""
    fs, base = FileSystem.from_uri(root)
    listing = []
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        for entry in fs.get_file_info(FileSelector(base + folder)):
            if entry.type == FileType.Directory and not _HIDDEN.match(entry.base_name):
                listing.append({"folder": f"{folder}/{entry.base_name}"})
            elif entry.size and fnmatchcase(entry.base_name, _FILE_NAME):
                listing.append({"file": f"{folder}/{entry.base_name}"})
        if len(listing) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(listing, _LISTING_SCHEMA)
            listing = []
    yield pa.RecordBatch.from_pylist(listing, _LISTING_SCHEMA)


def _read_files(
    root: str, wanted: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files' rows as record batches. Files with the same schema are converted together."""
    fs, base = FileSystem.from_uri(root)
    batches_by_schema, buffered_rows = defaultdict(list), 0
    for path in (name for batch in batches for name in batch["file"].to_pylist()):
        source_file = _ESCAPED.sub(lambda match: quote(match[0]), path[1:])
        with fs.open_input_file(base + path) as file:
            for cards in pq.ParquetFile(file, pre_buffer=False).iter_batches(
                ROWS_PER_BATCH, use_threads=False
            ):
                batches_by_schema[
                    cards.schema.remove_metadata().serialize().to_pybytes()
                ].append((source_file, cards))
                buffered_rows += len(cards)
                if buffered_rows >= ROWS_PER_BATCH:
                    yield from (
                        _to_record_batch(file_batches, wanted)
                        for file_batches in batches_by_schema.values()
                    )
                    batches_by_schema, buffered_rows = defaultdict(list), 0
    yield from (
        _to_record_batch(file_batches, wanted)
        for file_batches in batches_by_schema.values()
    )


def _to_record_batch(
    file_batches: list[tuple[str, pa.RecordBatch]], wanted: pa.Schema
) -> pa.RecordBatch:
    paths, batches = zip(*file_batches)
    cards = pa.Table.from_batches(batches)
    arrays_by_name = {
        name.lower(): values.combine_chunks()
        for name, values in zip(cards.column_names, cards.columns)
    }

    def cast_column(field: pa.Field) -> pa.Array:
        values = arrays_by_name.get(field.name.lower())
        if values is None or values.null_count == len(cards):
            return pa.nulls(len(cards), field.type)
        if pa.types.is_primitive(values.type) != pa.types.is_primitive(field.type):
            raise TypeError(
                f"{paths[0]} holds {field.name} as {values.type}, not as {field.type}."
            )
        return values.cast(field.type)

    source_files = pa.array(paths).take(
        np.repeat(np.arange(len(paths)), list(map(len, batches)))
    )
    return pa.record_batch(
        [*map(cast_column, wanted), source_files], [*wanted.names, "source_file"]
    )
