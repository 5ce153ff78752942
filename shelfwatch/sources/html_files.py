"""Recursively read saved pages stored as `<list_id>_<run_id>.html` files."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
)

from shelfwatch.sources.files import Folder, walk

# By default, Spark would launch a task and a Python worker round trip for every few dozen small files.
FILES_PER_TASK = 2000
_FILE_NAME = r"/(?:(-?[0-9]+)_)?([^/]*)\.html\z"
_LISTING_SCHEMA = pa.schema(
    {"folder": pa.string(), "empty_file": pa.string(), "files": pa.int64()}
)


def read_html_files(spark: SparkSession, folder: str, attempt: int = 1) -> DataFrame:
    """Read each UTF-8 file as a successful fetch with the given attempt number, using its path as `url`.

    Misnamed and empty files are included so that Bronze validation rejects and records them. Spark's scan
    skips empty files, so the executors list those separately using the PyArrow file system API.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.html", recursiveFileLookup=True
    )
    listing_df = walk(
        spark, partial(_list_folders, Folder(spark, folder).uri), _LISTING_SCHEMA
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        listing_df.agg(F.sum("files")).first()[0] // FILES_PER_TASK,
    )
    html = make_valid_utf8(col("content").cast("string")).alias("html")
    non_empty_df = files_df.select(
        _path_to_url(col("_metadata.file_path")), html
    ).coalesce(num_tasks)
    empty_df = listing_df.dropna(subset="empty_file").select(
        _path_to_url(col("empty_file")), lit("").alias("html")
    )
    return non_empty_df.unionByName(empty_df.hint("rebalance")).select(
        regexp_extract("url", _FILE_NAME, 1).try_cast("long").alias("list_id"),
        regexp_extract("url", _FILE_NAME, 2).alias("run_id"),
        lit(attempt).alias("attempt"),
        "url",
        lit(200).alias("status"),
        "html",
    )


def _path_to_url(path: Column) -> Column:
    return regexp_replace(path, r"\A(\w+):///", "$1:/").alias("url")


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each directory's subdirectories, empty HTML files and HTML file count. Like Spark, skip hidden entries."""
    fs, base = FileSystem.from_uri(root)
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        entries = [
            info
            for info in fs.get_file_info(FileSelector(base + folder))
            if info.base_name[0] not in "._"
        ]
        pages = [info for info in entries if info.is_file and info.extension == "html"]
        subdirs = [
            {"folder": f"{folder}/{info.base_name}"}
            for info in entries
            if info.type == FileType.Directory
        ]
        empty = [
            {"empty_file": root + quote(f"{folder}/{info.base_name}", "/=")}
            for info in pages
            if not info.size
        ]
        yield pa.RecordBatch.from_pylist(
            [{"files": len(pages)}, *subdirs, *empty], _LISTING_SCHEMA
        )
