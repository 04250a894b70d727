"""Read and write landing directories (``<folder>/<kind>/<file>``), where depots deliver their exports.

File names in a landing directory may be percent-encoded. This supports names that Spark would otherwise skip or
fail on, such as those starting with '_' or containing ':'.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from copy import copy
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    try_url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from fleetmill.sources.filesystem import StoragePath, as_pattern, list_scanned_paths

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Paths = str | Sequence[str]

MAX_INLINE_BYTES = 2**20
# Input limit per core for each micro-batch when processing a backlog.
STREAM_BYTES_PER_CORE = 2**28
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File extensions that make Spark treat a text file as compressed.
COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Encoding can push a name past the file system's length limit. This separator splits it across subdirectories.
_CONTINUED = "%/%"


class FileSource:
    """A recursive file source over a landing directory, or over any files and directories of a single ``kind``.

    Each file is named by its path relative to the closest common parent directory. Files matched by overlapping
    paths are read only once. Raises ``FileNotFoundError`` if a path doesn't exist.
    """

    def __init__(
        self, spark: SparkSession, paths: Paths | StoragePath, kind: str | None = None
    ) -> None:
        input_paths = [
            StoragePath(spark, path)
            for path in (paths if isinstance(paths, (list, tuple)) else [paths])
        ]
        for input_path in input_paths:
            if not input_path.exists():
                raise FileNotFoundError(f"No such file or folder: {input_path}")
        unique_paths = {*map(str, input_paths)}
        dir_prefixes = tuple(
            f"{path}".rstrip("/") + "/" for path in input_paths if path.is_folder()
        )
        self._patterns = [
            as_pattern(path)
            for path in sorted(unique_paths)
            if not path.startswith(dir_prefixes)
        ]
        self._root = posixpath.commonprefix(
            [
                f"{path}/" if f"{path}/" in dir_prefixes else path
                for path in unique_paths
            ]
        )
        self._root = self._root.rpartition("/")[0]
        self._spark = spark
        self._kind = kind
        self._is_wanted = lit(True)

    def where(self, condition: Column) -> FileSource:
        """Return a copy filtered by a condition on ``file_name``. Excluded files are never opened."""
        filtered_source = copy(self)
        filtered_source._is_wanted = self._is_wanted & condition
        return filtered_source

    def whole(self) -> DataFrame:
        """Return ``file_name``, ``kind``, ``path``, ``length`` and ``content`` for each non-empty file."""
        return self._described(self._scan("binaryFile"), "content")

    def lines(self, file_filter: Column) -> DataFrame:
        """Read the matching files in parallel as ``line`` and ``place`` (its sort key), decompressing if needed."""
        lines_df = self._scan("text", lineSep="\n")
        lines_df = self._described(
            lines_df,
            col("value").alias("line"),
            col("_metadata.file_block_start").alias("place"),
        )
        return lines_df.where(file_filter).withColumn(
            "place", struct("place", monotonically_increasing_id())
        )

    def read(self) -> DataFrame:
        """Like ``whole``, but include empty files and leave ``content`` null for large files, to be read by path."""
        scan_df = self._scan("binaryFile")
        files_df = self._gathered(scan_df)
        return _drop_large_contents(files_df).unionByName(
            self.empty_ones(list_scanned_paths(scan_df), files_df)
        )

    def stream(self) -> DataFrame:
        """Stream files as they arrive in a single directory. Like ``read``, but empty files are skipped."""
        reader = (
            build_stream_reader(self._spark)
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return _drop_large_contents(
            self._gathered(reader.load(*self._patterns, format="binaryFile"))
        )

    def empty_ones(self, listed_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
        """Return rows for zero-length files, which Spark lists but omits from the scan."""
        empty_files_df = listed_df.select(_normalize_path(col("path"))).join(
            scanned_df.select("path"), "path", "left_anti"
        )
        empty_file_cols = lit(0).alias("length"), lit(b"").alias("content")
        return empty_files_df.select(
            *self._origin(col("path")), "path", *empty_file_cols
        ).where(self._is_wanted)

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        return self._spark.read.load(
            self._patterns, file_format, recursiveFileLookup=True, **options
        )

    def _gathered(self, scan_df: DataFrame) -> DataFrame:
        """Coalesce a binary file scan to cap its task count. Spark would start one per 32 files, however small."""
        return self._described(scan_df, "content").coalesce(
            _max_file_tasks(self._spark)
        )

    def _described(self, scan_df: DataFrame, *columns: Column | str) -> DataFrame:
        path = _normalize_path(col("_metadata.file_path"))
        length = col("_metadata.file_size").alias("length")
        return scan_df.select(*self._origin(path), path, length, *columns).where(
            self._is_wanted
        )

    def _origin(self, path: Column) -> tuple[Column, Column]:
        """Derive ``file_name`` and ``kind`` from a path. Nested directories stay in the name to keep it unique."""
        relative_path = replace(substr(path, lit(len(self._root) + 2)), lit(_CONTINUED))
        if self._kind is not None:
            return _url_decode(relative_path).alias("file_name"), lit(self._kind).alias(
                "kind"
            )
        subfolder, name = (
            regexp_extract(relative_path, r"(?s)\A(?:([^/]*)/)?(.*)", group)
            for group in (1, 2)
        )
        return _url_decode(name).alias("file_name"), _url_decode(subfolder).alias(
            "kind"
        )


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader, capping file listing parallelism unless the session already configures it.

    By default Spark starts one listing task per file. It reads the setting on every micro-batch, so the session
    config is not restored afterwards.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, _max_file_tasks(spark))
    return spark.readStream.option(
        "maxBytesPerTrigger",
        STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


def unpack_files(archive_df: DataFrame, folder: str) -> None:
    """Write each row of an archive table (``file_name``, ``kind``, ``content``) as a file in a landing directory.

    Files are written atomically on the executors, so task retries are safe.
    """
    root = str(StoragePath(archive_df.sparkSession, folder).make_folder())

    def encode_name(name: str) -> str:
        unsafe_pattern = rf"\A[._]|_\Z|(?={COMPRESSION_SUFFIX_PATTERN}\Z)\."
        encoded_name = re.sub(
            unsafe_pattern,
            lambda match: f"%{ord(match[0]):02X}",
            quote(name, safe=" ()"),
        )
        return _CONTINUED.join(re.findall(".{1,200}", encoded_name))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_path(root)
        for batch in batches:
            for name, kind, content in zip(*batch.columns):
                path = posixpath.join(
                    base_path, encode_name(kind.as_py()), encode_name(name.as_py())
                )
                temp_path = posixpath.join(base_path, f".{uuid.uuid4().hex}")
                fs.create_dir(posixpath.dirname(path))
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, path)
            yield batch.select(["file_name"])

    files_df = archive_df.select("file_name", "kind", col("content").cast("binary"))
    files_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _max_file_tasks(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _drop_large_contents(files_df: DataFrame) -> DataFrame:
    is_small = col("length") <= MAX_INLINE_BYTES
    return files_df.where(is_small).unionByName(
        files_df.where(~is_small).drop("content"), allowMissingColumns=True
    )


def _normalize_path(url: Column) -> Column:
    """Normalize a URL-encoded path from Spark's file listing to the ``StoragePath`` string format."""
    return regexp_replace(_url_decode(url), r"\A(\w+):///", "$1:/").alias("path")


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
