"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

import re
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 64 * 1024**3
# The directory name that Spark uses for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, interpreted as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        self._fs.create(self._path).close()

    def uri(self) -> str:
        """Return the fully qualified URI, encoded the same way as ``_metadata.file_path``."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def write_number(self, number: int | None) -> None:
        """Write a fixed-width integer to this file. ``None`` writes an empty file to mark the value as unknown."""
        with closing(self._fs.create(self._path)) as stream:
            stream.writeBytes("" if number is None else f"{number:20d}")

    def read_number(self) -> int | None:
        """Return the integer stored by :meth:`write_number`, or ``None`` if the file is missing, empty or partial."""
        if not self.exists() or self._fs.getFileStatus(self._path).getLen() != 20:
            return None
        with closing(self._fs.open(self._path)) as stream:
            return int(stream.readLine())

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller named and created in this run."""
        self._fs.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def stream_options(files_per_batch: int | None = None) -> dict[str, int | str]:
    """Return common file stream options that split a large backlog into micro-batches and accept files of any age.

    By default, Spark ignores files over a week older than the newest it has seen, which could skip restored files.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return rate_limit | {"maxFileAge": "36500d"}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream that also picks up files added later."""
    reader = spark.readStream.schema(schema).options(**stream_options(files_per_batch))
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def extract_partition_value(path: Column | str, partition_column: str) -> Column:
    """Extract the value of a ``<partition_column>=<value>`` directory from a file URI, or null if there is none."""
    value = F.nullif(
        F.regexp_extract(path, f"/{partition_column}=([^/]+)/", 1), F.lit("")
    )
    # Decode twice: Spark escapes the value in the directory name, then escapes that name in the URI.
    return F.when(value == NULL_PARTITION, "").otherwise(_unescape(_unescape(value)))


def extract_file_name(spark: SparkSession, root: str, path: Column | str) -> Column:
    """Derive the logical name of a file found under the input path ``root``.

    Use its ``file_name=`` partition value if present, and otherwise its path relative to ``root``, so that files
    with the same name in different directories do not collide. If ``root`` is a file or a glob pattern, the path
    is relative to the file's parent or to the deepest directory before any wildcard.
    """
    literal_prefix = re.sub(r"[^/]*[*?\[{].*", "", root) or "."
    location = Location(spark, literal_prefix)
    base_dir = urlsplit(location.uri()).path.rstrip("/")
    base_dir = base_dir.rpartition("/")[0] if location.is_file() else base_dir
    relative_path = F.regexp_replace(path, rf"^[^/]*(//[^/]*)?\Q{base_dir}\E/", "")
    return F.coalesce(
        extract_partition_value(path, "file_name"), _unescape(relative_path)
    )


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
