"""A folder of named tables, each replaced by writing a complete new version.

Spark cannot overwrite a Parquet path it is reading, and an overwrite that
fails half-way leaves nothing readable.  So every write goes to a new
version folder ``<root>/<name>/v<time>-<tag>``; Spark's job commit creates
``_SUCCESS`` there only when all files are in place, and readers always
take the newest version that has it.  A failed or stopped write leaves the
previous version current; a rerun simply writes another version.  Folder
operations go through Hadoop's FileSystem API, so the root may be HDFS or
an object store as well as a local path.
"""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
BUCKETS = "buckets"  # the folder of a version that lists the files of a table kept in buckets


def files_tag(spark: SparkSession, *paths: str) -> str:
    """A tag naming the files of some tables (path, size, modification time): the
    same for a rerun over the same input, another for any new input."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = hashlib.sha1()
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        fs, folders = path.getFileSystem(conf), [path]
        while folders:
            for st in fs.listStatus(folders.pop()):
                if st.isDirectory() and st.getPath() != path:
                    folders.append(st.getPath())
                seen.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return seen.hexdigest()[:16]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, not a folder of files."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(at) and not fs.getFileStatus(at).isDirectory()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, in order; none if it does not exist."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _complete(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/{SUCCESS}"))

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        base = f"{self.root}/{name}"
        return [v for v in self.folders(base) if v.startswith("v") and self._complete(f"{base}/{v}")]

    def current_path(self, name: str) -> str | None:
        done = self.versions(name)
        return f"{self.root}/{name}/{done[-1]}" if done else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a complete version of ``name`` was written with ``tag``."""
        return any(v.split("-", 1)[1] == tag for v in self.versions(name))

    def tag_of(self, name: str) -> str | None:
        done = self.versions(name)
        return done[-1].split("-", 1)[1] if done else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        if self._fs.exists(self._Path(f"{path}/{BUCKETS}")):
            return self.read_buckets(name, [r.path for r in self.bucket_list(name) if r.path])
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, tag: str = "w", partition_by=None) -> str:
        """Write ``df`` as the newest version of ``name`` and return its folder."""
        path = f"{self.root}/{name}/v{time.time_ns():020d}-{tag}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` beside the versions of ``name``, where readers do not see it, and return what
        is stored: the first step of a replacement that goes through the table itself."""
        path = f"{self.root}/{name}/coming-{time.time_ns():020d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def replaced_versions(self, name: str, keep: int = 2) -> list[str]:
        """Folders of complete versions older than the last ``keep`` that the current one does
        not refer to, for whoever owns the folder to delete once no job reads them."""
        used = {r.path.split("/")[0] for r in self.bucket_list(name) if r.path}
        return [f"{self.root}/{name}/{v}" for v in self.versions(name)[:-keep] if v not in used]

    # ------------------------------------- tables in buckets (see ``buckets``)
    def bucket_list(self, name: str) -> list[Row]:
        """(depth, prefix, path, rows, columns) of each bucket of the current version; empty if it has none."""
        path = self.current_path(name)
        if path is None or not self._fs.exists(self._Path(f"{path}/{BUCKETS}")):
            return []
        return self.spark.read.parquet(f"{path}/{BUCKETS}").collect()

    def read_buckets(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.bucket_list(name)[0].columns))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{name}/{p}" for p in paths))

    def commit_buckets(self, folder: str, buckets: list[tuple], columns: str) -> None:
        """Make the version in ``folder`` complete with its list of buckets."""
        rows = [(*b, columns) for b in buckets]
        (self.spark.createDataFrame(rows, "depth int, prefix int, path string, rows long, columns string")
         .coalesce(1).write.parquet(f"{folder}/{BUCKETS}"))
        self._fs.create(self._Path(f"{folder}/{SUCCESS}"), False).close()

    # ------------------------------------------------ tables made of parts
    def write_part(self, name: str, part: str, df: DataFrame, tag: str = "w") -> str:
        """Write one part (for example one arrival batch) of a multi-part table as a
        new complete version of that part; earlier attempts are left in place."""
        return self.write(f"{name}/{part}", df, tag)

    def has_part(self, name: str, part: str) -> bool:
        return self.exists(f"{name}/{part}")

    def part_paths(self, name: str, exclude: str | None = None) -> list[str]:
        """Newest complete version of every part of ``name``."""
        paths = []
        for part in self.folders(f"{self.root}/{name}"):
            if part != exclude:
                path = self.current_path(f"{name}/{part}")
                if path:
                    paths.append(path)
        return paths

    def read_parts(self, name: str, exclude: str | None = None) -> DataFrame | None:
        """All parts of ``name`` as one frame, or None when there are none."""
        paths = self.part_paths(name, exclude)
        return self.spark.read.parquet(*paths) if paths else None
