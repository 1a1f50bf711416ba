"""Where the warehouse keeps its silver, gold and analytics tables.

Plain Parquet cannot be overwritten while a job reads it, and an upsert
reads its own target.  Each write of a layered table therefore goes to a
new numbered version folder, ``<root>/<layer>/<table>/v=<n>``, and a reader
takes the highest version whose write completed (it has ``_SUCCESS``).
Writers never touch an existing version, so a failed or replayed write
cannot damage the table a reader sees.  A streaming batch writes version
``batch_id + 1`` and reads the highest version below it, so replaying a
batch rewrites the same version from the same input.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_size(spark: SparkSession, path: str) -> int:
    """Bytes of the file or of all files below the folder at ``path``, 0 if there is none."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def complete_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path`` whose write completed, by name."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return [f"{path}/{name}" for name in sorted(names) if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))]


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _numbered(self, layer: str, name: str):
        """(version, folder) pairs of a table, newest first, complete or not."""
        fs, p, _ = _fs(self.spark, self.table_dir(layer, name))
        if not fs.exists(p):
            return fs, []
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v=") and leaf[2:].isdigit():
                found.append((int(leaf[2:]), status.getPath()))
        return fs, sorted(found, key=lambda x: -x[0])

    def versions(self, layer: str, name: str) -> list[int]:
        """Completed versions of a table, ascending."""
        fs, numbered = self._numbered(layer, name)
        jvm = self.spark.sparkContext._jvm
        return sorted(v for v, path in numbered if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))

    def latest_version(self, layer: str, name: str, below: int | None = None) -> int | None:
        """The newest completed version (below ``below`` when given).  One
        listing, then completion markers are probed from the newest down, so
        the cost does not grow with the number of old versions."""
        fs, numbered = self._numbered(layer, name)
        jvm = self.spark.sparkContext._jvm
        for v, path in numbered:
            if below is not None and v >= below:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                return v
        return None

    def read(self, layer: str, name: str, below: int | None = None) -> DataFrame | None:
        """The newest completed version (below ``below`` when given), or None."""
        v = self.latest_version(layer, name, below)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.table_dir(layer, name)}/v={v}")

    def size(self, layer: str, name: str, version: int) -> int:
        """Bytes of the files that hold one version of a table."""
        return stored_size(self.spark, f"{self.table_dir(layer, name)}/v={version}")

    def write(self, df: DataFrame, layer: str, name: str, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version (the next number unless given) and
        return a scan of what was written."""
        if version is None:
            latest = self.latest_version(layer, name)
            version = 0 if latest is None else latest + 1
        path = f"{self.table_dir(layer, name)}/v={version}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)  # old versions stay, so size counts
        return self.spark.read.parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it.

    Only for results that do not read the table they replace."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_together(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table writes from concurrent driver threads, so
    their Spark jobs share the cluster instead of queueing; returns each
    task's result by name.  An error in any task is raised."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
