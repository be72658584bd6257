"""Session helpers: the shared work folder where jobs land outputs, checkpoints and tables.

On a cluster every output must live on storage that all executors see. The cluster names
that storage in `spark.checkpoint.dir`; jobs create one fresh sub-folder per run under it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; where that is unset, the warehouse folder,
    which the driver and all executors share as well."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return posixpath.join(shared_root(spark), "cirrus-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when Spark can list `path` on its file system (local, HDFS or object store)."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with another value of a session setting, then put the old one back."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Files:
    """File operations on the file system of `path`, through the one Spark itself uses."""

    def __init__(self, spark: SparkSession, path: str):
        self.path_of = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path_of(path))

    def names(self, folder: str) -> list[str]:
        """Names of the files and folders in `folder`."""
        return sorted(x.getPath().getName() for x in self.system.listStatus(self.path_of(folder)))

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        return self.system.getContentSummary(self.path_of(path)).getLength()

    def make_folder(self, path: str) -> None:
        self.system.mkdirs(self.path_of(path))

    def rename(self, path: str, new_path: str) -> None:
        if not self.system.rename(self.path_of(path), self.path_of(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")
