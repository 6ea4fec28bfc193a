"""Writing results, guarding result paths, and the shared work folder."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession


class PathConflictError(ValueError):
    """A result path equals or overlaps another input or result path."""


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system Spark uses for it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    location, store = _file_system(spark, path)
    return store.exists(location)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system Spark uses for it,
    for readers and writers that don't know the cluster's default file system."""
    location, store = _file_system(spark, path)
    return store.makeQualified(location).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    location, store = _file_system(spark, path)
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def _normalise(path: str) -> tuple[str, str, str]:
    """Scheme, host and path as Spark would resolve them, local links followed."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        try:
            location, store = _file_system(spark, path)
            path = store.makeQualified(location).toString()
        except Py4JJavaError:
            pass  # a store that this machine can't open: compare the text
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return "file", "", os.path.realpath(parsed.path if parsed.scheme else path)
    return parsed.scheme, parsed.netloc, posixpath.normpath("/" + parsed.path.lstrip("/"))


def _overlap(a: str, b: str) -> bool:
    sa, na, pa = _normalise(a)
    sb, nb, pb = _normalise(b)
    if (sa, na) != (sb, nb):
        return False
    if pa == pb:
        return True
    return pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")


def check_result_paths(results: Iterable[str], inputs: Iterable[str]) -> None:
    """Fail when a result path equals, contains or lies inside an input path
    or another result path. Call it before anything is written."""
    results = list(results)
    inputs = list(inputs)
    for i, r in enumerate(results):
        for p in inputs:
            if _overlap(r, p):
                raise PathConflictError(f"result path {r!r} overlaps input path {p!r}")
        for other in results[i + 1 :]:
            if _overlap(r, other):
                raise PathConflictError(f"result paths {r!r} and {other!r} overlap")


def write_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` as unpartitioned Parquet, replacing what ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Checkpoints, streaming progress and intermediate tables go here. The
    setting belongs to the cluster; when it is missing the job cannot run
    safely on more than one machine, so this refuses rather than guessing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


_scratch: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder."""
    path = f"{shared_dir(spark)}/contrail/{label}-{uuid.uuid4().hex}"
    _scratch.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process got from `scratch_path`."""
    if path not in _scratch:
        raise ValueError(f"{path} is not a scratch folder of this run")
    location, store = _file_system(spark, path)
    store.delete(location, True)
    _scratch.discard(path)


def stored(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` written to a scratch folder and read back, and the folder.

    This cuts the lineage at a table every executor can read, and gives the
    planner the table's real size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def preview(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``df`` in a total ``order``, untruncated."""
    return df.orderBy(*order).limit(n)
