"""File and directory utilities for any Hadoop-compatible file system, including the cluster's shared work directory.

Existing paths are never overwritten or deleted. Retryable work writes to a new directory, and a marker file,
written last, distinguishes complete output from an abandoned attempt. This requires no atomic rename, so it is
also safe on object stores.
"""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_FINISHED_MARKER = "_FINISHED"


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size of a file in bytes, or None for a directory or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_subdir_sizes(spark: SparkSession, parent: str) -> dict[str, int]:
    """Map each immediate subdirectory's name to its size in bytes. The result is empty if ``parent`` doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    subdirs = (status.getPath() for status in statuses if status.isDirectory())
    return {
        subdir.getName(): fs.getContentSummary(subdir).getLength() for subdir in subdirs
    }


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(
        spark, path, (json.dumps(content, indent=2, ensure_ascii=False) + "\n").encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def mark_finished(spark: SparkSession, directory: str) -> None:
    write_bytes(spark, f"{directory}/{_FINISHED_MARKER}", b"")


def is_finished(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{_FINISHED_MARKER}")


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="homeworth-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that executor loss cannot change its contents."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def find_finished_attempt(spark: SparkSession, directory: str) -> str | None:
    """Return the path of the completed ``run_once`` attempt in ``directory``, if any."""
    attempt_dirs = (f"{directory}/{name}" for name in list_dir(spark, directory))
    return next(
        (
            attempt_dir
            for attempt_dir in attempt_dirs
            if is_finished(spark, attempt_dir)
        ),
        None,
    )


def run_once(
    spark: SparkSession, directory: str, write_fn: Callable[[str], object]
) -> str:
    """Return a completed attempt directory, first calling ``write_fn`` with a new one if no attempt has completed."""
    attempt_dir = find_finished_attempt(spark, directory)
    if attempt_dir is None:
        attempt_dir = f"{directory}/attempt-{uuid.uuid4().hex[:12]}"
        write_fn(attempt_dir)
        mark_finished(spark, attempt_dir)
    return attempt_dir
