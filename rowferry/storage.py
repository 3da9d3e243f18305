"""Helpers for shared storage, checkpoints and the JSON marker files that track job progress.

Files are accessed through the session's Hadoop file system, so any path Spark can write to is
supported. Files are never overwritten. Only ``temporary_folder`` deletes anything, and only the
directory it created.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Unlike the default Parquet codec, this halves the size of strings such as GUIDs.
COMPACT_CODEC = "zstd"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session that runs on one machine may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = root or tempfile.mkdtemp(prefix="rowferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory (default: shared storage) and read them back.

    Unlike a checkpoint, the result has accurate size statistics. Iterative joins need these,
    because an estimated size is squared on every iteration.
    """
    path = resolve_output_folder(rows.sparkSession, path, "table")
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like ``store``, but bucket by ``key`` so that joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"rowferry_{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(
        spark, resolve_output_folder(spark, None, "table")
    )
    path = fs.makeQualified(hadoop_path).toString()
    writer = rows.write.bucketBy(n_buckets, key).option("compression", COMPACT_CODEC)
    writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata requires a catalog table. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in shared storage."""
    if out_dir:
        return out_dir
    return f"{_scratch_folder.get() or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread stored in the context without an explicit path.

    Data that must outlive the context has to be written to a path resolved outside it.
    """
    with temporary_folder(spark, get_checkpoint_root(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's non-hidden entries in name order; empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if ``target`` exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a table's files, if any, to ``target``, preserving the partition directories."""
    names = list_names(spark, source)
    if names:
        make_folder(spark, target)
    for name in names:
        (move_files if "=" in name else move)(
            spark, f"{source}/{name}", f"{target}/{name}"
        )


def write_note(spark: SparkSession, path: str, note: Any) -> None:
    """Atomically write ``note`` to a new JSON marker file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON marker written by ``write_note``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
