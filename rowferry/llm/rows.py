"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.session import get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_BATCH_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 256

# Stack of previous values for each (session, config key), with one entry per active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_conf_overrides_lock = threading.Lock()


def pack(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack(packed_df: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack`` and append ``results``, replacing same-named ones."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in results.items()),
    )


def row_hash() -> Column:
    """Hash the ``row`` struct created by ``pack``. Uses JSON because Spark cannot hash maps."""
    return F.xxhash64(F.to_json("row"))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in (0, 1] that is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 1) / float(
        1 << 53
    )


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, keeping all rows if within the limit.

    Rows are filtered before the top-k, which would otherwise take ``limit`` from every partition.
    """
    random_value = uniform(seed, key)
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return rows.filter(random_value <= fraction).orderBy(random_value).limit(limit)


def map_groups(
    rows: DataFrame,
    key: str,
    order_by: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, amortizing call overhead for small groups.

    ``key`` must be an integer column with bounded group sizes. Each group is sorted by
    ``order_by``.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches, key):
            yield from func(groups).to_batches()

    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key, order_by).mapInArrow(
        process_partition, schema
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for steps that materialize their results.

    The config is session-wide. When contexts overlap, the last one to exit restores it.
    """
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        yield


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap the Parquet reader and Arrow batch sizes for actions run in this context.

    Spark's defaults suit narrow rows. A batch of texts can reach 64 MB, and each task holds several
    copies off-heap, where they cannot spill. Sizes already below the cap are left unchanged.
    """
    n_bytes = min(spark._jconf.arrowMaxBytesPerBatch(), _BATCH_BYTES)
    n_rows = min(spark._jconf.parquetVectorizedReaderBatchSize(), _BATCH_ROWS)
    with _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(n_bytes)), _override_conf(
        spark, _PARQUET_BATCH_ROWS_CONF, str(n_rows)
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session config until the last overlapping context exits."""
    with _conf_overrides_lock:
        _conf_overrides.setdefault((spark, setting), []).append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            spark.conf.set(setting, _conf_overrides[spark, setting].pop())
            if not _conf_overrides[spark, setting]:
                del _conf_overrides[spark, setting]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Split sorted batches on group boundaries, buffering each trailing group until complete."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
