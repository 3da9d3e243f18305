"""Replay stored tables as streams to backfill a streaming job or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowferry import storage
from rowferry.session import get_shuffle_partitions

_SETTING_LOCK = Lock()


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    out_dir: str,
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Run ``job`` with one stream per table and ``out_dir``. Row order is not preserved.

    For each entry in ``batches_per_run``, the job starts, processes that many micro-batches and
    stops, so every run after the first must recover from the job's checkpoint and outputs alone.
    Replaying into the same directory again delivers only the remaining data.
    """
    sources = [
        _ReplaySource(table, sum(batches_per_run), f"{out_dir}/replay/{index}")
        for index, table in enumerate(tables)
    ]
    spark = tables[0].sparkSession
    # AQE does not coalesce streaming shuffles, and every partition commits its state in every
    # micro-batch. The input size is known up front, so use it to cap the partition count.
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        2 * sum(source.n_files for source in sources),
    )
    for n_batches in batches_per_run:
        writer = job(
            *(source.deliver(n_batches) for source in sources), out_dir=out_dir
        )
        with _limit_shuffle_partitions(spark, max_partitions):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partitions. A stream keeps its initial setting."""
    with _SETTING_LOCK:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set("spark.sql.shuffle.partitions", min(original_partitions, limit))
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class _ReplaySource:
    """A table staged as Parquet files that are moved incrementally to a stream's input directory."""

    def __init__(self, table: DataFrame, n_batches: int, folder: str) -> None:
        self._spark = table.sparkSession
        self._schema = table.schema
        self._pending = f"{folder}/pending"
        self._arrived = f"{folder}/arrived"
        # Write about one file per input partition to preserve the table's parallelism.
        self._files_per_batch = table.rdd.getNumPartitions() // n_batches + 1
        self.n_files = n_batches * self._files_per_batch
        if not storage.exists(self._spark, self._arrived):
            table.repartition(self.n_files).write.parquet(self._pending)
            storage.make_folder(self._spark, self._arrived)

    def deliver(self, n_batches: int) -> DataFrame:
        """Move the next ``n_batches`` of files to the input directory and return its stream."""
        pending_files = storage.list_names(self._spark, self._pending)
        for name in pending_files[: n_batches * self._files_per_batch]:
            storage.move(
                self._spark, f"{self._pending}/{name}", f"{self._arrived}/{name}"
            )
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("maxFilesPerTrigger", self._files_per_batch).parquet(
            self._arrived
        )
