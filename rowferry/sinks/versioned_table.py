"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry import storage
from rowferry.operators.merge import latest_per_key

_VERSION = "_version"


class VersionedTable:
    """A table that writes each change to a new folder and commits it by writing a manifest.

    A job that fails midway therefore leaves the previous version intact. Versions start at 0 and
    are immutable, so a stream can pass its micro-batch id to make replays idempotent. The table
    owner is responsible for expiring the folders of old versions.

    Args:
        keys: The primary key columns. Without them, ``add`` only appends.
        max_folders: Compaction fan-in. ``add`` compacts this many changes into one folder, this
            many of those into another, and so on. Read and write amplification therefore grow
            only logarithmically with the number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_folders: int = 16,
    ) -> None:
        if max_folders < 2:
            raise ValueError("max_folders must be at least 2")
        self._spark = spark
        self._path = path
        self._keys = keys
        self._max_folders = max_folders

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        names = storage.list_names(self._spark, f"{self._path}/versions")
        return max((int(name.removesuffix(".json")) for name in names), default=-1)

    def read(self, version: int | None = None) -> DataFrame | None:
        """Return the snapshot at ``version`` (default: latest), or None if it does not exist."""
        manifest = self._note(self.latest_version() if version is None else version)
        return (
            None
            if manifest is None
            else self._current(manifest["folders"], manifest["schema"])
        )

    def changes(self, version: int) -> DataFrame | None:
        """Return the rows written in ``version``, or None if it does not exist."""
        manifest = self._note(version)
        return (
            None
            if manifest is None
            else self._current([manifest["changes"]], manifest["schema"])
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, by default as the next version."""
        self._commit(
            rows, self.latest_version() + 1 if version is None else version, [], 1
        )

    def add(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` by key, or append if there are no keys. Only the delta is written."""
        previous = self._note(version - 1)
        if version > 0 and previous is None:
            raise ValueError(f"{self._path} has no version {version - 1} to add to")
        previous = previous or {"folders": [], "n_changes": 0}
        self._commit(rows, version, previous["folders"], previous["n_changes"] + 1)

    def _commit(
        self, rows: DataFrame, version: int, base_folders: list[str], n_changes: int
    ) -> None:
        # Write even a replayed micro-batch: the stream only saves state when the batch is consumed.
        delta_folder, schema = self._write(rows, version)
        if self._note(version) is not None:
            return
        folders = [*base_folders, delta_folder]
        level_count = n_changes
        fan_in = self._max_folders
        while level_count % fan_in == 0:
            folders[-fan_in:] = [
                self._write(self._current(folders[-fan_in:], schema), version)[0]
            ]
            level_count //= fan_in
        manifest = {
            "folders": folders,
            "changes": delta_folder,
            "n_changes": n_changes,
            "schema": schema,
        }
        storage.write_note(self._spark, self._note_path(version), manifest)

    def _write(self, rows: DataFrame, version: int) -> tuple[str, dict]:
        folder = f"data/{version}-{uuid.uuid4().hex}"
        versioned_df = rows.withColumn(_VERSION, F.lit(version).cast("bigint"))
        versioned_df.write.parquet(f"{self._path}/{folder}")
        return folder, versioned_df.schema.jsonValue()

    def _current(self, folders: Sequence[str], schema: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema))
        rows = reader.parquet(*(f"{self._path}/{folder}" for folder in folders))
        if self._keys and len(folders) > 1:
            rows = latest_per_key(rows, self._keys, [_VERSION])
        return rows.drop(_VERSION)

    def _note(self, version: int) -> dict | None:
        return storage.read_marker(self._spark, self._note_path(version))

    def _note_path(self, version: int) -> str:
        return f"{self._path}/versions/{version}.json"
