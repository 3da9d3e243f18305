"""A marker file that one send task uses to signal to the others that the load has stopped."""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
from pyarrow import fs


class StopFlag:
    """A task's handle to the stop flag at a URI in shared storage.

    Tasks have no access to Spark's file systems, so they use Arrow's. If Arrow cannot access the
    storage, the flag always reads as unset and each task stops at its own deadline.
    """

    def __init__(self, uri: str) -> None:
        self._store = self._path = None
        with suppress(OSError, pa.ArrowException):
            self._store, self._path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def set(self) -> None:
        """Signal all tasks to stop making new calls."""
        if self._store is not None:
            with suppress(OSError):
                self._store.open_output_stream(self._path).close()

    def is_set(self) -> bool:
        """Return whether any task has set the flag."""
        if self._store is not None:
            with suppress(OSError):
                return self._store.get_file_info(self._path).is_file
        return False
