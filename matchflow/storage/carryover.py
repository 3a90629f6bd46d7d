"""State persisted between micro-batches."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchflow.storage.folders import Folder

_NOTE, _ROWS = "note.json", "rows"


class BatchStateStore:
    """Stores JSON metadata and optional state rows per batch. Each run retains only its last two entries.

    A retried batch reads the same state from the previous batch, so it produces the same result.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._written: set[int] = set()

    def last_number(self, before: float = math.inf) -> int:
        """Return the highest stored batch number below ``before``, or -1 if there is none."""
        return max(
            (number for number in map(int, self.folder.names()) if number < before),
            default=-1,
        )

    def note(self, batch_number: int) -> dict:
        """Return the metadata stored for ``batch_number``, or an empty dict if there is none."""
        file = self.folder / str(batch_number) / _NOTE
        return json.loads(file.read_text()) if file.exists() else {}

    def rows(self, batch_number: int, schema: str) -> DataFrame:
        return (self.folder / str(batch_number) / _ROWS).read_parquet(schema)

    def leave(
        self, batch_number: int, metadata: Mapping, state_df: DataFrame | None = None
    ) -> None:
        """Save the batch's state unless it exists, and delete the entry from two batches ago if this run wrote it."""

        def write_state(staging: Folder) -> None:
            (staging / _NOTE).write_text(json.dumps(metadata))
            if state_df is not None:
                (staging / _ROWS).write_parquet(state_df)

        if self.folder.commit(str(batch_number), write_state):
            self._written.add(batch_number)
        if batch_number - 2 in self._written:
            self._written.remove(batch_number - 2)
            (self.folder / str(batch_number - 2)).discard()
