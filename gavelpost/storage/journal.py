"""Append-only log of small, sequentially numbered entries that needs no directory listings."""

from __future__ import annotations

import json
from bisect import bisect_left

from gavelpost.storage.files import StoragePath

_ENTRY_FILE = "entry.json"


class Journal:
    """A write-once log that stores entry ``n`` (zero-based) at ``<folder>/<n>/entry.json``."""

    def __init__(self, folder: StoragePath) -> None:
        self._folder = folder
        self._known_length = 0

    def __len__(self) -> int:
        """Count entries by exponential search from the cached length, so long logs stay cheap."""

        def is_missing(position: int) -> bool:
            return not self._place(position).exists()

        start, step = self._known_length, 1
        while not is_missing(start + step - 1):
            start, step = start + step, 2 * step
        self._known_length = bisect_left(
            range(start + step - 1), True, lo=start, key=is_missing
        )
        return self._known_length

    def __getitem__(self, position: int) -> dict:
        return json.loads((self._place(position) / _ENTRY_FILE).read_text())

    def claim(self, position: int, entry: dict) -> bool:
        """Write the next entry, unless another writer has taken its number."""
        entry_folder = self._place(position)
        return not entry_folder.exists() and entry_folder.claim(
            _ENTRY_FILE, json.dumps(entry)
        )

    def _place(self, position: int) -> StoragePath:
        return self._folder / f"{position:09d}"
