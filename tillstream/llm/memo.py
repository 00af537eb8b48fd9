"""A bounded cache of results per word, for tasks that meet the same words again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """Maps a key to ``compute(key)``; starts anew once it holds ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
