"""A bounded table of results inside a Python worker."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """``table[key]`` is ``compute(key)``, worked out once for keys that keep coming.

    After ``most`` new keys the table starts afresh, but still looks into the
    one before it, so that frequent keys stay and at most ``2 * most`` are held."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most, self.before = compute, most, {}

    def __missing__(self, key):
        found = self.before.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        self[key] = found
        return found
