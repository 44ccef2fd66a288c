"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """``recent[key]`` is ``make(key)``, computed once for as long as the key keeps coming.

    Holds up to twice ``most`` values. When the younger half is full it becomes the older one,
    and what nobody asked for since the last time is forgotten."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        if key in self.older:
            value = self.older[key]
        else:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
