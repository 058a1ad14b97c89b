"""A bounded dictionary of computed values that keeps those asked for again."""

from __future__ import annotations


class Recent(dict):
    """Computes a missing value and remembers it.

    New values wait in an older generation of at most twice the size and move up
    when they are asked for again, so the many that are needed only once never
    displace those in use.  When ``size`` values have moved up, they become the older
    generation.  At most three times the size is held.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def compute(self, key):
        raise NotImplementedError

    def worth_keeping(self, key) -> bool:
        return len(key) <= 100

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
            if self.worth_keeping(key):
                if len(self.older) >= 2 * self.size:
                    self.older.clear()
                self.older[key] = value
            return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
