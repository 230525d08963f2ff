"""Tables with one row per distinct word, filled as words turn up in a worker."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

import numpy as np


class Vocabulary:
    """``of`` gives named tables of rows for new words. Row 0 stands for padding, the
    row of no word. Beyond ``most`` words the tables start anew between calls."""

    def __init__(self, of: Callable[[list], dict[str, np.ndarray]], most: int = 400_000):
        self.of, self.most = of, most
        self.clear()

    def clear(self) -> None:
        self.rows: dict[Hashable, int] = {}
        self.tables = {k: x if len(x) else np.zeros((1, x.shape[1]), np.float32) for k, x in self.of([]).items()}
        self.used = 1

    def at(self, docs: Sequence[list]) -> list[np.ndarray]:
        """Row numbers of each document's words."""
        if len(self.rows) > self.most:
            self.clear()
        new = list({w for d in docs for w in d}.difference(self.rows))
        if new:
            end = self.used + len(new)
            for k, x in self.of(new).items():
                if end > len(self.tables[k]):
                    self.tables[k] = np.concatenate((self.tables[k], np.zeros((end, x.shape[1]), np.float32)))
                self.tables[k][self.used : end] = x
            self.rows.update(zip(new, range(self.used, end)))
            self.used = end
        return [np.fromiter(map(self.rows.__getitem__, d), np.int32, len(d)) for d in docs]
