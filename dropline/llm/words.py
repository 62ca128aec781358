"""Per-word results computed once per distinct word and gathered per text.

Texts repeat words, so models that depend on single words (language scores, embeddings, subword
ids) are evaluated on a worker's distinct words only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words a Python worker remembers before it starts afresh.
MAX_WORDS = 300_000
#: Characters of text handled at once; a longer text is handled alone.
MAX_TEXT = 4_000_000


class Numbering(dict):
    """Maps a word to its number, giving unseen words the next one."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n

    def codes(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class WordTable:
    """Rows of ``evaluate`` for every distinct word seen, found by the word's number."""

    def __init__(self, evaluate: Callable[[list[str]], np.ndarray], limit: int = MAX_WORDS):
        self.evaluate, self.limit = evaluate, limit
        self.numbers, self.rows = Numbering(), None

    def codes(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's white-space separated words; ``rows`` then covers them."""
        if len(self.numbers) > self.limit:
            self.numbers, self.rows = Numbering(), None
        out = [self.numbers.codes(t.split() if t else []) for t in texts]
        done = 0 if self.rows is None else len(self.rows)
        new = list(islice(self.numbers, done, None))
        if new or self.rows is None:
            rows = self.evaluate(new)
            self.rows = rows if self.rows is None else np.concatenate((self.rows, rows))
        return out


def parts(batch: pa.RecordBatch, text: str = "text", size: int = MAX_TEXT) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most about ``size`` bytes of text each, one row at least."""
    column = batch.column(text)
    lengths = np.asarray(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), np.int64) + 64
    group = (np.cumsum(lengths) - lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)
