"""BPE encoding with an index of where every pair of symbols occurs.

The distinct words of a part of the data are laid out as one array of symbols.  An index maps each
pair that has a merge to all its positions.  Merges are applied in ascending rank, each at all its
positions at once; only the neighbours of a merged pair change, and their new pairs enter the
index.  Texts are then put together from the ids of their words.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.words import Numbering, parts, ragged_take

FILE = "word_bpe_49k.json"
#: Bytes of text whose new words are merged together, and distinct words a worker remembers.
PART = 10_000_000
MAX_WORDS = 400_000
#: What Python takes for white space though Unicode's White_Space property doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"[^\t-\r\x20\x85\xa0  -     　]+")


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes with a word-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = self.ids | self.special
        self.tokens = np.full(max(tokens.values()) + 1, "", object)
        for token, i in tokens.items():
            self.tokens[i] = token
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern)
        self.marks = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)))
        letters = _byte_letters()
        self.inner = np.array([self.ids[c] for c in letters], np.int32)
        self.last = np.array([self.ids[c + self.end] for c in letters], np.int32)
        pairs = [(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        self.left, self.right = left, right
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int32)
        keys = left << 32 | right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, -1 where it has none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def pieces(self, word: str) -> list[str]:
        """What a white-space separated word is split into before merging, lower-cased."""
        word = unicodedata.normalize("NFC", word)
        # Letters are lower-cased one by one, so a final sigma is no special case.
        return self.split.findall(word.replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        pieces = [[p.encode("utf-8", "surrogatepass") for p in self.pieces(w)] for w in words]
        numbers = Numbering()
        owned = [numbers.codes(p) for p in pieces]
        ids, lengths = self._merge(list(numbers))
        starts = np.cumsum(lengths) - lengths
        flat = np.concatenate(owned) if owned else np.empty(0, np.int64)
        per_word = np.zeros(len(words) + 1, np.int64)
        np.cumsum([len(o) for o in owned], out=per_word[1:])
        totals = np.concatenate(([0], np.cumsum(lengths[flat])))
        return ids[ragged_take(starts[flat], lengths[flat])], np.diff(totals[per_word])

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbol = self.inner[raw]
        symbol[ends - 1] = self.last[raw[ends - 1]]
        n = len(symbol)
        # Position n stands for "no neighbour" on both sides.
        symbol = np.append(symbol, np.int32(-1))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - sizes] = n
        after[n] = n
        before = np.append(before, n)

        index: dict[int, list[int]] = defaultdict(list)
        active: list[int] = []

        def enter(left: np.ndarray) -> None:
            ranks = self.ranks(symbol[left], symbol[after[left]])
            known = ranks >= 0
            for rank, at in zip(ranks[known].tolist(), left[known].tolist(), strict=True):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(at)

        enter(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            at = np.array(sorted(index.pop(rank)), np.int64)
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b:
                at = self._leftmost(at, after)
            elif len(at) > 1:
                at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            following = after[gone]
            after[at] = following
            inside = following < n
            before[following[inside]] = at[inside]
            earlier = before[at]
            enter(np.unique(np.concatenate((at[inside], earlier[earlier < n]))))
        kept = symbol[:n] >= 0
        counts = np.concatenate(([0], np.cumsum(kept)))
        return symbol[:n][kept], counts[ends] - counts[ends - sizes]

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping positions of a pair of equal symbols, every other one from the left."""
        out, used = [], -1
        for i in at.tolist():
            if i != used and (not out or i != out[-1]):
                out.append(i)
                used = int(after[i])
        return np.array(out, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with spaces between them."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    return Tokenizer(path)


class _Encoder:
    """Ids of the distinct words that a worker has seen."""

    def __init__(self, tokenizer: Tokenizer, limit: int = MAX_WORDS):
        self.tokenizer, self.limit = tokenizer, limit
        self.reset()

    def reset(self) -> None:
        self.numbers, self.ids = Numbering(), np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.numbers) > self.limit:
            self.reset()
        t = self.tokenizer
        codes = []
        for text in texts:
            if text and t.marks.search(text):
                words: list[str] = []
                at = 0
                for m in t.marks.finditer(text):
                    words += [*self._words(text[at:m.start()]), "\0" + m.group()]
                    at = m.end()
                words += self._words(text[at:])
            else:
                words = self._words(text or "")
            codes.append(self.numbers.codes(words))
        new = list(self.numbers)[len(self.starts):]
        plain = [w if w[0] != "\0" or w[1:] not in t.special else "" for w in new]
        ids, lengths = t.encode_words(plain)
        marked = [i for i, w in enumerate(plain) if not w]
        if marked:
            at = np.cumsum(lengths)[marked]
            ids = np.insert(ids, at, [t.special[new[i][1:]] for i in marked])
            lengths[marked] = 1
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate((self.ids, ids))
        self.starts, self.lengths = np.concatenate((self.starts, starts)), np.concatenate((self.lengths, lengths))
        return [self.ids[ragged_take(self.starts[c], self.lengths[c])] for c in codes]

    @staticmethod
    def _words(text: str) -> list[str]:
        return _WHITE.findall(text) if _SEPARATORS.search(text) else text.split()


def _encoded(path: str, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(load(path))
        for batch in batches:
            for part in parts(batch, size=PART):
                ids = encoder.encode(part.column("text").to_pylist())
                columns = [part.column("doc_id"), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())]
                if decode:
                    columns.append(pa.array([encoder.tokenizer.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])
    return run


def encode(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of whole texts, and ``decoded``, the text of the ids, if asked for.

    ``ids`` are packed little-endian unsigned 32-bit integers, as training shards hold them.  A null
    text is encoded as an empty one.  Special tokens are recognised in the text but none is added.
    Every row gives one row; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary" + ", decoded string" * decoded
    return docs.select("doc_id", "text").mapInArrow(_encoded(tokenizer_path(path), decoded), schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, text)`` from packed ids; null ids give an empty text."""
    where = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(where)
        for batch in batches:
            texts = [tokenizer.decode(np.frombuffer(i or b"", "<u4")) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def token_count(ids: str = "ids"):
    return F.floor(F.octet_length(ids) / 4).cast("long")
