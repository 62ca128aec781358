"""Removal of passages that an earlier document already holds, however few words it shares otherwise.

Suffix automata of reference passages find them: a document's words are followed through an automaton,
which tells at every word how long a match ends there and which document holds it first.

An automaton of all documents fits nowhere, and sending every shard of it past every document would cost
the square of the corpus.  So shards are cut by content.  Every window of ``WIDTH`` words has an anchor,
the ``ANCHOR`` of its words with the smallest hash, and equal windows have equal anchors.  Windows in a row
with one anchor form a passage; passages are brought together by anchor, each distinct one once, and those
of an anchor that only one document has are left out before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.shingles import mix64, word_hashes
from dropline.llm.storage import written
from dropline.llm.suffix_automaton import SuffixAutomaton
from dropline.llm.words import parts

#: Words of a window; a window that an earlier document holds goes.
WIDTH = 50
#: Words of an anchor, and the number of places it can have in a window.
ANCHOR = 16
PLACES = WIDTH - ANCHOR + 1
#: Words from which an automaton is full.
SHARD = 40_000
#: Distinct passages from which the windows of an anchor are compared by digest: too many for automata.
CROWDED = 10_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE = ["anchor", "digest"]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _ODD ^ right)


def window_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and digest of every window of ``WIDTH`` words, given the words' hashes."""
    if len(codes) < WIDTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    grams, size = codes, 1
    while size < ANCHOR:
        grams, size = _joined(grams[:-size], grams[size:]), size * 2
    n = len(codes) - WIDTH + 1
    digest = grams[:n]
    for at in (ANCHOR, 2 * ANCHOR, WIDTH - ANCHOR):
        digest = _joined(digest, grams[at:at + n])
    least, size = mix64(grams), 1
    while size * 2 <= PLACES:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    return np.minimum(least[:n], least[PLACES - size:PLACES - size + n]), digest


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's passages: anchor, digest, place and number of windows."""
    for batch in batches:
        for part in parts(batch):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]
            found = []
            for row, text in enumerate(texts):
                anchor, digest = window_hashes(word_hashes(b" " + text + b" ")[0])
                if not len(anchor):
                    continue
                change = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1], [True])))
                runs = np.diff(change)                  # repetitive text has long runs; they are cut
                pieces = -(-runs // PLACES)
                start = np.repeat(change[:-1], pieces) + PLACES * (
                    np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                windows = np.diff(np.append(start, len(anchor)))
                # The first and the last window hold every word of a passage between them.
                whole = _joined(_joined(digest[start], digest[start + windows - 1]), windows.astype(np.uint64))
                found.append((np.full(len(start), row), anchor[start].view(np.int64), whole.view(np.int64), start, windows))
            if found:
                row, *columns = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), part.column("text_key").take(pa.array(row)),
                     *(pa.array(c, pa.int64()) for c in columns[:2]), *(pa.array(c, pa.int32()) for c in columns[2:])],
                    names=["doc_id", "text_key", *_PASSAGE, "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the passages that a document is asked for."""
    for batch in batches:
        for part in parts(batch):
            rows = []
            for doc, text, asked in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "asked")), strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                rows += [(a["anchor"], a["digest"], doc, b" ".join(words[a["start"]:a["start"] + a["windows"] + WIDTH - 1]))
                         for a in asked]
            if rows:
                kinds = [pa.int64()] * 3 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=[*_PASSAGE, "doc_id", "words"])


def _shards(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """The distinct passages of whole anchors, until an automaton is full."""
    shard, size = [], 0
    for _, same in groupby(rows, key=lambda row: row["anchor"]):
        for row in {row["digest"]: row for row in same}.values():
            row["words"] = row["words"].split()
            size += len(row["words"])
            shard.append(row)
        if size >= SHARD:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every distinct passage, the first document that holds each of its windows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard in _shards(rows):
        owners = [[row["doc_id"]] * (len(row["words"]) - WIDTH + 1) for row in shard]
        at = 0
        while at < len(shard):                          # more than one automaton only for a very frequent anchor
            end, size = at, 0
            while end < len(shard) and size < 2 * SHARD:
                size += len(shard[end]["words"])
                end += 1
            automaton = SuffixAutomaton((row["words"], row["doc_id"]) for row in shard[at:end])
            for i, row in enumerate(shard):
                owners[i] = [a if b is None else min(a, b)
                             for a, b in zip(owners[i], automaton.owners(row["words"], WIDTH), strict=True)]
            at = end
        yield pa.RecordBatch.from_arrays([*(pa.array([row[c] for row in shard], pa.int64()) for c in _PASSAGE),
                                          pa.array(owners, pa.list_(pa.int64()))], names=[*_PASSAGE, "owners"])


def _window_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of a passage with its own digest."""
    for batch in batches:
        for row in batch.to_pylist():
            found = window_hashes(word_hashes(b" " + row["words"] + b" ")[0])[1].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([row[c]] * len(found), pa.int64()) for c in (*_PASSAGE, "doc_id")),
                 pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)],
                names=[*_PASSAGE, "doc_id", "place", "window"])


_KEYS = "anchor long, digest long"


def _owners_by_digest(passages: DataFrame) -> DataFrame:
    """As ``_first_owners`` for anchors with any number of distinct passages; equal digests are equal windows."""
    windows = passages.mapInArrow(_window_digests, f"{_KEYS}, doc_id long, place int, window long").distinct()
    first = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("owner"))
    placed = F.array_sort(F.collect_list(F.struct("place", "owner")))
    return (windows.join(first, ["anchor", "window"]).groupBy(*_PASSAGE).agg(placed.alias("placed"))
            .select(*_PASSAGE, F.col("placed.owner").alias("owners")))


def repeated_windows(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, text_key, starts)``: where windows start that a document with a smaller id holds too.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, which tells rows of one id apart.
    """
    every = written(docs.where("doc_id is not null and text is not null").mapInArrow(
        _passages, f"doc_id long, text_key int, {_KEYS}, start int, windows int"), "passages")
    shared = (every.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least < most").select("anchor"))
    seen = written(every.join(shared, "anchor"), "shared-passages")
    distinct = seen.groupBy(*_PASSAGE).agg(F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("first"))
    frequent = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("anchor")

    def words(passages: DataFrame) -> DataFrame:
        asked = (passages.groupBy("first.doc_id", "first.text_key")
                 .agg(F.collect_list(F.struct(*_PASSAGE, "first.start", "first.windows")).alias("asked")))
        return docs.join(asked, ["doc_id", "text_key"]).select("doc_id", "text", "asked").mapInArrow(
            _cut, f"{_KEYS}, doc_id long, words binary")

    owners = (words(distinct.join(frequent, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_first_owners, f"{_KEYS}, owners array<long>")
              .unionByName(_owners_by_digest(words(distinct.join(frequent, "anchor", "left_semi")))))
    starts = F.expr("filter(transform(owners, (o, i) -> if(o < doc_id, start + i, -1)), s -> s >= 0)")
    return (seen.join(owners, _PASSAGE).select("doc_id", "text_key", starts.alias("starts")).where("size(starts) > 0")
            .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            texts, counts, removed, spans = [], [], [], []
            for text, starts in zip(part.column("text").to_pylist(), part.column("starts").to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                edges = np.zeros(len(words) + 1, np.int64)
                if starts:
                    at = np.unique(starts)
                    edges[at] += 1
                    edges[at + WIDTH] -= 1
                gone = np.cumsum(edges) > 0
                change = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0)).reshape(-1, 2).tolist()
                kept, last = [], 0
                for start, end in change:
                    kept += words[last:start]
                    last = end
                texts.append(b" ".join(kept + words[last:]).decode("utf-8", "surrogatepass"))
                counts.append(len(words))
                removed.append(int(gone.sum()))
                spans.append([{"start": a, "end": b} for a, b in change])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, kind)],
                names=["doc_id", "text", "n_words", "n_removed", "removed"])


def remove_repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``docs(doc_id, text)`` without the words that lie in a window an earlier document holds too.

    A window is ``WIDTH`` words in a row, compared as they stand; earlier means a smaller ``doc_id``.  Returns
    one row per document: ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` before,
    ``n_removed``, and ``removed`` (from and up to which word).  The first document with a passage keeps it, also
    if it repeats it.

    A null text has no words.  Documents with a null id lose nothing and take nothing from others.  Rows that
    share an id are documents of their own, neither earlier than the other.  An empty table gives an empty
    result; other columns are ignored.  ``crowded`` only decides how the windows of very frequent anchors are
    compared.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.hash("text").alias("text_key"))
    starts = repeated_windows(rows, crowded)
    return rows.join(starts, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        _kept, "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>")
