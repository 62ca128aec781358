"""Near-duplicate groups by HyperMinHash sketches, banding and verification on full shingle sets.

The work is one pass over the texts, joins on small rows, and one shuffle of the texts that have a
similar one:

1. every text becomes a sketch and a fingerprint of its shingle set; equal sets collapse to the
   smallest id before anything is compared, so a group of exact copies costs one row;
2. bands of the sketch's registers give candidate buckets, and every member is linked with its
   bucket's smallest id only, so a bucket costs as many pairs as it has members; the pairs whose
   estimated similarity is not far off join texts into families;
3. within a family, the collision-corrected estimate picks the pairs that may reach the threshold,
   and full shingle sets confirm them.  A family too large for one block is first compared with its
   smallest id; what that leaves apart is compared block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm import hyperminhash as hm
from dropline.llm.components import connected_components
from dropline.llm.shingles import overlap, shingle_sets
from dropline.llm.storage import written

#: Chance that two texts right at the threshold share no band.
MISSED = 5e-5
#: Standard errors by which an estimate may fall short before a pair is dropped.
MARGIN = 5.0
#: Estimated similarity from which texts that share a bucket belong to one family, or less if two texts
#: that both reach the threshold with a third can be less similar.
FAMILY = 0.5
#: Shingles of the texts compared in one block.
BLOCK = 400_000


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = shingle_sets(part.column("text").to_pylist())
            prints = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else b"" for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                pa.array([hm.sketch(s).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "print", "registers"])


def band_width(percent: int) -> int:
    """Registers of a band: the most with which texts at the threshold are missed in ``MISSED`` cases at most."""
    return next((w for w in range(hm.BUCKETS, 1, -1)
                 if (1 - (percent / 100) ** w) ** (hm.BUCKETS // w) <= MISSED), 1)


def _bands(percent: int):
    """The keys of every text's bands."""
    width = band_width(percent)
    bands = hm.BUCKETS // width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                registers = _matrix(batch.column("registers"))[:, :bands * width]
                keys = np.concatenate([hm.band_keys(row, bands) for row in registers])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.repeat(batch.column("doc_id").to_numpy(), bands))],
                    names=["band", "id"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, hm.BUCKETS)


def _lowest(n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Smallest estimate with which sets of these sizes may still reach the threshold."""
    filled = hm.BUCKETS * (1 - np.exp(-np.maximum(n_a, n_b) / hm.BUCKETS))
    return threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / np.maximum(filled, 1.0))


def _related(percent: int):
    """Pairs similar enough to be of one family."""
    both = max(0.0, 2 * percent / 100 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                agree = (_matrix(batch.column("registers_a")) == _matrix(batch.column("registers_b"))).mean(axis=1)
                keep = hm.jaccard(agree, n_a, n_b) >= np.minimum(FAMILY, _lowest(n_a, n_b, both))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
                    pa.array(keep))
    return run


class _Block:
    """Texts of a family with their sketches and shingle sets, and the groups they form so far."""

    def __init__(self, rows: list[dict]):
        self.ids = [r["doc_id"] for r in rows]
        self.registers = np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(-1, hm.BUCKETS)
        self.sets = shingle_sets([r["text"] for r in rows])
        self.n = np.array([len(s) for s in self.sets])
        self.starts = np.cumsum(self.n) - self.n
        self.known, self.codes = np.unique(np.concatenate(self.sets), return_inverse=True)

    def shared(self, shingles: np.ndarray, among: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each of the given texts has."""
        if len(among) < 16:
            return np.array([overlap(self.sets[j], shingles) for j in among], np.int64)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        held = np.zeros(len(self.known), np.int32)
        held[at[self.known[at] == shingles]] = 1
        return np.add.reduceat(held[self.codes], self.starts)[among].astype(np.int64)

    def similar(self, other: _Block, i: int, among: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``among``, places in ``self``, whose sets reach the threshold with text i of ``other``."""
        n, mine, threshold = self.n[among], int(other.n[i]), percent / 100
        among = among[np.minimum(n, mine) >= threshold * np.maximum(n, mine)]
        if not len(among):
            return among
        n, sizes = self.n[among].astype(float), np.full(len(among), float(mine))
        score = hm.jaccard((self.registers[among] == other.registers[i]).mean(axis=1), sizes, n)
        among = among[score >= _lowest(sizes, n, threshold)]
        shared = self.shared(other.sets[i], among)
        return among[100 * shared >= percent * (self.n[among] + mine - shared)]


def _within(percent: int):
    """Links inside whole families, at most one fewer than a group has texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(sorted(row["members"], key=lambda r: r["doc_id"]))
                group = np.arange(len(block.ids))
                links = []
                for i in range(1, len(group)):
                    for j in block.similar(block, i, np.arange(i), percent):
                        if group[j] != group[i]:
                            links.append((block.ids[i], block.ids[j]))
                            group[group == group[i]] = group[j]
                yield _pairs(links)
    return run


def _across(percent: int):
    """Links between the texts a large family's smallest id leaves apart and the whole family."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                apart, members = _Block(row["apart"]), _Block(row["members"])
                everyone, links = np.arange(len(members.ids)), []
                joined = np.array([r["joined"] for r in row["members"]])
                for i, own in enumerate(apart.ids):
                    found = members.similar(apart, i, everyone, percent)
                    # One link to the group around the smallest id is as good as many.
                    main = found[joined[found]]
                    links += [(own, members.ids[j]) for j in [*main[:1], *found[~joined[found]]]
                              if members.ids[j] != own]
                yield _pairs(links)
    return run


def _with_smallest(percent: int):
    """Whether a text reaches the threshold with the smallest id of its family."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                family = part.column("family").to_pylist()
                new = {f: i for i, f in enumerate(family) if f not in known}
                if new:
                    texts = part.column("root_text").take(pa.array(list(new.values()))).to_pylist()
                    known = dict(zip(new, shingle_sets(texts), strict=True)) | {f: known[f] for f in family if f in known}
                keep = []
                for f, s in zip(family, shingle_sets(part.column("text").to_pylist()), strict=True):
                    n = overlap(known[f], s)
                    keep.append(100 * n >= percent * (len(s) + len(known[f]) - n))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("family")],
                                                 names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(p[k]) for p in links], pa.int64()) for k in (0, 1)],
                                      names=["a", "b"])


def _links(docs: DataFrame, firsts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` inside families, enough to connect whatever belongs together."""
    schema = "a long, b long"
    rows = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")).join(firsts, "doc_id")
    sizes = rows.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    rows = docs.join(rows.join(sizes, "family"), "doc_id")
    member = F.struct("doc_id", "text", "registers")
    small = (rows.where("blocks = 1").groupBy("family").agg(F.collect_list(member).alias("members"))
             .select("members").mapInArrow(_within(percent), schema))

    large = written(rows.where("blocks > 1").drop("n"), "families")
    roots = large.where("doc_id = family").select("family", F.col("text").alias("root_text"))
    stars = written(large.where("doc_id <> family").join(roots, "family").select("doc_id", "family", "text", "root_text")
                    .mapInArrow(_with_smallest(percent), schema), "links")
    near = stars.select(F.col("a").alias("doc_id"), F.lit(True).alias("joined"))
    large = (large.join(near, "doc_id", "left")
             .withColumn("joined", F.coalesce("joined", F.col("doc_id") == F.col("family")))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    whole = large.groupBy("family", "part").agg(
        F.collect_list(F.struct("doc_id", "text", "registers", "joined")).alias("members"))
    apart = large.where("not joined").groupBy("family", "part").agg(F.collect_list(member).alias("apart"))
    across = (apart.drop("part").join(whole.drop("part"), "family").select("apart", "members")
              .mapInArrow(_across(percent), schema))
    return small.union(stars).union(across)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when 100 * shared shingles >= ``percent`` * shingles of either;
    ``component_id`` is the smallest id that links lead to.  Shingles are five lower-cased words;
    a shorter text is one shingle.  Texts that are null, empty or blank have none and stay alone.
    A null id takes part in nothing and keeps a null component and ``kept`` true.  Repeated rows
    give repeated results.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    features = written(docs.mapInArrow(_features, "doc_id long, n_shingles long, print binary, registers binary"),
                       "sketches")
    linkable = features.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    firsts = written(linkable.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                     .select("doc_id", F.col("n_shingles").alias("n"), "registers"), "firsts")

    bands = firsts.select("doc_id", "registers").mapInArrow(_bands(percent), "band long, id long")
    leaders = bands.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("other")).where("b < other")
    stars = bands.join(leaders.select("band", "b"), "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct()

    def side(name: str) -> DataFrame:
        return firsts.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"),
                             F.col("registers").alias(f"registers_{name}"))

    families = connected_components(stars.join(side("a"), "a").join(side("b"), "b")
                                    .mapInArrow(_related(percent), "a long, b long"))
    groups = connected_components(_links(docs, firsts, families, percent))

    classes = (classes.join(groups, classes["first_id"] == groups["id"], "left")
               .select("print", F.coalesce("component", "first_id").alias("component")))
    out = features.select("doc_id", "n_shingles", "print").join(classes, "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
