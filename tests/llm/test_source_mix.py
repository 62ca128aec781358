"""The turns of the source mix: exact per source, even in every stretch, and what documents get from them."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dropline.llm import mixing


def shares(sizes: dict, most: int = 3) -> dict:
    """Targets by sharing out again and again what goes beyond a source's cap."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in full]
        level = left / sum(weights[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weights[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weights[s] for s in open_}
        for s in over:
            full[s] = float(most * sizes[s])
            left -= full[s]


def test_turns_meet_every_target_and_are_spread_evenly(spark):
    sources = spark.createDataFrame([("a", 90_000, 41_234.0), ("b", 700, 2100.0), (None, 30_000, 61_111.4), ("c", 5, 7.0), ("d", 9, 0.0),
                                     ("e", 0, 0.0)], "source string, source_size long, target double")
    turns = sorted(mixing.schedule(sources, block=100).collect(), key=lambda r: r.turn)
    assert [r.turn for r in turns] == list(range(len(turns)))
    words, number = Counter(), Counter(r.source for r in turns)
    for r in turns:
        words[r.source] += r.words
    assert words == {"a": 41_234, "b": 2100, None: 61_111, "c": 7}
    given = Counter()
    for i, r in enumerate(turns, 1):
        given[r.source] += 1
        assert all(abs(given[s] - i * n / len(turns)) <= 4 for s, n in number.items())
    # A source gives its blocks in order, over and over.
    for s, size in (("b", 700), (None, 30_000)):
        blocks = [r.block for r in turns if r.source == s]
        assert blocks == [i % -(-size // 100) for i in range(len(blocks))]


@pytest.mark.parametrize("block", [7, 4096])
def test_documents_get_what_the_turns_take(spark, block):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 3, 30, 200])), rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(300)]
    rows += [(1000, "one two", "tiny"), (1001, None, "none")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table, block=block).collect()
    sizes, line = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = {r.doc_id: r.h for r in table.select("doc_id", F.xxhash64("doc_id", F.lit(0)).alias("h")).collect()}
    for i, text, source in sorted(rows, key=lambda r: order[r[0]]):
        line[source] += [i] * len((text or "").split())
    expected = Counter()
    targets = shares(sizes)
    for source, ids in line.items():
        expected.update(ids[n % len(ids)] for n in range(round(targets[source])) if ids)
    assert {r.doc_id: r.taken for r in got} == {i: expected[i] for i, _, _ in rows}
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] for r in got)
    assert all(r.copies == len(r.turns) == len(set(r.turns)) and abs(r.copies * r.size - r.taken) <= r.size for r in got)
