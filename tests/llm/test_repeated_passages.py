"""Removed passages against a comparison of all windows, with shared passages planted in made-up documents."""

import random

import pytest

from dropline.llm.repeated_passages import WIDTH, remove_repeated_passages
from dropline.llm.suffix_automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, start string, anchor string"


def test_automaton_finds_the_smallest_owner_of_every_window():
    rng = random.Random(2)
    for _ in range(150):
        passages = [([rng.choice("ab") for _ in range(rng.randint(0, 14))], rng.randint(0, 9)) for _ in range(5)]
        automaton, asked = SuffixAutomaton(passages), [rng.choice("abc") for _ in range(12)]
        for width in (1, 3, 5):
            assert automaton.owners(asked, width) == [
                min((owner for words, owner in passages
                     if any(words[j:j + width] == asked[i:i + width] for j in range(len(words) - width + 1))), default=None)
                for i in range(len(asked) - width + 1)]


def all_windows(docs):
    """Removed words by comparing every window with every earlier document's."""
    windows = {doc: {tuple(w[i:i + WIDTH]) for i in range(len(w) - WIDTH + 1)} for doc, w in docs.items()}
    gone = {}
    for doc, words in docs.items():
        earlier = set().union(*(windows[d] for d in docs if d < doc))
        gone[doc] = {j for i in range(len(words) - WIDTH + 1) if tuple(words[i:i + WIDTH]) in earlier
                     for j in range(i, i + WIDTH)}
    return gone


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 70, 200)]
    docs = {}
    for doc in range(60):
        docs[doc] = new(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            docs[doc] += rng.choice(shared) + new(rng.randrange(0, 60))
    docs[60], docs[61] = ["ha"] * 400, ["ha"] * 120 + new(10)       # one word over and over
    docs[62], docs[63], docs[64] = docs[7], [], new(30_000) + shared[4]
    docs[65] = [w.upper() for w in docs[64][:200]]
    return docs


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_removed_words_match_all_windows(spark, documents, crowded):
    rows = [(doc, " \n".join(words) or None, "clash", "clash") for doc, words in documents.items()]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), crowded).collect()}
    for doc, gone in all_windows(documents).items():
        assert {j for span in got[doc].removed for j in range(span.start, span.end)} == gone, doc
        assert (got[doc].n_words, got[doc].n_removed) == (len(documents[doc]), len(gone))
        assert got[doc].text == " ".join(w for j, w in enumerate(documents[doc]) if j not in gone)


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (3, text), (3, text), (3, "x " + text), (5, text), (6, None), (7, "")]
    got = remove_repeated_passages(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 80, 0), (3, 80, 0), (3, 80, 0), (3, 81, 0), (5, 80, 80), (6, 0, 0), (7, 0, 0)]


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
