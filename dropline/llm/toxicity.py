"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

A word enters the network as embeddings of the word, of its first letters and of its character
quadruples, so unseen forms of known words are recognised.  Embeddings start from how much oftener
toxic texts hold the word, its beginning or the quadruple.  Whole texts are scored in overlapping
windows; a logistic layer turns the windows' scores into the text's.  The network is trained in
numpy on a bounded sample of labelled texts and evaluated in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.fitting import fit_in_task, sample_by_hash
from dropline.llm.shingles import word_hashes
from dropline.llm.words import WordTable, parts, ragged_take

#: Words in a window, and between the starts of two windows.
WINDOW, STEP = 24, 16
#: Score from which a text counts as toxic.
THRESHOLD = 0.7
HIDDEN = 8
EMBEDDING = 6
WORD_BITS, GRAM_BITS = 18, 16
#: Labelled texts of each label the network is trained on, and windows taken from each at most.
SAMPLE_TEXTS = 1500
SAMPLE_WINDOWS = 8
#: Letters of a word's beginnings that have an embedding of their own.
BEGINNINGS = (6, 4)
_OTHER = regex.compile(r"[^\p{L}\p{N}]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Features:
    """What the network reads of words.

    ``word`` has per word the rows of its embeddings, one for the word and one for each beginning;
    ``grams`` the rows of all character quadruples, of which a word has ``sizes`` from ``first`` on.
    """

    word: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Features:
        letters = [_OTHER.sub("", w.lower()) or "-" for w in words]
        plain = [w.encode("utf-8") for w in letters]
        data = b" " + b"  ".join(plain) + b"   "
        hashes, start = word_hashes(data)
        rows = [hashes] + [word_hashes(f" {' '.join([f'{w[:n]}-{n}' for w in letters])} ".encode())[0] for n in BEGINNINGS]
        raw = np.frombuffer(data, np.uint8).astype(np.uint32)
        grams = ((raw[:-3] * np.uint32(31) + raw[1:-2]) * np.uint32(73856093)
                 ^ (raw[2:-1] * np.uint32(31) + raw[3:]) * np.uint32(19349663))
        grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        # A word of n bytes has the n quadruples that begin one place before its bytes.
        return cls((np.column_stack(rows) >> np.uint64(64 - WORD_BITS)).astype(np.int64), grams.astype(np.int64), start - 1,
                   np.array([len(p) for p in plain], np.int64))

    def of_words(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quadruples of the chosen words one after another, and where each word's begin."""
        sizes = self.sizes[which]
        return self.grams[ragged_take(self.first[which], sizes)], np.cumsum(sizes) - sizes


@dataclass
class Network:
    """Weights by name; ``text`` holds the logistic layer over a text's windows."""

    weights: dict[str, np.ndarray]
    text: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 5) -> Network:
        r = np.random.default_rng(seed)
        w = {"word": r.normal(0, 0.05, (1 << WORD_BITS, EMBEDDING)), "gram": r.normal(0, 0.05, (1 << GRAM_BITS, EMBEDDING))}
        for d in "fb":
            w["x" + d] = r.normal(0, 0.3, ((2 + len(BEGINNINGS)) * EMBEDDING, 3 * HIDDEN))
            w["h" + d] = r.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            w["c" + d] = np.zeros(3 * HIDDEN)
        w |= {"attend": r.normal(0, 0.3, 2 * HIDDEN), "out": r.normal(0, 0.3, 2 * HIDDEN), "bias": np.full(1, -1.0)}
        return cls({k: v.astype(np.float32) for k, v in w.items()}, np.zeros(4))

    def inputs(self, features: Features, which: np.ndarray) -> np.ndarray:
        """Embeddings of the chosen words: the word's own, its beginnings', then the mean of its quadruples'."""
        grams, begins = features.of_words(which)
        mean = np.add.reduceat(self.weights["gram"][grams], begins) / features.sizes[which][:, None]
        own = self.weights["word"][features.word[which]].reshape(len(which), -1)
        return np.concatenate((own, mean), axis=1).astype(np.float32)

    def projected(self, words: list[str]) -> np.ndarray:
        """What words add to the gates of both directions, computed once per distinct word."""
        if not words:
            return np.empty((0, 6 * HIDDEN), np.float32)
        x, w = self.inputs(Features.of(words), np.arange(len(words))), self.weights
        return np.concatenate((x @ w["xf"] + w["cf"], x @ w["xb"] + w["cb"]), axis=1)

    def windows(self, gates: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Logits of windows given as word numbers ``[window, place]``, -1 where a text has ended."""
        return forward(self.weights, gates, codes)[0]

    def logits(self, gates: np.ndarray, views: list[np.ndarray]) -> list[np.ndarray]:
        """Logits of every text's windows, computed for many texts at once."""
        codes = np.concatenate(views)
        out = [self.windows(gates, codes[a:a + 1024]) for a in range(0, len(codes), 1024)] or [np.empty(0)]
        return np.split(np.concatenate(out), np.cumsum([len(v) for v in views])[:-1])

    def score(self, logits: np.ndarray) -> float:
        """A text's score from those of its windows; without any it is 0."""
        return float(_sigmoid(np.dot(self.text, summary(logits)))) if len(logits) else 0.0


def forward(w: dict[str, np.ndarray], gates: np.ndarray, codes: np.ndarray, keep: bool = False):
    """Logits of windows; with ``keep`` also what the gradients need.  Arrays are ``[feature, window]``."""
    n, width = codes.shape
    held = np.ascontiguousarray(codes.T >= 0)
    full = held.all(axis=1)
    states = np.empty((width, 2 * HIDDEN, n), np.float32)
    kept: list[list[tuple]] = [[], []]
    for d, name in enumerate("fb"):
        own = gates[:, 3 * HIDDEN * d:3 * HIDDEN * (d + 1)]
        recurrent, h = np.ascontiguousarray(w["h" + name].T), np.zeros((HIDDEN, n), np.float32)
        for t in (range(width) if not d else range(width - 1, -1, -1)):
            x, r = own[codes[:, t]].T, recurrent @ h
            gate = np.tanh((x[:2 * HIDDEN] + r[:2 * HIDDEN]) * np.float32(0.5))
            gate *= np.float32(0.5)
            gate += np.float32(0.5)
            fresh = np.tanh(x[2 * HIDDEN:] + gate[:HIDDEN] * r[2 * HIDDEN:])
            if keep:
                kept[d].append((t, h, gate, fresh, r[2 * HIDDEN:]))
            after = fresh + gate[HIDDEN:] * (h - fresh)
            h = after if full[t] else np.where(held[t], after, h)
            states[t, HIDDEN * d:HIDDEN * (d + 1)] = h
    energy = np.where(held, np.einsum("h,thn->tn", w["attend"], states), np.float32(-1e9))
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", share, states)
    return w["out"] @ pooled + w["bias"][0], held, states, kept, share, pooled


def summary(logits: np.ndarray) -> np.ndarray:
    """What the last layer sees of a text: the strongest window, how many are strong, and their share."""
    p = _sigmoid(logits.astype(float))
    return np.array([1.0, np.clip(logits.max(), -8, 8) / 4, np.log1p(p.sum()), np.sqrt(p.mean())])


def cut(codes: np.ndarray) -> np.ndarray:
    """All windows of a text's word numbers, the last ones filled up with -1."""
    if not len(codes):
        return np.empty((0, WINDOW), np.int64)
    count = max(1, -(-(len(codes) - WINDOW) // STEP) + 1)
    padded = np.full((count - 1) * STEP + WINDOW, -1)
    padded[:len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _log_odds(rows: list[np.ndarray], y: np.ndarray, size: int) -> np.ndarray:
    """Per row of an embedding, the log of how much oftener toxic texts hold it, drawn to 0 where rare."""
    counts = np.zeros((2, size))
    for own, label in zip(rows, y.astype(int), strict=True):
        counts[label][np.unique(own)] += 1
    rate = (counts + 1) / (np.bincount(y.astype(int), minlength=2)[:, None] + 2)
    return np.log(rate[1] / rate[0]) * (counts.sum(0) / (counts.sum(0) + 3))


def fit(texts: list[str], labels: list[int], epochs: int = 6, batch: int = 512, seed: int = 5) -> Network:
    """Trains the network on windows that carry their text's label, then the layer over all windows."""
    net, r = Network.fresh(seed), np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    table = WordTable(lambda words: np.zeros((len(words), 0)), limit=1 << 60)
    codes = table.codes(texts)
    use = np.array([len(c) > 0 for c in codes], bool)
    y, codes = y[use], [c for c in codes if len(c)]
    if not len(y) or y.min() == y.max():
        net.text = np.array([6.0 if len(y) and y[0] else -6.0, 0, 0, 0])
        return net
    words = list(table.numbers)
    features, w = Features.of(words), net.weights
    odds = _log_odds([features.word[c].ravel() for c in codes], y, 1 << WORD_BITS)
    w["word"][:, 0] = odds
    w["gram"][:, 0] = _log_odds([features.of_words(np.unique(c))[0] for c in codes], y, 1 << GRAM_BITS)
    telling = odds[features.word].max(axis=1)

    views = [cut(c) for c in codes]
    chosen = []
    for view, toxic in zip(views, y, strict=True):
        # The windows with the most telling words; of texts that aren't toxic as many others, too.
        best = np.argsort(-np.where(view >= 0, telling[view], -9).max(axis=1), kind="stable")
        half = SAMPLE_WINDOWS // 2
        chosen.append(view[np.concatenate((best[:half], r.permutation(best[half:])[:0 if toxic else half]))])
    windows, target = np.concatenate(chosen), np.repeat(y, [len(c) for c in chosen])
    dense = [k for k in w if k not in ("word", "gram")]
    moments = {k: (np.zeros_like(w[k]), np.zeros_like(w[k])) for k in dense}
    step = 0
    for epoch in range(epochs):
        order, rate = r.permutation(len(windows)), 0.02 * (1 - epoch / epochs) + 0.002
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            used, local = np.unique(windows[rows], return_inverse=True)
            local = local.reshape(len(rows), WINDOW)
            if used[0] == -1:
                used, local = used[1:], local - 1
            x = net.inputs(features, used)
            grads, dx = _gradients(w, x, local, target[rows])
            step += 1
            for k in dense:
                m, v = moments[k]
                m += 0.1 * (grads[k] - m)
                v += 0.01 * (grads[k] ** 2 - v)
                w[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
            grams, _ = features.of_words(used)
            sizes = features.sizes[used]
            _add(w["word"], features.word[used].ravel(), -10 * rate * dx[:, :-EMBEDDING].reshape(-1, EMBEDDING))
            _add(w["gram"], grams, np.repeat(-10 * rate * dx[:, -EMBEDDING:] / sizes[:, None], sizes, axis=0))
    net.text = _logistic(np.array([summary(v) for v in net.logits(net.projected(words), views)]), y)
    return net


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds every value to its row of ``table``; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    begins = np.flatnonzero(np.diff(rows[order], prepend=-1))
    table[rows[order][begins]] += np.add.reduceat(values[order], begins)


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, codes: np.ndarray, target: np.ndarray):
    """Gradients of the mean log loss of a batch of windows, by name, and those of the inputs ``x``."""
    gates = np.concatenate((x @ w["xf"] + w["cf"], x @ w["xb"] + w["cb"]), axis=1)
    logits, held, states, kept, share, pooled = forward(w, gates, codes, keep=True)
    n, grads = len(codes), {}
    error = (_sigmoid(logits) - target) / n
    grads["out"], grads["bias"] = pooled @ error, np.array([error.sum()], np.float32)
    d_pooled = w["out"][:, None] * error
    d_share = np.einsum("thn,hn->tn", states, d_pooled)
    d_energy = share * (d_share - (share * d_share).sum(axis=0))
    grads["attend"] = np.einsum("tn,thn->h", d_energy, states)
    d_states = share[:, None] * d_pooled + d_energy[:, None] * w["attend"][:, None]
    dx = np.zeros_like(x)
    for d, name in enumerate("fb"):
        d_h, d_recurrent = np.zeros((HIDDEN, n), np.float32), np.zeros_like(w["h" + name])
        own = np.empty((codes.shape[1], n, 3 * HIDDEN), np.float32)
        for t, before, gate, fresh, inner in reversed(kept[d]):
            reset, keep = gate[:HIDDEN], gate[HIDDEN:]
            d_h = d_h + d_states[t, HIDDEN * d:HIDDEN * (d + 1)]
            m = d_h * held[t]
            d_fresh = m * (1 - keep) * (1 - fresh * fresh)
            d_keep = m * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * inner * reset * (1 - reset)
            through = np.concatenate((d_reset, d_keep, d_fresh * reset))
            own[t] = np.concatenate((d_reset, d_keep, d_fresh)).T
            d_recurrent += before @ through.T
            d_h = d_h - m * (1 - keep) + w["h" + name] @ through
        flat = codes.T.ravel()
        order = np.argsort(flat, kind="stable")
        order = order[np.searchsorted(flat[order], 0):]
        begins = np.flatnonzero(np.diff(flat[order], prepend=-1))
        d_gates = np.add.reduceat(own.reshape(-1, 3 * HIDDEN)[order], begins)
        grads["h" + name], grads["c" + name], grads["x" + name] = d_recurrent, d_gates.sum(axis=0), x.T @ d_gates
        dx += d_gates @ w["x" + name].T
    return grads, dx


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> Network:
    """A network from ``(doc_id, text, toxic)``: at most ``texts`` rows of each label, chosen by the hash of their id."""
    rows = labelled.where("text is not null").select("doc_id", "text", "toxic")
    clean, toxic = (sample_by_hash(rows.where(F.col("toxic") == label), texts) for label in (0, 1))

    def on_rows(rows: list[dict]) -> Network:
        rows = sorted(rows, key=lambda r: (str(r["doc_id"]), r["text"]))
        return fit([r["text"] for r in rows], [r["toxic"] for r in rows])

    return fit_in_task(clean.union(toxic), on_rows)


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, score)`` for whole texts, from 0 to 1, higher when toxicity is likelier.

    All overlapping windows of a text count.  Texts that are null, empty or blank score 0.  Every row
    gives one row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(net.projected, limit=250_000)
        for batch in batches:
            for part in parts(batch, size=2_000_000):
                views = [cut(c) for c in table.codes(part.column("text").to_pylist())]
                scores = [net.score(own) for own in net.logits(table.rows, views)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
