"""Language identification by unigram piece models, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  The probability of
a word is the sum over all ways to cut it into pieces, found by a forward pass; a text's score is
the sum of its words' logarithms.  Piece probabilities are learned by expectation maximisation on
the word counts of a bounded sample of each language's labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.fitting import fit_each, sample_of_each
from dropline.llm.words import WordTable, parts

FILE = "byte_bpe_multi_50k.tiktoken"
#: Labelled texts of each language that the model is fitted on, and distinct words counted in them.
SAMPLE_TEXTS = 1000
SAMPLE_WORDS = 30_000
#: Longest piece in bytes.
PIECE = 10
#: Bytes of a word that are fitted together; pieces across the ends of a stretch aren't counted in the fit.
STRETCH = 30
#: Places looked up at once when a run of letters is scored, and runs times places.
PLACES, CELLS = 4096, 400_000
UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Each byte's probabilities are scaled up by this, so that long words don't vanish.
_SCALE = np.exp(2.0)


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of at most ``PIECE`` bytes from a vocabulary of base64 lines, lower case only."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    with open(path, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    return sorted({p for p in pieces if len(p) <= PIECE and p == p.lower()} | {bytes([b]) for b in range(256)})


def _hash(pieces: list[bytes]) -> np.ndarray:
    out = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        h = 0
        for b in piece:
            h = (h * 0x9E3779B97F4A7C15 + b + 1) & 0xFFFFFFFFFFFFFFFF
        out[i] = h
    return out


def _matrix(runs: list[bytes]) -> np.ndarray:
    """Runs of one length as rows of bytes."""
    return np.frombuffer(b"".join(runs), np.uint8).reshape(len(runs), -1)


@dataclass
class LanguageModel:
    """Piece probabilities per language; the last row, all zero, stands for no piece."""

    languages: list[str]
    keys: np.ndarray
    probabilities: np.ndarray

    def _edges(self, raw: np.ndarray) -> list[np.ndarray]:
        """Per piece length k the piece that starts at every place of every run; rows of ``raw`` are runs."""
        width = raw.shape[1]
        none, edges = len(self.keys), []
        h = np.zeros_like(raw, np.uint64)
        for k in range(1, min(PIECE, width) + 1):
            h = h[:, :width - k + 1] * _MULTIPLIER + raw[:, k - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, h.ravel()), none - 1).reshape(h.shape)
            edges.append(np.where(self.keys[at] == h, at, none))
        return edges

    def forward(self, runs: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per place, run and language the summed probability of everything before it, and the edges.

        For runs of one length, short enough for their probabilities to be numbers.
        """
        edges = self._edges(_matrix(runs))
        width = len(runs[0])
        alpha = np.zeros((width + 1, len(runs), len(self.languages)))
        alpha[0] = 1
        for end in range(1, width + 1):
            for k in range(1, min(PIECE, end) + 1):
                piece = edges[k - 1][:, end - k]
                alpha[end] += alpha[end - k] * self.probabilities[piece]
        return alpha, edges

    def log_probability(self, runs: list[bytes]) -> np.ndarray:
        """Logarithm of each run's probability per language, up to a constant per byte."""
        out = np.zeros((len(runs), len(self.languages)))
        order = np.argsort([len(r) for r in runs], kind="stable")
        lengths = np.array([len(runs[i]) for i in order])
        at = 0
        while at < len(order):
            end = min(at + max(1, CELLS // int(lengths[at])), int(np.searchsorted(lengths, lengths[at], side="right")))
            out[order[at:end]] = self._whole_runs(_matrix([runs[i] for i in order[at:end]]))
            at = end
        return out

    def _whole_runs(self, raw: np.ndarray) -> np.ndarray:
        """The forward sums over runs of one length, however long: only the last ``PIECE`` places are kept."""
        last = [np.ones((len(raw), len(self.languages)))]
        scaled = np.zeros_like(last[0])
        for begin in range(0, raw.shape[1], PLACES):
            first = max(0, begin - PIECE + 1)
            edges = self._edges(raw[:, first:begin + PLACES])
            for end in range(begin + 1, min(begin + PLACES, raw.shape[1]) + 1):
                total = np.zeros_like(scaled)
                for k, before in enumerate(last, 1):
                    total += before * self.probabilities[edges[k - 1][:, end - k - first]]
                last = [total, *last[:PIECE - 1]]
                if end % 32 == 0:                       # every byte is a piece, so no sum is zero
                    scaled += np.log(total)
                    last = [before / total for before in last]
        return scaled + np.log(last[0])

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word its log probability in each language, and its number of letter runs."""
        runs, owner = [], []
        for i, word in enumerate(words):
            for letters in _LETTERS.findall(word.lower()):
                runs.append(b" " + letters.encode("utf-8"))
                owner.append(i)
        out = np.zeros((len(words), len(self.languages) + 1))
        if runs:
            scores = np.column_stack((self.log_probability(runs), np.ones(len(runs))))
            at = np.array(owner)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            out[at[first]] = np.add.reduceat(scores, first)
        return out


def fit(counts: dict[str, dict[str, int]], pieces: list[bytes], rounds: int = 4) -> LanguageModel:
    """A model from word counts per language; each round re-estimates how often each piece is used."""
    languages = sorted(counts)
    keys = _hash(pieces)
    order = np.argsort(keys)
    sizes = np.array([len(pieces[i]) for i in order])
    scale = np.append(_SCALE ** sizes, 0.0)[:, None]
    start = np.append(1.0 / len(pieces) * np.ones(len(pieces)), 0.0)
    columns = []
    for language in languages:
        model = LanguageModel([language], keys[order], start[:, None] * scale)
        weights: dict[bytes, int] = {}
        for word, n in counts[language].items():
            data = b" " + word.lower().encode("utf-8")
            for a in range(0, len(data), STRETCH):
                weights[data[a:a + STRETCH]] = weights.get(data[a:a + STRETCH], 0) + n
        by_length: dict[int, list[bytes]] = {}
        for run in weights:
            by_length.setdefault(len(run), []).append(run)
        for _ in range(rounds):
            used = np.zeros(len(pieces) + 1)
            for runs in by_length.values():
                alpha, edges = model.forward(runs)
                n = np.array([weights[r] for r in runs], float)
                beta = np.zeros(alpha.shape[:2])
                width = len(beta) - 1
                beta[width] = n / np.maximum(alpha[width, :, 0], 1e-250)
                for begin in range(width - 1, -1, -1):
                    for k in range(1, min(PIECE, width - begin) + 1):
                        piece = edges[k - 1][:, begin]
                        p = model.probabilities[piece, 0] * beta[begin + k]
                        beta[begin] += p
                        used += np.bincount(piece, p * alpha[begin, :, 0], len(used))
            used[-1] = 0
            smoothed = used[:-1] + 0.05
            model.probabilities = np.append(smoothed / smoothed.sum(), 0.0)[:, None] * scale
        columns.append(model.probabilities[:, 0])
    return LanguageModel(languages, keys[order], np.column_stack(columns) if columns else np.zeros((len(keys) + 1, 0)))


def train(labelled: DataFrame, pieces: list[bytes], texts: int = SAMPLE_TEXTS,
          words: int = SAMPLE_WORDS) -> LanguageModel:
    """A model from ``(doc_id, text, lang)``: the ``words`` most frequent words of each language in ``texts``
    of its rows, chosen by the hash of their id.  However rare a language is, it is learned."""
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def on_rows(rows: list[dict]) -> np.ndarray:
        counts: Counter = Counter()
        for row in rows:
            counts.update(_LETTERS.findall(row["text"].lower()))
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
        return fit({"": dict(ranked[:words])}, pieces).probabilities[:, 0]

    found = fit_each(sample_of_each(rows, texts, "lang"), "lang", on_rows)
    model = fit({}, pieces)
    if found:
        model.languages = sorted(found)
        model.probabilities = np.column_stack([found[lang] for lang in model.languages])
    return model


#: Share of a text's words from which a language counts as one of the text's languages.
SHARE = 0.2


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for whole texts.

    ``score`` is the probability of the predicted language among the learned ones, all equally
    likely beforehand.  ``languages`` are those in which at least ``SHARE`` of the words are likeliest,
    as a text may quote another language.  Null texts and texts without a letter are ``und`` with score 0 and no languages; so is
    everything if no language was learned.  Every row gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = WordTable(model.score_words), np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in parts(batch):
                labels, scores, held = [], [], []
                for codes in table.codes(part.column("text").to_pylist()):
                    words = table.rows[codes]
                    total = words.sum(axis=0)
                    if total[-1] and len(total) > 1:
                        best = int(total[:-1].argmax())
                        labels.append(names[best])
                        scores.append(float(1 / np.exp(np.minimum(total[:-1] - total[best], 0)).sum()))
                        likeliest = words[words[:, -1] > 0, :-1].argmax(axis=1)
                        share = np.bincount(likeliest, minlength=len(names) - 1) / len(likeliest)
                        held.append(names[:-1][share >= SHARE].tolist())
                    else:
                        labels.append(UNDETERMINED)
                        scores.append(0.0)
                        held.append([])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(labels, pa.string()),
                                                  pa.array(scores, pa.float64()),
                                                  pa.array(held, pa.list_(pa.string()))],
                                                 names=["doc_id", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, languages array<string>")
