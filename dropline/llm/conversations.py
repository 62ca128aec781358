"""Repair of conversations whose turns are blank, repeated, broken off or out of order.

Roles must alternate: an optional system turn, then pairs of user and assistant.  Each conversation gets
the cheapest edits that reach this (``alternation``); blank and repeated turns always go.

A conversation can be of any length.  Its turns reach one task in order, first as one small code each,
from which the edits follow, then again with their texts, which pass through one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.alternation import cheapest_edits

#: What can be wrong with a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_INITIALS = "suax"      # x: any other role
_SPACE = r"[\x20\x09-\x0D]"


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn; ``repeated`` tells whether an earlier turn had the same role and text."""
    return (F.when(text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, DUPLICATE)
            .when(~text.rlike(rf"[.!?]{_SPACE}*\z"), TRUNCATED).otherwise(SOUND))


def _in_order(turns: DataFrame) -> DataFrame:
    """Every turn twice, by conversation: all codes in order, then all texts in order."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        "text")
    same = Window.partitionBy("conv_id", "role", F.md5(F.coalesce("text", F.lit("")))).orderBy("turn")
    rows = rows.withColumn("fault", fault(F.col("text"), F.row_number().over(same) > 1))
    initial = F.instr(F.lit(_INITIALS[:3]), F.substring("role", 1, 1))
    code = F.col("fault") * 4 + F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)
    # Copies in one turn follow each other, the one that isn't a duplicate first.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", F.col("fault") == DUPLICATE))
    twice = F.explode(F.array(F.struct(F.lit(0).alias("text_row"), F.lit(None).cast("string").alias("text")),
                              F.struct(F.lit(1).alias("text_row"), F.col("text").alias("text"))))
    return (rows.withColumn("code", code.cast("int")).withColumn("place", place)
            .select("conv_id", "turn", "role", "code", "place", twice.alias("both"))
            .select("conv_id", "both.text_row", "place", "turn", "role", "code", "both.text")
            .sortWithinPartitions("conv_id", "text_row", "place"))


class _Conversation:
    """One conversation on its way through a task; holds a few bytes per turn and no text."""

    def __init__(self, name):
        self.name, self.codes, self.edits = name, bytearray(), None
        self.first = self.last = None
        self.turns = self.at = 0
        self.expected = "user"

    def see(self, code: int, turn: int | None) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def decide(self) -> None:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        faults, roles = codes // 4, codes % 4
        self.faults = np.bincount(faults, minlength=4)
        before, after = roles[:-1], roles[1:]
        self.illegal = len(before) - int(np.isin(before * 4 + after, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]).sum())
        letters = np.frombuffer(b"suax--------SUAX", np.uint8)
        self.cost, self.edits = cheapest_edits(letters[codes].tobytes().decode())

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at:self.at + 1] == "I":
            yield self._next("I", self.expected, "")

    def _next(self, edit: str, role: str, text: str) -> tuple[str, str, str]:
        self.at += 1
        self.expected = "assistant" if role[0] == "u" else "user"
        return edit, role, text

    def repaired(self, role: str, text: str | None) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of what the next turn becomes, after turns inserted before it."""
        yield from self.inserted()
        edit = self.edits[self.at]
        if edit == "D":
            self.at += 1
        else:
            yield self._next(edit, role if edit == "K" else self.expected, text)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple[str, str, str] | None]]:
    """Every conversation with each of its repaired turns, then once with None at its end."""
    now = None
    for batch in batches:
        for name, text_row, turn, role, code, text in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "text_row", "turn", "role", "code", "text")),
                strict=True):
            if not text_row:
                if now is None or now.edits is not None:
                    if now is not None:
                        yield from ((now, turn) for turn in now.inserted())
                        yield now, None
                    now = _Conversation(name)
                now.see(code, turn)
                continue
            if now.edits is None:
                now.decide()
            yield from ((now, turn) for turn in now.repaired(role, text))
    if now is not None:
        yield from ((now, turn) for turn in now.inserted())
        yield now, None


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


def _run(turns: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str,
         fields: list[tuple[str, pa.DataType]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *fields])

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches
        yield from _in_batches(rows(all_batches()), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(turns).mapInArrow(run, f"conv_id {kind}, {columns}")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations after repair: ``(conv_id, place, edit, role, text)``, places from 0.

    ``edit`` is K(ept), R(eroled to user or assistant) or I(nserted, with an empty text).  See
    ``repair_audits`` for odd rows.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conversation, turn in _conversations(batches):
            if turn is None:
                place = 0
            else:
                yield conversation.name, place, *turn
                place += 1

    return _run(turns, rows, "place long, edit string, role string, text string",
                [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def repair_audits(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation of ``turns(conv_id, turn, role, text)`` and what mends it.

    Returns ``gaps`` (turn numbers missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit`` of the edits, in order, and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines.

    Turns are ordered by number, null first; those that share one by role, then text.  A null text is blank, a
    null or unknown role can't stay.  A null ``conv_id`` is a conversation of its own.  An empty table gives an
    empty result; other columns are ignored.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, empty = hashlib.sha256(), True
        for c, turn in _conversations(batches):
            if turn is not None:
                line = f"{turn[1]}:{turn[2]}"
                digest.update((line if empty else "\n" + line).encode("utf-8", "surrogatepass"))
                empty = False
                continue
            gaps = c.last - c.first + 1 - c.turns if c.turns else 0
            yield (c.name, gaps, *c.faults[1:].tolist(), c.illegal, c.cost, c.edits, digest.hexdigest())
            digest, empty = hashlib.sha256(), True

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _run(turns, rows, ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string",
                [*((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
