"""The cheapest way to make a sequence of turns alternate, by alignment with every length of the pattern.

Roles must read ``(s?(ua)+)?`` by their initials: an optional system turn, then pairs of user and
assistant, or nothing at all.  A sequence is aligned with the pattern written out at each length that can
still win (Wagner-Fischer).  The best cost so far bounds the cells that are filled in (Ukkonen's band), and
of equally cheap alignments the one whose edits come first in ASCII order is taken.

A long sequence is aligned in pieces.  What a piece needs to know of the turns before it is only where
in the pattern they ended, so the pieces' best alignments for every start and end join to the best
alignment of the whole, in time that grows with its length.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

#: Cost of each edit; a turn that breaks off costs ``BROKEN`` more unless it's deleted.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 3, 4, 3, 3
#: Turns aligned at once.
PIECE = 24
#: Where a sequence stands in the pattern: nothing yet, system only, after a user turn, after a pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
_INFINITE = 1 << 60


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest alignment of ``turns`` with ``target``, or None if it costs over ``limit``.

    A turn is the initial of its role, in upper case if it breaks off, or ``-`` if it must be deleted.
    Edits are D(elete), I(nsert), K(eep) and R(erole), the ASCII-least of the cheapest.
    """
    n, m = len(turns), len(target)

    def shift(rows: int, places: int) -> int:
        return (rows - places) * DELETE if rows > places else (places - rows) * INSERT

    cost = [[_INFINITE] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        here, below = cost[i], cost[i + 1]
        for j in range(m, -1, -1):
            if (i == n and j == m) or shift(i, j) + shift(n - i, m - j) > limit:
                continue
            best = below[j] + DELETE
            if j < m:
                if target[j] != "s":
                    best = min(best, here[j + 1] + INSERT)
                if i < n:
                    best = min(best, below[j + 1] + _match(turns[i], target[j]))
            here[j] = best
    if cost[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == left:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and cost[i][j + 1] + INSERT == left:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(edits)


def _match(turn: str, place: str) -> int:
    if turn == "-" or (place == "s" and turn not in "sS"):
        return _INFINITE
    return (KEEP if turn.lower() == place else REROLE) + (BROKEN if turn.isupper() else 0)


def _targets(start: int, length: int) -> list[tuple[int, str]]:
    """The pattern's next ``length`` places after ``start``, each with where they end."""
    first = "a" if start == USER else "u"
    plain = ("ua" * length)[first == "a":][:length]
    if not length:
        return [(start, "")]
    found = [(USER if plain[-1] == "u" else PAIR, plain)]
    if start == NOTHING:
        rest = ("ua" * length)[:length - 1]
        found.append((SYSTEM if length == 1 else USER if rest[-1] == "u" else PAIR, "s" + rest))
    return found


@lru_cache(maxsize=100_000)
def piece(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """For every end that ``turns`` can reach from ``start``, the best cost and edits."""
    best: dict[int, tuple[int, str]] = {}
    kept = sum(turn != "-" for turn in turns)
    forced = (len(turns) - kept) * DELETE + sum(turn.isupper() for turn in turns) * BROKEN
    # Reroling all turns and adding two is always possible, so no longer pattern can be cheaper.
    for length in sorted(range(2 * kept + 3), key=lambda places: abs(places - kept)):
        least = forced + (length - kept) * INSERT if length > kept else forced + (kept - length) * (DELETE - BROKEN)
        for end, target in _targets(start, length):
            limit = best[end][0] if end in best else len(turns) * DELETE + length * INSERT
            found = align(turns, target, limit) if least <= limit else None
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest way to make ``turns`` (see ``align``) follow the pattern."""
    live = {NOTHING: (0, "")}
    settled: list[str] = []
    for at in range(0, len(turns) or 1, PIECE):
        following: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in live.items():
            for end, (more, tail) in piece(turns[at:at + PIECE], start).items():
                found = (cost + more, edits + tail)
                if end not in following or found < following[end]:
                    following[end] = found
        shared = commonprefix([edits for _, edits in following.values()])
        settled.append(shared)
        live = {end: (cost, edits[len(shared):]) for end, (cost, edits) in following.items()}
    cost, edits = min(live[end] for end in (NOTHING, PAIR) if end in live)
    return cost, "".join(settled) + edits
