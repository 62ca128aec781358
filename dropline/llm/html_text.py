"""Main text of web pages by tag-path ratios.

The blocks of text on a page are grouped by their path of tags from the root.  A path's ratio is
the text and the punctuation its blocks hold on average: menus and notices repeat short blocks
without sentences, articles have long ones.  Both ratios are smoothed along the page and fused into
one score, and the blocks above the page's threshold are the article.  The smallest element that holds
nearly all of their text is taken whole, headings and short paragraphs included; blocks outside it
are added with the parts of the page that they stand in.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dropline.llm.words import parts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SENTENCE = re.compile(r"[.,;:!?…。，、]")

#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template iframe object svg math canvas textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
#: Elements that surround an article but aren't part of it.
AROUND = frozenset("head nav aside footer button select dialog menu".split())
#: Elements that surround either a few fields or the whole page.
FORMS = frozenset("form fieldset".split())
#: Words in a class, id or role that mark menus, adverts, notices, reader comments and the like.
MARKS = frozenset("""ad ads advert advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notification alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar
    footer header masthead toolbar comment comments disqus reply replies respond share sharing social related recommended
    newsletter subscribe subscription signup login search widget complementary contentinfo dialog skip pagination
    pager""".split())
#: Those of them that mark what readers wrote, which can be longer than the article.
READERS = frozenset("comment comments disqus reply replies respond".split())
#: Words that an id of such an element may hold besides.  An id with others, like ``related-work``, names a section.
LAYOUT = frozenset("""area articles bar block body bottom box btn button col column container content desktop extra first form group
    inner item items last layout left link links list lower main mobile news outer page panel placeholder post posts right root
    row section side site slot stories the top unit upper wrap wrapper zone""".split())
#: Share of the page's text above which a marked element or a form is taken for a wrapper of the page.
MOST = 0.5
MOST_OF_READERS = 0.9
#: Opening one of these ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Share of the selected text in the element that is taken whole.
HELD = 0.9
#: Elements that a page's text is arranged in.
GROUPS = frozenset("article main section div td body html".split())
_PROSE = re.compile(r"(?:^|/)(?:h[1-6]|p)$")


@dataclass
class Block:
    """A run of text between block tags: its path of tags, and the numbers of the elements around it."""

    text: str
    path: str
    within: tuple[int, ...]


@dataclass
class _Open:
    name: str
    number: int
    hides: bool


def _boilerplate(name: str, attributes: str, in_article: bool) -> float:
    """Up to which share of the page's text an element can't be article text: 0 never, 1 always."""
    if name in AROUND or name == "header" and not in_article:
        return 1.0
    most = MOST if name in FORMS else 0.0
    if attributes.strip() and name not in ("html", "body", "article", "main"):
        given = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
        if "hidden" in given or given.get("aria-hidden") == "true":
            return 1.0
        for label in {"class", "id", "role"} & given.keys():
            words = {w for w in re.split(r"[^a-z]+", given[label]) if w}
            if not MARKS.isdisjoint(words) and (label != "id" or words <= MARKS | LAYOUT):
                most = max(most, MOST if READERS.isdisjoint(words) else MOST_OF_READERS)
    return 1.0 if most and name in INLINE else most


def _without_boilerplate(found: list[Block], tags: dict[int, str], doubtful: dict[int, float]) -> list[Block]:
    """Blocks outside the doubtful elements, except those that wrap the page's article or most of its text."""
    if not doubtful:
        return found
    size = dict.fromkeys(tags, 0)
    for block in found:
        for number in block.within:
            size[number] += len(block.text)
    total = sum(len(b.text) for b in found)
    # Comments and teasers can be article elements too, so only the longest one counts.
    articles = [n for n, name in tags.items() if name == "article"]
    leading = {n for n, name in tags.items() if name == "main"} | {max(articles, key=size.__getitem__, default=-1)}
    wrappers = {n for b in found for at, own in enumerate(b.within) if own in leading for n in b.within[:at]}
    # Beside an article nothing wraps the page, however long it is.
    outside = [b for b in found if leading.isdisjoint(b.within)]
    beside = {n for b in outside for n in b.within} if len(outside) < len(found) else set()
    hidden = {n for n, most in doubtful.items() if n not in wrappers and (n in beside or size[n] <= most * total)}
    return [b for b in found if hidden.isdisjoint(b.within)]


def blocks(page: str) -> tuple[list[Block], dict[int, str]]:
    """Text blocks outside boilerplate in page order, and the tag of every numbered element.

    Elements left open are closed as browsers do; a page cut off anywhere keeps the text it has.
    """
    out: list[Block] = []
    stack: list[_Open] = []
    tags: dict[int, str] = {}
    doubtful: dict[int, float] = {}
    pieces: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            own = [e for e in stack if e.name not in INLINE]
            out.append(Block(text, "/".join(e.name for e in own), tuple(e.number for e in own)))

    while token := _TOKEN.search(page, at):
        hidden = any(e.hides for e in stack)
        if token.start() > at and not hidden:
            pieces.append(page[at:token.start()])
        at = token.end()
        name = (token.group(2) or "").lower()
        if not name:
            continue
        if name not in INLINE and pieces:
            flush()
        if token.group(1):
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE:
                depth = next((i for i, e in enumerate(stack) if e.name == "p"), None)
                if depth is not None:
                    del stack[depth:]
                if stack and stack[-1].name in ENDS.get(name, ()):
                    stack.pop()
            if name == "body":
                stack = [e for e in stack if e.name != "head"]
            tags[len(tags)] = name
            in_article = any(e.name in ("article", "main") for e in stack)
            most = 0.0 if hidden else _boilerplate(name, token.group(3), in_article)
            if 0 < most < 1:
                doubtful[len(tags) - 1] = most
            stack.append(_Open(name, len(tags) - 1, most == 1))
    if not any(e.hides for e in stack):
        pieces.append(page[at:])
    flush()
    return _without_boilerplate(out, tags, doubtful), tags


def scores(found: list[Block]) -> np.ndarray:
    """Each path's ratio of text times that of punctuation, both smoothed over neighbours, for every block.

    A short block next to a long one is lifted by it, so the median over the whole path counts.
    """
    paths = {p: i for i, p in enumerate(dict.fromkeys(b.path for b in found))}
    path = np.array([paths[b.path] for b in found])
    count = np.bincount(path)
    fused = np.ones(len(found))
    for values in ([len(b.text) for b in found], [1 + len(_SENTENCE.findall(b.text)) for b in found]):
        ratio = (np.bincount(path, values) / count)[path]
        padded = np.pad(ratio, 1, mode="edge")
        fused *= 0.25 * padded[:-2] + 0.5 * ratio + 0.25 * padded[2:]
    by_path = np.split(np.sqrt(fused)[np.argsort(path, kind="stable")], np.cumsum(count)[:-1])
    return np.array([np.median(own) for own in by_path])[path]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks with white space collapsed, joined by a space; else ''."""
    found, tags = blocks(page) if page else ([], {})
    if not found:
        return ""
    score = scores(found)
    chosen = score >= max(score.mean() - 0.5 * score.std(), 0.2 * score.max())
    held: dict[int, int] = {}
    for block, own in zip(found, chosen, strict=True):
        if own:
            for number in block.within:
                held[number] = held.get(number, 0) + len(block.text)
    total = sum(len(b.text) for b, own in zip(found, chosen, strict=True) if own)
    # Elements are numbered as they open, so the last one that holds enough is the smallest.  A part
    # of an article that holds nearly all of it is still only a part.
    enough = [n for n, size in held.items() if size >= HELD * total and tags[n] in GROUPS]
    root = max([n for n in enough if tags[n] in ("article", "main")] or enough, default=None)
    if root is None:
        return " ".join(b.text for b in found)
    if tags[root] in ("body", "html"):
        # Nothing but the page holds the text, so it reaches from its first selected block to its last.
        first, last = np.flatnonzero(chosen)[[0, -1]]
        taken = np.zeros(len(found), bool)
        taken[first:last + 1] = True
    else:
        whole, above = {root}, {n for b in found if root in b.within for n in b.within if n < root}
        for block, own in zip(found, chosen, strict=True):
            if own and root not in block.within:
                around = [n for n in block.within if tags[n] in GROUPS and n not in above]
                whole.update([n for n in around if tags[n] in ("article", "main")][-1:] or around[-1:])
        taken = chosen | np.array([not whole.isdisjoint(b.within) for b in found])
    # Headings and paragraphs between two parts belong to the text, and so do headings right before it.
    first, last = np.flatnonzero(taken)[[0, -1]]
    for i in np.flatnonzero(~taken[first:last]) + first:
        taken[i] = bool(_PROSE.search(found[i].path))
    while first and re.search(r"h[1-6]$", found[first - 1].path):
        first -= 1
        taken[first] = True
    return " ".join(b.text for b, own in zip(found, taken, strict=True) if own)


def extract(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of every page, in place of ``source``.

    A null or empty page, or one without text outside boilerplate, gives an empty text.  Every row
    gives one row and keeps its other columns.
    """
    kept = [c for c in pages.columns if c not in (source, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, source):
                texts = [main_text(p) for p in part.column(source).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 names=[*kept, "text"])

    rows = pages.select(*kept, source)
    return rows.mapInArrow(run, T.StructType([*(rows.schema[c] for c in kept), T.StructField("text", T.StringType())]))
