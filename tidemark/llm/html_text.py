"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over block tags and text: pages of
a host are aligned one after another, tokens that differ become optional, runs
become repeated groups, and text that differs becomes a slot. Matching a page
with its host's wrapper gives the slots that hold its main text.
"""

from __future__ import annotations

import html as entities
import json
import operator
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|textarea|title|svg|iframe|object|select|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)
      | </?[a-zA-Z](?:[^>"']|"[^"]*"|'[^']*')*+>
      | <[/!?a-zA-Z][^>]*>""", re.S | re.I | re.X)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small"
                   " span strike strong sub sup time tt u var wbr".split())
#: Elements that hold something other than the article.
ASIDE = frozenset("nav header footer aside form menu dialog head".split())
#: Words of a class, id or role that mark menus, adverts, notices, reader comments and the like.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter"
    r"|subscribe|signup|login|nav\w*|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|toolbar|pagination|pager"
    r"|share|sharing|social|related|recommend\w*|comments?|commentlist|respond|replies|disqus|discussion|search|skip)(?=$|[\s_\d-])",
    re.I)
VOID = frozenset("br hr img input meta link wbr area base col embed source track".split())
#: Elements whose end tag may be left out; a following block ends them.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
_REPEATING = tuple(sorted(OPEN_ENDED))


@lru_cache(100_000)
def _tag(raw: str) -> tuple[str, bool, str]:
    """Name, whether it closes, and the region it opens: 'm' main, 'x' aside, '' neither."""
    name = re.match(r"</?([a-zA-Z][^\s/>]*)", raw)[1].lower()
    if raw[1] == "/":
        return name, True, ""
    marks = " ".join(a or b or c for a, b, c in re.findall(
        r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", raw, re.I))
    if name in ASIDE or name not in ("html", "body", "article", "main") and ASIDE_WORDS.search(marks):
        return name, False, "x"
    return name, False, "m" if name in ("article", "main") else ""


def tokens(page: str) -> list[tuple[str, str]]:
    """Block tags and texts of a page in order, as ``(symbol, text)``.

    The symbol of a text tells its region: ``#m`` within the main element, ``#x``
    within menus, adverts, comments and the like or outside an existing main
    element, ``#n`` elsewhere. White space is single and references are decoded.
    """
    out, parts, at = [], [], 0
    stack: list[tuple[str, str]] = []

    def flush() -> None:
        if parts and (text := " ".join(entities.unescape("".join(parts)).split())):
            out.append(("#" + (stack[-1][1] if stack else "n"), text))
        parts.clear()

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at, raw = m.end(), m[0]
        if raw[1] in "!?" or m[1] or not (raw[1].isalpha() or raw[2:3].isalpha()):
            continue
        name, closes, region = _tag(raw)
        if name == "br":
            parts.append(" ")
        if name == "br" or name in INLINE and region != "x" and not (closes and stack and stack[-1][0] == name):
            continue
        flush()
        if closes:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            if name not in OPEN_ENDED:
                out.append((f"/{name}", ""))
            continue
        if name in OPEN_ENDED and stack and stack[-1][0] == name:
            stack.pop()
        out.append((name, ""))
        if name not in VOID and not raw.endswith("/>"):
            outer = stack[-1][1] if stack else "n"
            stack.append((name, "x" if "x" in (outer, region) else region or outer))
    if at < len(page):
        parts.append(page[at:])
    flush()
    if any(s == "#m" for s, _ in out):
        out = [("#x" if s == "#n" else s, t) for s, t in out]
    return out


#: Pages that must show the same text in the same place before it counts as part of the host's layout.
SHARED_PAGES = 3

# A wrapper is a list of items [optional, what, text, pages]: ``what`` is a symbol or a list of items
# that repeats; ``text`` is the text that all ``pages`` share at a '#n' symbol, or None for a slot.

def _key(item: list) -> object:
    return item[1] if isinstance(item[1], str) else tuple(map(_key, item[1]))


def fold(items: list) -> list:
    """Turn runs of equal groups into repeated ones, shortest groups first, until none is left."""
    out = []
    for item in items:  # a paragraph or list entry may always repeat
        if out and item[1] in ("#m", "#x", "#n") and out[-1][1] in _REPEATING:
            out[-1] = [False, [out[-1], item], None, 1]
            if len(out) > 1 and _key(out[-1]) == _key(out[-2]):
                out[-2:] = [[False, align(out[-2][1], out[-1][1], max), None, 1]]
        else:
            out.append(item)
    items, size = out, 2
    while 2 * size <= len(items) and size <= 24:
        keys, out, i = list(map(_key, items)), [], 0
        while i < len(items):
            unit, j = items[i:i + size], i + size
            while keys[j:j + size] == keys[i:i + size] and len(unit) == size:
                unit = align(unit, items[j:j + size], max)
                j += size
            if j > i + size:
                out.append([False, unit, None, 1])
                i = j
            else:
                out.append(items[i])
                i += 1
        size = 2 if len(out) < len(items) else size + 1
        items = out
    return items


def align(a: list, b: list, pages: Callable[[int, int], int] = operator.add) -> list:
    """The wrapper of all pages that either of two wrappers matches, by their longest common items.

    ``pages`` combines the page counts of shared texts: ``max`` for parts of one page.
    """
    ka, kb = list(map(_key, a)), list(map(_key, b))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if ka[i] == kb[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and ka[i] == kb[j]:
            what = a[i][1] if isinstance(a[i][1], str) else align(a[i][1], b[j][1], pages)
            out.append([a[i][0] or b[j][0], what, a[i][2] if a[i][2] == b[j][2] else None,
                        pages(a[i][3], b[j][3])])
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append([True, *a[i][1:]])
            i += 1
        else:
            out.append([True, *b[j][1:]])
            j += 1
    return out


def infer(page_tokens: list[tuple[str, str]]) -> list:
    """The wrapper of a single page."""
    return fold([[False, s, t if s == "#n" else None, 1] for s, t in page_tokens])


def _slots(items: list) -> Iterator[tuple[str, bool]]:
    for _, what, text, pages in items:
        if not isinstance(what, str):
            yield from _slots(what)
        elif what[0] == "#":
            yield what, text is None or pages < SHARED_PAGES


def _wanted(items: list) -> set[tuple[str, bool]]:
    """Main text's symbols, each with whether it is a slot."""
    return {("#m", True), ("#n", ("#n", True) in set(_slots(items)))}


def compile_wrapper(items: list) -> tuple[regex.Pattern, dict[str, str]]:
    """The regular expression of a wrapper, group 1 holding main text, and the character of each symbol.

    Main text is that of the main element; on pages without one, text that
    differs between the host's pages, or all of it when nothing differs.
    """
    symbols: dict[str, str] = {}
    wanted = _wanted(items)

    def text(items: list) -> str:
        out = ""
        for optional, what, shared, pages in items:
            if isinstance(what, str):
                char = regex.escape(symbols.setdefault(what, chr(0x4E00 + len(symbols))))
                out += f"(?P<main>{char})" if (what, shared is None or pages < SHARED_PAGES) in wanted else char
                out += "?" * optional
            else:
                out += f"(?:{text(what)}){'*' if optional else '+'}"
        return out

    return regex.compile(text(items)), symbols


@lru_cache(2_000)
def _compiled(wrapper: str) -> tuple[regex.Pattern, dict[str, str]]:
    return compile_wrapper(json.loads(wrapper))


def match_steps(items: list, page_symbols: list[str]) -> list[int] | None:
    """Places of main text on a page by the match that the wrapper's regular expression finds; None without a match.

    No step is tried twice at the same place, so the work is bounded by the
    wrapper's length times the page's, also where a regular expression would
    go through ever more combinations.
    """
    wanted, steps = _wanted(items), []  # a step takes a symbol, (what, main), or goes on at one of two others

    def add(items: list) -> None:
        for optional, what, shared, pages in items:
            before = len(steps)
            if optional:
                steps.append(None)
            if isinstance(what, str):
                steps.append((what, (what, shared is None or pages < SHARED_PAGES) in wanted))
            else:
                first = len(steps)
                add(what)
                steps.append((first, len(steps) + 1))
            if optional:
                steps[before] = (before + 1, len(steps))

    add(items)
    open_ends: list[tuple[int, int, tuple | None]] = [(0, 0, None)]
    tried = set()
    while open_ends:
        step, at, found = open_ends.pop()
        if (step, at) in tried:
            continue
        tried.add((step, at))
        if step == len(steps):
            if at == len(page_symbols):
                places = []
                while found:
                    place, found = found
                    places.append(place)
                return places[::-1]
        elif isinstance(steps[step][0], int):
            first, second = steps[step]
            open_ends += [(second, at, found), (first, at, found)]
        elif at < len(page_symbols) and page_symbols[at] == steps[step][0]:
            open_ends.append((step + 1, at + 1, (at, found) if steps[step][1] else found))
    return None


def main_text(page: str | None, wrapper: str | None) -> str:
    """Blocks of main text, an empty line between them; a page its wrapper doesn't match is taken by regions."""
    found = tokens(page or "")
    if wrapper and found:
        pattern, symbols = _compiled(wrapper)
        try:
            match = pattern.fullmatch("".join(symbols.get(s, " ") for s, _ in found), timeout=2)
            places = match and sorted(a for a, _ in (match.spans("main") if "main" in pattern.groupindex else ()))
        except TimeoutError:
            places = match_steps(json.loads(wrapper), [s for s, _ in found])
        if places is not None:
            return "\n\n".join(found[a][1] for a in places)
    return "\n\n".join(t for s, t in found if s in ("#m", "#n"))


def _infer_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a partition; what adds nothing to it is not aligned again."""
    wrappers: dict[str | None, list] = {}
    seen: set[int] = set()
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = tokens(page.as_py() or "")
            one = infer(found)
            # layout text is counted by page, so there only copies of a page are passed over
            known = str(found) if any(s == "#n" for s, _ in found) else json.dumps(one)
            if (mark := hash((host, known))) not in seen:
                seen.add(mark)
                wrappers[host] = fold(align(wrappers[host], one)) if host in wrappers else one
    yield pa.RecordBatch.from_pydict({"host": pa.array(list(wrappers), pa.string()),
                                      "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())})


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    merged: list | None = None
    for part in sorted(set(parts["wrapper"])):
        merged = json.loads(part) if merged is None else fold(align(merged, json.loads(part)))
    return pd.DataFrame({"host": parts["host"].iloc[:1], "wrapper": [json.dumps(merged)]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` learned from all ``pages(url, html)``.

    Each task folds its pages into one wrapper per host before the shuffle, so a
    host with a third of all pages sends as many wrappers as there are tasks.
    """
    rows = pages.select(_host().alias("host"), F.col("html").cast("string"))
    parts = rows.mapInArrow(_infer_hosts, "host string, wrapper string")
    return stored(parts.groupBy("host").applyInPandas(_merge, "host string, wrapper string"), "wrappers")


def _host():
    return F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order, joined by two line feeds, with
    references decoded and white space inside a block turned into one space. A
    null, empty or text-free page gives an empty text. Pages without a usable
    url share one wrapper.
    """
    wrappers = infer_wrappers(pages)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), w.as_py()) for p, w in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        _host().alias("host"))
    return (rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
            .mapInArrow(work, "page_id long, url string, text string, n_chars long"))
