"""Main text of web pages by wrappers learnt from pages of the same host.

A page is a stream of text slots, each named by the block elements around it. Streams of a host are aligned one after
the other: slots in a row that repeat become repeated groups, and slots that some pages lack become optional. The
result is the host's wrapper, a regular expression without alternatives such as ``nav/li+ article/h1 article/p+ footer?``.
Each slot also counts its pages and text and knows whether its text ever changes between different pages. Partial wrappers of
many tasks align in the same way, so no task sees all pages of a large host.

The wrapper then tells which of the slots that a page fills hold its article: those in the element where most of the text
stands that changes from page to page, without sentences that are the same on every page. Names of elements and classes
are hints: text in article elements weighs more, and menus, adverts, forms and the like are left out, unless the wrapper
shows that a changing main heading stands in them. As this is settled for each page, a host's pages may differ in layout.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.work import ship_package, stored

# Streams a task holds before it passes them on; slots that one repeated group may span; different pages that must agree on a text
# before it counts as part of the layout; share of the text that marks the element around an article; how much more text in
# article elements weighs.
HELD_STREAMS, LONGEST_GROUP, FIXED_PAGES, MOST_TEXT, NAMED_WEIGHT = 10_000, 4, 5, 0.6, 4
# Pairs of items compared at once when two streams are aligned; items skipped to find the next equal one beyond that.
COMPARED, SKIPPED = 250_000, 64

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that begin a new block of text.
_BLOCKS = frozenset("address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td "
                    "tfoot th thead tr ul".split())
# Blocks that end where the next one of their kind begins.
_SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
_NOT_TEXT = frozenset("nav footer aside form menu button dialog fieldset option".split())
_ARTICLE = frozenset("article main articlebody".split())
# Words that, beside one of these in a class name, id or role, tell of a list of articles.
_TEASERS = frozenset("card cards preview previews related teaser teasers".split())
_LISTS = _TEASERS | frozenset("archive card cards feed grid index item items list lists preview previews teaser teasers".split())
# Words in class names, ids and roles that mark what stands beside the article.
_BESIDE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                    "discussion footer login menu modal nav navbar navigation newsletter notice pagination popup promo related "
                    "replies reply responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that turn a class name into a statement about the page, such as "has-sidebar" or "comments-open".
_STATES = frozenset("closed disabled enabled has hide hidden is no not open show with without".split())
# Words that mark adverts within a line of text, and elements without content.
_ADVERTS = frozenset("ad ads advert advertisement adverts promo sponsor sponsored".split())
_VOID = frozenset("area base col embed img input link meta param source track wbr".split())
# Blocks of sentences, as opposed to headings and labels, which articles may share.
_SENTENCES = frozenset("p div section center address".split())


def _words(attributes: str) -> set[str]:
    """Words and single digits of an element's classes, id and role; longer numbers count pages."""
    names = " ".join(x for m in _NAMES.finditer(attributes) for x in m.groups() if x).split()
    found = (re.findall(r"[a-z]+|(?<!\d)\d(?!\d)", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower()) for name in names)
    return {word for words in found if _STATES.isdisjoint(words) for word in words}


def blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order, each with the path of block elements around it."""
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    # Name and depth of an advert within a line.
    advert, depth = "", 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(("/".join(name for _, name in stack), text))

    at = 0
    for tag in _TAG.finditer(page):
        if not depth:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name not in _BLOCKS:
            if name == "br":
                parts.append(" ")
            elif depth:
                depth += (name == advert) * (-1 if tag[2] else 1)
            elif name and tag[4] and name not in _VOID and not _ADVERTS.isdisjoint(_words(tag[4])):
                advert, depth = name, 1
            continue
        depth = 0
        close()
        if tag[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name != "hr":
            if stack and stack[-1][0] in _SELF_ENDING.get(name, ()) or name not in ("p", "li") and stack and stack[-1][0] == "p":
                stack.pop()
            stack.append((name, ".".join([name, *sorted(_words(tag[4]))])))
    parts.append(page[at:])
    close()
    return found


# A wrapper is a list of items [slots, optional, repeated], a slot is [path, pages, characters, checksum, blocks, prints].
# The checksum is None once texts differ. Blocks are the numbers of a page's own blocks, while it is being read. Prints are
# checksums of whole pages, of which copies have the same: the smallest FIXED_PAGES, as more need not be told apart.


def _merge(slots: list, more: list) -> list:
    return [[a[0], a[1] + b[1], a[2] + b[2], a[3] if a[3] == b[3] else None, a[4] + b[4],
             a[5] if a[5] == b[5] else sorted({*a[5], *b[5]})[:FIXED_PAGES]]
            for a, b in zip(slots, more, strict=True)]


def _repeat(slots: list, more: list) -> None:
    """Add slots to equal ones before them on the same page."""
    for a, b in zip(slots, more, strict=True):
        a[2] += b[2]
        a[3] = zlib.crc32(b[3].to_bytes(4, "little"), a[3])
        a[4] += b[4]


def shape(items: list) -> tuple:
    """Paths of the items' slots."""
    return tuple(tuple(slot[0] for slot in item[0]) for item in items)


def stream(found: list[tuple[str, str]]) -> list:
    """A page's blocks as a wrapper of its own, with neighbours that repeat joined to groups, short groups first."""
    whole = zlib.crc32("\n".join(text for _, text in found).encode("utf-8", "replace"))
    items = [[[[path, 1, len(text), zlib.crc32(text.encode("utf-8", "replace")), [i], [whole]]], False, False]
             for i, (path, text) in enumerate(found)]
    for width in range(1, LONGEST_GROUP + 1):
        joined, i, shapes = [], 0, shape(items)
        while i < len(items):
            end = i + width
            slots = [slot for item in items[i:end] for slot in item[0]]
            while end + width <= len(items) and shapes[end:end + width] == shapes[i:i + width]:
                _repeat(slots, [slot for item in items[end:end + width] for slot in item[0]])
                end += width
            repeats = end > i + width
            joined.append([slots, False, True] if repeats else items[i])
            i = end if repeats else i + 1
        items = joined
    return items


def _best_pairs(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Places of equal items in two streams, in order and with as many slots as possible."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            best[i][j] = len(a[i]) + best[i + 1][j + 1] if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def _anchors(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Items that both streams have exactly once, as far as their order agrees; without any, equal items close by."""
    once, counts = {x: j for j, x in enumerate(b)}, (Counter(a), Counter(b))
    tails: list[int] = []
    ends: list[tuple] = []
    for i, x in enumerate(a):
        if counts[0][x] == counts[1][x] == 1:
            at = bisect_left(tails, once[x])
            tails[at:at + 1] = [once[x]]
            ends[at:at + 1] = [(i, once[x], ends[at - 1] if at else None)]
    pairs: list[tuple[int, int]] = []
    last = ends[-1] if ends else None
    while last:
        pairs.append(last[:2])
        last = last[2]
    if ends:
        return pairs[::-1]
    j = 0
    for i, x in enumerate(a):
        if x in b[j:j + SKIPPED]:
            j = b.index(x, j) + 1
            pairs.append((i, j - 1))
    return pairs


def matching(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Places of equal items in two streams, in order.

    Long streams are cut at items that both have once, so the work grows with their length and not with its square.
    """
    pairs, spans = [], [(0, len(a), 0, len(b), False)]
    while spans:
        i, i_end, j, j_end, settled = spans.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end or settled:
            continue
        if (i_end - i) * (j_end - j) <= COMPARED:
            pairs += [(i + x, j + y) for x, y in _best_pairs(a[i:i_end], b[j:j_end])]
            continue
        found = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
        pairs += found
        for (x, y), (x_end, y_end) in zip([(i - 1, j - 1), *found], [*found, (i_end, j_end)]):
            spans.append((x + 1, x_end, y + 1, y_end, not found))
    return sorted(pairs)


def align(wrapper: list, items: list) -> list:
    """The wrapper that covers both: what only one of them has becomes optional."""
    out, i, j = [], 0, 0
    for x, y in [*matching(shape(wrapper), shape(items)), (len(wrapper), len(items))]:
        out += [[slots, True, repeated] for slots, _, repeated in wrapper[i:x] + items[j:y]]
        if x < len(wrapper):
            a, b = wrapper[x], items[y]
            out.append([_merge(a[0], b[0]), a[1] or b[1], a[2] or b[2]])
        i, j = x + 1, y + 1
    return out


def _holds_article(block: str) -> bool:
    """Whether a block of a path is an article element or named as one."""
    name, *words = block.split(".")
    return name in _ARTICLE and _TEASERS.isdisjoint(words) or not _ARTICLE.isdisjoint(words) and _LISTS.isdisjoint(words)


def _around(path: str) -> list[str]:
    """The elements around a slot, from the whole page to the innermost, each as the start of the paths in it."""
    parts = path.split("/")
    return ["", *("/".join(parts[:depth]) + "/" for depth in range(1, len(parts)))]


def _beside(path: str, frames: set[str]) -> bool:
    """Whether a slot stands in a menu, advert, form or the like."""
    inside, start = False, ""
    for part in path.split("/"):
        name, *words = part.split(".")
        start += part + "/"
        inside = inside or _holds_article(part)
        if name in _NOT_TEXT and not (name == "form" and start in frames):
            return True
        if name not in ("html", "body", "main", "article") and start not in frames and not _BESIDE.isdisjoint(words):
            return True
        if not inside and "header" in (name, *words):
            return True
    return False


def article(wrapper: list) -> list[list]:
    """The slots that hold the article of the page whose blocks the wrapper names."""
    every = [slot for item in wrapper for slot in item[0]]
    # Whatever its name, an element is no side matter if it holds a main heading that changes from page to page.
    frames = {start for s in every if s[3] is None and s[0].rpartition("/")[2].split(".")[0] == "h1" for start in _around(s[0])}
    slots = [s for s in every if s[4] and not _beside(s[0], frames)]
    named = {s[0] for s in slots if any(_holds_article(part) for part in s[0].split("/"))}
    fixed = [s for s in slots if s[3] is not None and len(s[5]) >= FIXED_PAGES]
    # Articles may share headings and labels, and copies of one article share all they have.
    notices = [s for s in fixed if s[0] in named and s[0].rpartition("/")[2].split(".")[0] in _SENTENCES]
    if 2 * sum(s[2] / s[1] for s in notices) > sum(s[2] / s[1] for s in slots if s[0] in named):
        notices = []
    layout = {id(s) for s in [*notices, *(s for s in fixed if s[0] not in named)]}
    slots = [s for s in slots if id(s) not in layout] or slots
    # A slot weighs as much as its usual text, however many pages have it.
    weights: dict[str, float] = {}
    for path, pages, size, *_ in slots:
        for start in _around(path):
            weights[start] = weights.get(start, 0) + size / pages * (NAMED_WEIGHT if path in named else 1)
    wanted = MOST_TEXT * weights.get("", 0)
    best = max((start for start, weight in weights.items() if weight >= wanted), key=len, default="")
    # An article element around the text, or else those within, tell where exactly the article begins and ends.
    parts = best.split("/")[:-1]
    for depth, part in enumerate(parts):
        if _holds_article(part):
            return [s for s in slots if s[0].startswith("/".join(parts[:depth + 1]) + "/")]
    found = [s for s in slots if s[0].startswith(best)]
    return [s for s in found if s[0] in named] or found


def main_text(page: str, wrapper: list) -> str:
    """The article's blocks in page order, one a line."""
    found = blocks(page)
    kept = sorted(i for slot in article(align(wrapper, stream(found))) for i in slot[4])
    return "\n".join(found[i][1] for i in kept)


def _without_blocks(items: list) -> str:
    return json.dumps([[[[*slot[:4], [], slot[5]] for slot in item[0]], *item[1:]] for item in items])


def _stream_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's streams by host; those of equal shape are one."""
    held: dict[tuple, list] = {}

    def passed_on() -> pa.RecordBatch:
        rows = [(host, _without_blocks(items)) for (host, _), items in held.items()]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["host", "wrapper"])

    for batch in batches:
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            items = stream(blocks(page))
            for item in items:
                for slot in item[0]:
                    slot[4] = []
            key = (host, shape(items))
            held[key] = align(held[key], items) if key in held else items
            if len(held) >= HELD_STREAMS:
                yield passed_on()
    yield passed_on()


def _align_all(table: pa.Table) -> pa.Table:
    """One wrapper for all rows of a host."""
    rows = sorted(table["wrapper"].to_pylist(), key=lambda w: (-len(w), w))
    wrapper = json.loads(rows[0])
    for row in rows[1:]:
        wrapper = align(wrapper, json.loads(row))
    return pa.table({"host": table["host"][:1], "wrapper": pa.array([json.dumps(wrapper)])})


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list] = {}
    for batch in batches:
        ids, urls, pages, found = batch.columns
        texts = []
        for page, wrapper in zip(pages.to_pylist(), found.to_pylist()):
            if wrapper not in wrappers:
                if len(wrappers) > HELD_STREAMS:
                    wrappers.clear()
                wrappers[wrapper] = json.loads(wrapper)
            texts.append(main_text(page, wrappers[wrapper]))
        yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block is one space, and blocks stand on lines of their own. A
    NULL, empty or textless page gives an empty text. Pages without a URL count as one host. NULL ids and repeated rows
    are read like all others; an empty table gives an empty result; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))
    kind = "host string, wrapper string"
    streams = rows.select("host", "html").mapInArrow(_stream_batches, kind)
    # Many tasks see a large host, so its streams are aligned in parts first.
    part = F.pmod(F.xxhash64("wrapper"), F.lit(64))
    wrappers = streams.groupBy("host", part.alias("part")).applyInArrow(_align_all, kind)
    wrappers = stored(wrappers.groupBy("host").applyInArrow(_align_all, kind), "wrappers")
    return rows.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        _text_batches, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
