"""Languages of texts and of the passages within them.

Counts over all labelled documents tell how likely a word and its letter triples are in each language. The script of a
word narrows the languages it may be in. A Viterbi path over the words, with a price for each change of language, then
splits a text into spans, so that a single foreign word does not make a span and a foreign paragraph does.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.text_arrays import groups, mix
from curato.llm.work import ship_package

# First and last code point of the letters of each script; letters elsewhere form a script of their own.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)], "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
OTHER, MARK = len(SCRIPTS) + 1, len(SCRIPTS) + 2

# Hashed words and letter triples; the weight of a triple against a word; what a change of language costs; how much of a
# language's words must be in a script for the language to be a candidate there.
FEATURES, TRIPLE, SWITCH, USED = 1 << 18, 0.25, 12.0, 0.002
SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())])
# Score of languages that are no candidates; words between two steps of the path that are worked on together.
NEVER, STEPS = -1e4, 64


class Words(NamedTuple):
    """Word ``i`` is the letters ``starts[i]`` to ``starts[i + 1]`` of ``letters``, which are places in all texts joined.

    ``sizes`` counts its letters without marks, ``first[i]`` is the first word of text ``i``, ``offsets[i]`` its place.
    """

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    triples: np.ndarray
    scripts: np.ndarray
    first: np.ndarray
    offsets: np.ndarray


class Model(NamedTuple):
    """Log-likelihoods and candidate scripts, one row for each language."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Script (0: no letter) and lower case of each character; those past the last place are rare Han signs."""
    size = 0x20000
    kind, lower = np.zeros(size + 1, np.uint8), np.arange(size + 1, dtype=np.uint32)
    for code in range(size):
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            kind[code] = OTHER if category == "L" else MARK
            small = chr(code).lower()
            lower[code] = ord(small) if len(small) == 1 else code
    for script, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            part = kind[a:b + 1]
            part[part == OTHER] = script
    kind[size] = list(SCRIPTS).index("Han") + 1
    return kind, lower


def words(texts: pa.Array) -> Words:
    """Runs of letters and their marks, in any script."""
    kind, lower = _characters()
    plain = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join(["", *plain, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 0x40000, np.minimum(codes, len(kind) - 1), 0)  # no letters beyond
    kinds = kind[codes]
    letter = kinds > 0
    letters = np.flatnonzero(letter)
    starts = np.flatnonzero(~letter[letters - 1])
    small = np.where(letter, lower[codes], 32).astype(np.uint64)
    triples = mix((small[letters - 1] << np.uint64(42)) | (small[letters] << np.uint64(21)) | small[letters + 1])
    place = np.arange(len(letters)) - np.repeat(starts, np.diff([*starts, len(letters)]))
    signs = mix((place.astype(np.uint64) << np.uint64(21)) | small[letters])
    edges = 1 + np.cumsum([0, *(len(t) + 1 for t in plain)])
    sizes = np.diff(np.append(0, np.cumsum(kinds[letters] != MARK))[[*starts, len(letters)]])
    return Words(letters, np.append(starts, len(letters)), sizes, np.add.reduceat(signs, starts) if len(starts) else signs,
                 triples, kinds[letters[starts]], np.searchsorted(letters[starts], edges), edges)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(46)).astype(np.int64)


def language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from all rows that have a text and a language.

    Tasks count their own rows first; the totals, of which there are at most ``FEATURES`` for each language, go to the
    driver.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    number, size = {lang: i for i, lang in enumerate(languages)}, FEATURES + MARK + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), size), np.int64)
        for batch in batches:
            texts, langs = batch.columns
            owner_lang = np.array([number[x] for x in langs.to_pylist()])
            for start, stop in groups(texts):
                found = words(texts[start:stop])
                lang = np.repeat(owner_lang[start:stop], np.diff(found.first))
                by_letter = np.repeat(lang, np.diff(found.starts))
                for i in np.unique(lang):
                    own = lang == i
                    total[i] += np.bincount(np.concatenate([_bucket(found.hashes[own]), _bucket(found.triples[by_letter == i]),
                                                            FEATURES + found.scripts[own].astype(np.int64)]), minlength=size)
        lang, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(feature), pa.array(total[lang, feature])],
                                         names=["lang", "feature", "n"])

    counts = np.zeros((len(languages), size))
    if languages:
        found = known.mapInArrow(count, "lang long, feature long, n long") \
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
        counts[found["lang"].to_numpy(), found["feature"].to_numpy()] = found["n"].to_numpy()
    features, scripts = counts[:, :FEATURES], counts[:, FEATURES:]
    weights = np.log((features + 0.5) / (features.sum(axis=1, keepdims=True) + 0.5 * FEATURES))
    return Model(languages, (weights - weights.max(axis=0, initial=-np.inf)).astype(np.float32),
                 scripts > USED * scripts.sum(axis=1, keepdims=True))


def word_scores(found: Words, model: Model) -> np.ndarray:
    """How well each word fits each language (one row for each): 0 for the best, less for the others."""
    scores = np.zeros((len(model.languages), len(found.hashes)), np.float32)
    if not scores.size:
        return scores
    word, triple = _bucket(found.hashes), _bucket(found.triples)
    candidates = model.candidates[:, found.scripts]
    ruled_out = ~candidates & candidates.any(axis=0)
    for row, weights in zip(scores, model.weights):
        row += weights[word] + TRIPLE * np.add.reduceat(weights[triple], found.starts[:-1])
    scores[ruled_out] += NEVER
    return scores - scores.max(axis=0)


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """For each word, its language on the path with the best total over its text, where every change costs ``switch``.

    Long texts are cut into stretches of ``STEPS`` words. All stretches advance together, once from every language they
    may be entered in; then each text's stretches are chained.
    """
    languages, count = scores.shape
    parts = -(-np.diff(first) // STEPS)
    total = int(parts.sum())
    if not total:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(parts)), parts)
    head = np.cumsum(parts) - parts
    begin = first[:-1][text] + (np.arange(total) - head[text]) * STEPS
    place = begin + np.arange(STEPS)[:, None]
    inside = place < first[1:][text]
    gains = np.where(inside, scores[:, np.minimum(place, count - 1)], 0).transpose(1, 0, 2).astype(float, order="C")
    every = np.arange(languages)

    def advance(value: np.ndarray, gain: np.ndarray) -> np.ndarray:
        return np.maximum(value, value.max(axis=0) - switch) + gain

    # through[b, a]: best total of a stretch entered in language a and left in b.
    through = np.where(np.eye(languages, dtype=bool), 0, -np.inf)[:, :, None] + np.zeros(total)
    for gain in gains:
        through = advance(through, gain[:, None])
    # The value of each language before each stretch.
    entry = np.zeros((languages, total))
    for k in range(1, int(parts.max())):
        at = head[parts > k] + k
        value = (entry[:, at - 1] + through[:, :, at - 1]).max(axis=1)
        entry[:, at] = value - value.max(axis=0)
    back = np.zeros((STEPS, languages, total), np.int16)
    value = entry
    for t, gain in enumerate(gains):
        back[t] = np.where(value >= value.max(axis=0) - switch, every[:, None], value.argmax(axis=0))
        value = advance(value, gain)
    # Follow the path back from every language a stretch may end in, then from the one it does end in.
    before = np.repeat(every[:, None], total, axis=1)
    for choice in back[::-1]:
        before = np.take_along_axis(choice, before, axis=0)
    last, columns = value.argmax(axis=0), np.arange(total)
    for k in reversed(range(int(parts.max()) - 1)):
        at = head[parts > k + 1] + k
        last[at] = before[last[at + 1], at + 1]
    path = np.zeros((STEPS, total), np.int64)
    for t in reversed(range(STEPS)):
        path[t] = last
        last = back[t, last, columns]
    return path.T[inside.T]


def text_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` of every row.

    ``spans`` holds the passages in reading order: ``start`` and ``length`` in characters and their ``lang``. ``lang`` is
    the language of most letters. ``score`` is the share of letters in its spans times the probability that these are
    not in any other language. NULL texts and texts without letters are ``und`` with score 0 and no spans, and so is
    every text if the model has seen none. Whole texts count. NULL ids and repeated rows are treated like all others;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.languages, "und"])
    count = len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in groups(texts):
                yield pa.RecordBatch.from_arrays([ids[start:stop], *columns(texts[start:stop])],
                                                 names=["doc_id", "lang", "score", "spans"])

    def columns(texts: pa.Array) -> list[pa.Array]:
        found, rows = words(texts), len(texts)
        if not count or not len(found.hashes):
            none = pa.ListArray.from_arrays(pa.array(np.zeros(rows + 1, np.int32)), pa.array([], SPAN))
            return [pa.array(["und"] * rows, pa.string()), pa.array(np.zeros(rows)), none]
        scores = word_scores(found, shared.value)
        path = best_path(scores, found.first)
        owner = np.repeat(np.arange(rows), np.diff(found.first))
        # Letters of each text by language; marks alone do not make a letter.
        letters = np.bincount(owner * count + path, found.sizes, rows * count).reshape(rows, count)
        lang, size = letters.argmax(axis=1), letters.sum(axis=1)
        own = path == lang[owner]
        totals = np.stack([np.bincount(owner[own], row[own], rows) for row in scores])
        others = np.exp(np.minimum(totals - totals[lang, np.arange(rows)], 50)).sum(axis=0)
        score = letters.max(axis=1) / np.maximum(size, 1) / others
        # A span begins with a text or where the language changes.
        begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
        begins = begins[size[owner[begins]] > 0]
        ends = np.append(begins[1:], len(path)) - 1
        first, last = found.letters[found.starts[begins]], found.letters[found.starts[ends + 1] - 1]
        spans = pa.StructArray.from_arrays([pa.array(first - found.offsets[owner[begins]], pa.int32()),
                                            pa.array(last + 1 - first, pa.int32()), names.take(pa.array(path[begins]))],
                                           fields=list(SPAN))
        edges = np.searchsorted(owner[begins], np.arange(rows + 1)).astype(np.int32)
        return [names.take(pa.array(np.where(size > 0, lang, count))), pa.array(score),
                pa.ListArray.from_arrays(pa.array(edges), spans)]

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        label, "doc_id long, lang string, score double, spans array<struct<start: int, length: int, lang: string>>")
