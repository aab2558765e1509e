"""Benchmark items found in documents, also where their numbers, names or units were changed.

Texts become templates: signs are dropped, and numbers, names and units turn into typed placeholders. A number with its
separators is one word, and so are capitalised words in a row, so that a value may be longer than the one it replaces.
All five-word windows of the documents are joined with those of the items that hold enough plain words to start from.
For the pairs found, all windows are compared: an item has leaked if some place of the document holds enough of its
windows and there each of its names and numbers was replaced by the same value throughout. So several versions of an item
in one document do not hide each other.

Names are known by their capital letters. Copies in other letter case, and items with too few plain words such as sums or
headings in capitals, are therefore also looked up by their original words in lower case.

Everything is DataFrame operations; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm.work import stored

WINDOW = 5
# Share of an item's windows that a document must hold, and of its placeholders that must be filled consistently.
CONTAINED, CONSISTENT = 0.8, 0.75
# Windows with fewer plain words than this say too little to start from.
PLAIN_WORDS = 3
# Items of fewer words are too short to tell.
SHORTEST = 9
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg t ton tons ounce ounces pound pounds ml l litre "
         "litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
         "months year years cent cents dollar dollars euro euros percent degree degrees mph kmh w kw v").split()


# Stands within a word for what parts the digits of a number or the words of a name.
JOINT = "\x1f"
_JOINTS = (r"(?<=\p{N})[.,:/'\u2019\u00a0\u2009\u202f](?=\p{N})"
           r"|[\s'\u2019-]{1,2}(?=\p{Lu})(?<=(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]{0,40}[\s'\u2019-]{1,2})")


def plain(text: Column) -> Column:
    """Letters and digits of a text, one space before each word; numbers and names are one word each."""
    joined = F.regexp_replace(text, _JOINTS, JOINT)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(joined, rf"[^\p{{L}}\p{{N}}{JOINT}]+", " ")))


def template(words: Column) -> Column:
    """Plain words with ``#`` for numbers, ``@`` for names and ``%`` for units after numbers."""
    numbers = F.regexp_replace(words, rf"\p{{N}}[\p{{L}}\p{{N}}{JOINT}]*", "#")
    names = F.regexp_replace(numbers, r" \p{Lu}[^ ]*", " @")
    return F.regexp_replace(names, f"# (?:{'|'.join(UNITS)})(?= |$)", "# %")


def _windows(words: str) -> Column:
    """Every run of ``WINDOW`` words of an array, with its position; NULL for shorter arrays."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    return F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i + 1, WINDOW), " ").alias("window")))


def _all_windows(words: Column, step: int = 1) -> Column:
    """Runs of ``WINDOW`` words, one from every ``step``-th word on, of a text with a space before each word, as such texts."""
    return F.regexp_extract_all(words, F.lit(rf"(?=((?: [^ ]++){{{WINDOW}}}))(?: [^ ]++){{{step}}}"), F.lit(1))


def _literal(text: Column) -> Column:
    """Letters and digits of a text in lower case, one space before each word, and nothing joined."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")))


def _literal_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold enough of an item's windows in their original words, whatever their letter case.

    A copy in one piece that holds enough windows has at least four of them in a row, as a changed word takes five at once.
    So every fourth window of the documents finds all candidates, and only these are compared window by window.
    """
    own = items.select("item_id", F.array_distinct(_all_windows(_literal(F.col("text")))).alias("windows")).select(
        "item_id", F.size("windows").alias("n"), F.explode("windows").alias("window"))
    own = stored(own, "item-words")
    found = texts.select("doc_id", F.explode(_all_windows(_literal(F.col("text")), step=4)).alias("window"))
    candidates = stored(found.join(own, "window").select("doc_id").distinct(), "candidates-by-words")
    held = texts.join(candidates, "doc_id").select("doc_id", F.explode(_all_windows(_literal(F.col("text")))).alias("window"))
    return held.join(own, "window").groupBy("doc_id", "item_id").agg(
        (F.count_distinct("window") / F.first("n")).alias("contained"), F.lit(1.0).alias("consistent")).where(
        F.col("contained") >= CONTAINED)


def _places() -> Column:
    """The places of a document that a match counts for, by where the item would begin.

    Words put in or left out move that point, so there are also stretches as long as the item, each overlapping the next
    by half, and the whole document for items in scattered parts.
    """
    start, length = F.col("doc_at") - F.col("at"), F.col("n") + WINDOW - 1
    points = (start, F.floor(start / length), F.floor(start / length + 0.5), F.lit(0))
    return F.array(*[F.struct(F.lit(i).alias("kind"), x.cast("long").alias("point")) for i, x in enumerate(points)])


def _with_words(df: DataFrame) -> DataFrame:
    """Templates and original words of ``text``, as arrays of equal length."""
    df = df.withColumn("plain", plain(F.col("text")))
    df = df.withColumns({"marked": F.split(F.ltrim(template(F.col("plain"))), " "), "words": F.split(F.ltrim("plain"), " ")})
    return df.drop("text", "plain")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item that leaked into it: ``doc_id``, ``item_id``, ``contained``, ``consistent``.

    ``contained`` is the share of the item's five-word windows that a place of the document holds, ``consistent`` the share
    of its names, numbers and units whose replacement there is the usual one for that value (1 if it has none), both for the
    most consistent place. A copy found only by its words in other letter case counts over the whole document and has
    ``consistent`` 1. Items of fewer than nine words are too short to tell and never match. NULL and short texts match
    nothing, nor do rows without id; rows that repeat an id are one document. Empty tables give an empty result; other
    columns are ignored.
    """
    asked = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null").where(
        F.size(F.split(F.ltrim(_literal(F.col("text"))), " ")) >= SHORTEST)
    asked = stored(asked, "asked")
    items = stored(_with_words(asked).where(F.size("marked") >= WINDOW).withColumn("windows", _windows("marked")), "items")
    known = items.select("item_id", F.explode("windows").alias("x")).where(
        F.size(F.filter(F.split("x.window", " "), lambda w: ~w.isin("#", "@", "%"))) >= PLAIN_WORDS)
    known = known.select("item_id", F.concat(F.lit(" "), "x.window").alias("window")).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = texts.select("doc_id", F.explode(_all_windows(template(plain(F.col("text"))))).alias("window"))
    pairs = stored(found.join(known, "window").select("doc_id", "item_id").distinct(), "candidates")

    suspects = _with_words(texts.join(pairs.select("doc_id").distinct(), "doc_id")).select(
        "doc_id", F.col("words").alias("doc_words"), F.explode(_windows("marked")).alias("x"))
    held = suspects.select("doc_id", "x.window", F.col("x.at").alias("doc_at"),
                           F.slice("doc_words", F.col("x.at") + 1, WINDOW).alias("new")).join(pairs, "doc_id")
    own = items.select("item_id", "marked", "words", F.size("windows").alias("n"), F.explode("windows").alias("x")).select(
        "item_id", "n", "x.at", "x.window", F.slice("marked", F.col("x.at") + 1, WINDOW).alias("marked"),
        F.slice("words", F.col("x.at") + 1, WINDOW).alias("old"))
    matched = stored(held.join(own, ["item_id", "window"]), "matches")
    placed, place = matched.withColumn("place", F.explode(_places())), ["doc_id", "item_id", "place"]
    contained = placed.groupBy(place).agg((F.count_distinct("at") / F.first("n")).alias("contained")).where(
        F.col("contained") >= CONTAINED)
    slots = placed.join(contained, place, "left_semi").select(*place, "at", F.posexplode(F.arrays_zip("marked", "old", "new"))).where(
        F.col("col.marked").isin("#", "@", "%")).select(
        *place, (F.col("at") + F.col("pos")).alias("slot"), "col.old", "col.new").distinct()
    usual = slots.groupBy(*place, "old", "new").count().groupBy(*place, "old").agg(
        F.max("count").alias("usual"), F.sum("count").alias("n"))
    consistent = usual.groupBy(place).agg((F.sum("usual") / F.sum("n")).alias("consistent"))
    leaks = contained.join(consistent, place, "left").fillna(1.0, ["consistent"]).where(F.col("consistent") >= CONSISTENT)
    leaks = leaks.drop("place").withColumn("by_template", F.lit(True)).unionByName(
        _literal_leaks(texts, asked).withColumn("by_template", F.lit(False)))
    return leaks.groupBy("doc_id", "item_id").agg(F.max(F.struct("by_template", "consistent", "contained")).alias("best")).select(
        "doc_id", "item_id", "best.contained", "best.consistent")
