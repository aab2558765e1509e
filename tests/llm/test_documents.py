"""Operators over documents, against brute-force versions on small made-up texts."""

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from curato.llm import benchmark_leaks, near_documents, quality_grades, repeated_passages, sharding, text_arrays, toxicity

SCHEMA = "doc_id long, text string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "lo", "sa", "ne") for b in ("da", "li", "no", "ker", "st", "wu", "fi", "gon")]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def family():
    """Texts with exact copies, edited copies of several degrees, short ones and odd ones."""
    rng = random.Random(5)
    texts = [text_of(rng, 60) for _ in range(12)]
    for base in texts[:4]:
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 4):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += ["", None, "   \n", "one two", "ONE  two", "three", texts[0].upper(), text_of(rng, 5000)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_documents_equals_brute_force(spark, family, percent):
    sets = {i: shingles(t) for i, t in family}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    rows = near_documents.near_documents(spark.createDataFrame(family, SCHEMA), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}
    assert len(rows) == len(family)


def test_pair_is_linked_though_its_registers_agree_little():
    rng = random.Random(1)
    pairs = []
    for _ in range(2000):
        words = text_of(rng, 1004).split()
        pairs += [" ".join(words[:904]), " ".join(words[:804] + words[904:])]
    text, member = text_arrays.shingles(text_arrays.words(pa.array(pairs)))
    found = near_documents.sketches(text, member, len(pairs))
    i = 2 * int(np.argmin((found[::2] == found[1::2]).sum(1)))
    a, b = (shingles(x) for x in pairs[i:i + 2])
    assert (len(a & b), len(a | b)) == (800, 1000)
    block = pa.table({"doc_id": [1, 2], "text": pairs[i:i + 2], "sketch": [x.tobytes() for x in found[i:i + 2]]})
    assert near_documents._links_in_block(80)(block).to_pylist() == [{"a": 1, "b": 2}]


def test_one_document_of_each_group_stays(spark, family):
    rows = [(i, t, "x") for i, t in family] + [family[0] + ("x",), (None, "no id", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", text_hash string")
    left = near_documents.without_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in near_documents.near_documents(docs).collect() if r.kept}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted([*map(str, kept - {None}), "None", "None"])


def test_empty_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_documents.near_documents(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert sharding.shards_of_equal_bytes(none).count() == 0
    items = spark.createDataFrame([(1, "some item " * 9)], "item_id long, text string")
    assert benchmark_leaks.benchmark_leaks(none, items).count() == 0
    assert benchmark_leaks.benchmark_leaks(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_blocks_find_what_one_task_finds(spark, monkeypatch, family):
    docs = spark.createDataFrame(family, SCHEMA)
    whole = sorted(near_documents.near_documents(docs).collect())
    monkeypatch.setattr(near_documents, "BLOCK_SETS", 3)
    assert sorted(near_documents.near_documents(docs).collect()) == whole


def repeated_words(texts):
    """Words of each text that stand in a run of at least 50 words that an earlier place holds."""
    seen, out = {}, {}
    for i, text in texts:
        words = (text or "").lower().split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            run = tuple(words[at:at + 50])
            if run in seen:
                gone[at:at + 50] = [True] * 50
            seen.setdefault(run, (i, at))
        out[i] = sum(gone)
    return out


def test_overlapping_repeats_make_one_run():
    words = text_of(random.Random(5), 200).split()
    sources = pa.array([[{"text": " ".join(words[:100]), "places": [{"place": 0, "first_place": 0}]},
                         {"text": " ".join(words[50:]), "places": [{"place": 60, "first_place": 10}]}]],
                       pa.list_(pa.struct([("text", pa.string()), ("places", pa.list_(pa.struct(
                           [("place", pa.int32()), ("first_place", pa.int32())])))])))
    batch = pa.RecordBatch.from_arrays([pa.array([3]), pa.array([0]), pa.array([" ".join(words)]), sources],
                                       names=["doc_id", "text_hash", "text", "sources"])
    found, = repeated_passages._match_batches(iter([batch]))
    assert found.column(2).to_pylist() == [[{"start": 0, "stop": 200}]]


def test_repeated_passages_equals_brute_force(spark):
    rng = random.Random(2)
    passages = [text_of(rng, n) for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(40):
        parts = [text_of(rng, rng.randrange(1, 90)), rng.choice(passages), text_of(rng, rng.randrange(1, 90))]
        rows.append((i, "\n".join(parts) if i % 3 else " ".join(parts)))
    rows += [(40, rows[5][1]), (41, rows[5][1].replace(" ", "\n")), (42, None), (43, ""), (44, passages[3] + " " + passages[3])]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], SCHEMA + ", runs string")
    found = {r.doc_id: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert {i: r.removed_words for i, r in found.items()} == repeated_words(rows)
    assert found[42].text is None and found[40].text == "" and found[0].text == rows[0][1] and found[3].runs == "kept"
    assert len(found[44].text.split()) == 0 and found[44].removed_runs == 1


def test_passage_is_cut_where_the_first_holder_of_its_words_shares_too_few(spark):
    rng = random.Random(5)
    words = text_of(rng, 160).split()
    broken = [w if i % 45 else "other" for i, w in enumerate(words)]
    rows = [(1, " ".join(broken)), (2, "one " + " ".join(words)), (3, " ".join(words[20:150]) + " three"),
            (4, " ".join(broken[:44] + words[44:])), (5, " ".join(words[:60])), (5, " ".join(words[30:90]))]
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    left = {i: n for i, n in repeated_words(rows).items() if i != 5}
    assert {r.doc_id: r.removed_words for r in found if r.doc_id != 5} == left
    assert [r.text for r in found if r.doc_id == 5] == ["", ""]


def test_line_said_over_and_over_is_settled_by_its_first_holder():
    line = text_of(random.Random(6), 10) + " "
    first, later = (text_arrays.words(pa.array([line * n])) for n in (12, 40))
    (_, there), (_, at) = repeated_passages.fingerprints(first), repeated_passages.fingerprints(later)
    stretches = repeated_passages.shared_stretches(later.hashes, first.hashes, at, np.full(len(at), there[0]))
    windows, places = repeated_passages.unsettled_windows(later.hashes, stretches)
    assert len(at) > 30 and (len(windows), len(places)) == (0, 0)


def test_rows_without_id_keep_their_text(spark):
    text = text_of(random.Random(3), 90)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], SCHEMA)
    assert [r.removed_words for r in repeated_passages.without_repeated_passages(docs).collect()] == [0] * 4


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(4)
    rows = [(i, text_of(rng, rng.randrange(1, 60))) for i in range(3000)] + [(i, "copy " * 30) for i in range(3000, 4500)]
    rows += [(5000, None), (None, "é"), (5001, ""), (5001, "")]
    found = sharding.shards_of_equal_bytes(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    loads, homes = [0] * 8, {}
    for r in found:
        loads[r.shard] += r["size"]
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert max(loads) < 1.01 * min(loads)
    assert [c for c, s in homes.items() if len(s) > 1] == [zlib.crc32(b"copy " * 30)]
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_leaks_are_found_with_other_names_and_numbers(spark):
    rng = random.Random(6)
    noise = [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(30)]
    items = [(1, "Anna buys 12 apples and 30 pears for 5 dollars, then Anna gives half of all apples to her old friend Boris."),
             (2, "the quick brown fox jumps over the lazy dog while seven cats look at the silent moon"), (3, "too short"), (4, None)]
    other = items[0][1].replace("Anna", "Carla").replace("12", "7").replace("Boris", "Dave")
    mixed = items[0][1].replace("Anna buys", "Eve buys").replace("then Anna", "then Zoe")
    docs = [(i, t) for i, t in enumerate(noise)]
    docs += [(100, f"{noise[0]} {items[0][1]} {noise[1]}"), (101, f"{noise[2]}\n{other}"), (102, items[1][1].replace(" ", " ** ")),
             (103, items[1][1][:40]), (104, "too short"), (105, None), (None, items[1][1]), (106, mixed)]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.consistent for r in found.collect()}
    assert {(100, 1), (101, 1), (102, 2)} <= set(got) <= {(100, 1), (101, 1), (102, 2), (106, 1)}
    assert got[(101, 1)] == 1.0


def leaks(spark, docs, items):
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_versions_of_an_item_do_not_hide_each_other(spark):
    # Made up for the test.
    sheet = "{} has {} red apples and gives {} of them away, so how many apples does {} still have after {} days?"
    versions = [sheet.format(a, 10 + i, 3 + i, a, 20 + i) for i, a in enumerate(["Anna", "Boris", "Carla", "Dave"])]
    assert leaks(spark, [(1, "\n".join(versions)), (2, "\n".join(versions[1:]))], [(1, versions[0])]) == {(1, 1), (2, 1)}


def test_values_of_several_words_replace_shorter_ones(spark):
    # Made up for the test.
    item = "a train leaves Boston with 900 people and the same number gets off later on"
    docs = [(1, item.replace("900", "1,200")), (2, item.replace("Boston", "New York")),
            (3, item.replace("Boston", "Baden-Baden").replace("900", "3.5"))]
    assert leaks(spark, docs, [(1, item)]) == {(1, 1), (2, 1), (3, 1)}


def test_items_with_few_plain_words_are_found_wherever_they_stand(spark):
    # Made up for the test.
    items = [(1, "12 + 7 = 19, 8 + 5 = 13, 40 - 6 = 34"), (2, "THE LONG WAY HOME FROM THE OLD MILL AT NIGHT"),
             (3, "Anna and Boris met Carla near the old mill with Dave and Emil")]
    other = items[2][1].replace("Anna", "Zoe").replace("Emil", "Yan")
    texts = [text for _, text in items] + [other]
    docs = [(10 * k + i, "so " * i + text + " and so on") for i in range(5) for k, text in enumerate(texts)]
    docs += [(0, "so"), (0, None), (90, "13 + 6 = 18, 9 + 4 = 12, 41 - 7 = 33"), (91, "A SHORT WAY BACK TO THE NEW TOWN AT NOON")]
    assert leaks(spark, docs, items) == {(10 * k + i, min(k, 2) + 1) for i in range(5) for k in range(4)}


def test_copies_in_any_letter_case_equal_brute_force(spark):
    # Made up for the test.
    items = [(1, "Anna Smith of Boston sold 12 red apples to her friend Boris in March"),
             (2, "which of the planets named by Galileo has the most moons and why")]
    rng = random.Random(8)
    docs = []
    for i in range(40):
        words = items[i % 2][1].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "other"
        text = " ".join(rng.choice(WORDS) for _ in range(9)) + " " + " ".join(words)
        docs.append((i, [text.lower(), text.upper(), text.title()][i % 3]))

    def windows(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    held = {(d, i) for d, text in docs for i, item in items if len(windows(text) & windows(item)) >= 0.8 * len(windows(item))}
    assert len(held) >= 10 and held <= leaks(spark, docs, items)
    assert all(d % 2 + 1 == i for d, i in leaks(spark, docs, items))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    bad = ["blarg", "snork", "grumf"]  # made up for the test
    rows = []
    for i in range(600):
        words = text_of(rng, rng.randrange(5, 60)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad) + rng.choice(["", "!", "."])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.toxicity_model(docs, docs.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    wrong = [i for i, _, y in rows[400:] if (scores[i] >= 0.5) != bool(y)]
    assert len(wrong) <= 4
    odd = spark.createDataFrame([(None, None), (1, "")], SCHEMA)
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity_scores(odd, model).collect())
    untaught = toxicity.toxicity_model(docs, docs.limit(0))
    assert {r.score for r in toxicity.toxicity_scores(odd, untaught).collect()} == {0.5}


def test_grades_are_ordered_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = text_of(rng, 50).split()
        marked = [w + "%%" if rng.random() < (0.0, 0.3, 0.7)[i % 3] else w for w in words]
        rows.append((i, " ".join(marked), 3 - i % 3))
    docs = spark.createDataFrame(rows, SCHEMA + ", quality int")
    model = quality_grades.quality_model(docs, docs.where("doc_id < 400"))
    found = {r.doc_id: r for r in quality_grades.document_grades(docs, model, least=2).collect()}
    held = rows[400:]
    assert sum(abs(found[i].expected_grade - g) > 0.5 for i, _, g in held) <= 0.05 * len(held)
    assert sum(found[i].selected != (g >= 2) for i, _, g in held) <= 0.05 * len(held)
    odd = spark.createDataFrame([(None, None), (1, "")], SCHEMA)
    assert quality_grades.document_grades(odd, model).count() == 2
    assert quality_grades.of_good_quality(odd, quality_grades.quality_model(docs, docs.limit(0))).count() == 2


def test_pipeline_keeps_every_good_grade(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        marked = [w + "%%" if rng.random() < (0.7, 0.3, 0.0)[i % 3] else w for w in text_of(rng, 50).split()]
        rows.append((i, " ".join(marked), i % 3))
    docs = spark.createDataFrame(rows, SCHEMA + ", quality int")
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.select_quality(spark, docs, str(tmp_path)).collect()}
    assert sum((i in kept) != (grade >= 1) for i, _, grade in rows) <= 0.05 * len(rows)
