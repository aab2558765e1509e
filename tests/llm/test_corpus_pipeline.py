"""Every stage of the corpus pipeline on small documents, and the whole of it."""

import random

import numpy as np
import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(8)
VOCABULARY = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randrange(2, 9))) for _ in range(3000)]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words))


def table(spark, texts):
    """Documents with some NULLs: a row without text, an empty one and one without id."""
    rows = [(i, t, "en", None, len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "s", 0), (None, prose(30), None, None, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents are prose, poor ones repeat signs; the benchmark has one question."""
    path = str(tmp_path_factory.mktemp("tables"))
    question = "How many lanterns does Martha carry across the frozen lake if every friend brings three and nobody returns before the evening bell"
    passage = prose(80)
    texts = [prose(120) for _ in range(60)] + ["$$$ ### !!! " * 40 + str(i) for i in range(40)]
    texts += [f"{prose(60)} {passage} {prose(60)}", f"{prose(60)} {passage} {prose(60)}", texts[0] + " end", f"{prose(40)} {question}? {prose(40)}"]
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100) if i % 4] + [(900, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.collect()}


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = cp.select_quality(spark, docs, folder)
    assert good.columns == docs.columns and set(range(60)) | {100, 101, 102, 103} <= ids(good) and not ids(good) & set(range(60, 100))
    cut = {r.doc_id: r for r in cp.cut_repeats(spark, docs.where("doc_id >= 100"), folder).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert cut[100].text == before[100] and len(cut[101].text.split()) == 120 and cut[101].n_chars == len(cut[101].text)
    assert 900 in cut and 901 in cut
    left = cp.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and 0 in ids(left) and 102 not in ids(left) and {1, 2, 900, 901, None} <= ids(left)
    clean = cp.drop_benchmark_leaks(spark, docs, folder)
    assert clean.columns == docs.columns and ids(docs) - ids(clean) == {103}
    packed = cp.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == ids(docs) and all(len(r.ids) == 4 * r.length for r in packed)


def test_documents_without_words_left_go(spark, folder):
    text = prose(90)
    docs = spark.createDataFrame([(1, text, "en", "s", 1), (2, f"\n{text}", "en", "s", 1)], SCHEMA)
    assert ids(cp.cut_repeats(spark, docs, folder)) == {1}


def test_stages_on_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in cp.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_run_packs_what_all_stages_keep(spark, folder):
    found = cp.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    # Of 102, a copy of 0 with one word more, that word is left.
    assert set(range(60)) | {100, 101, 102} <= kept and not kept & {*range(60, 100), 103}
    ends = [np.frombuffer(r.ids, "<u4")[-1] for r in found if r.start + r.length == r.doc_tokens]
    assert len(ends) >= len(kept) and set(ends) == {2}
