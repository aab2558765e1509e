"""Token, vector and page operators, against the plain libraries and brute-force versions."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curato.llm import near_vectors, page_text, small_world, tokens
from curato.llm.components import connected_components

ODD = ["", None, " ", "a  b", "it's 12,5!", "x\n\ny  \n z  q", "<|endoftext|> a<|endoftext|>b", "日本 語", "\x1c a\x85b", "é é"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    signs = ["a", "The", "é", "'s", "12", "!", "...", " ", "  ", "\n", "\t", "\r\n", " ", " ", "<|endoftext|>", "日本", "́", "_"]
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(500)] + ["long text " * 200_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(spark, texts, name):
    path = tokens.vocabulary_path(name)
    plain = Tokenizer.from_file(path)
    expected = [x.ids for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counted = {r.doc_id: r for r in tokens.token_counts(docs, path).collect()}
    assert [counted[i].n_tokens for i in range(len(texts))] == [len(x) for x in expected]
    assert all(counted[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))
    packed = tokens.pack(docs, path, end_id=2, longest=1024).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    assert all(r.length == 1 << r.bucket <= 1024 and len(r.ids) == 4 * r.length for r in packed)
    by_doc = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        ids = by_doc.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        ids.extend(np.frombuffer(r.ids, "<u4").tolist())
    assert [by_doc[i] for i in range(len(texts))] == [[*x, 2] for x in expected]


def test_tokens_of_nothing(spark):
    none, path = spark.createDataFrame([], "doc_id long, text string"), tokens.vocabulary_path("word_bpe_49k.json")
    assert tokens.token_counts(none, path).count() == 0 and tokens.pack(none, path, 2).count() == 0


def test_near_vectors_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 24))
    vectors = [c + rng.normal(size=24) * rng.choice([0.0, 0.05, 0.1, 1.0]) for c in centres for _ in range(24)]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    rows += [(600, rows[0][1], 0), (601, [2 * x for x in rows[0][1]], 0), (602, rows[0][1], 1), (603, None, 0), (604, [0.0] * 24, 0),
             (605, [float("nan")] * 24, 0), (606, [None] * 24, 0), (607, rows[0][1], None), (608, [1.0, 0.0], 0), (609, [], 0)]
    usable = {i: np.array(v, float) / np.linalg.norm(v) for i, v, y in rows if i < 603}
    label = {i: y for i, _, y in rows}
    links = {i: {j for j in usable if j != i and label[i] == label[j] and usable[i] @ usable[j] >= 0.98} for i in usable}
    smallest = {i: i for i in label}
    for _ in range(len(rows)):
        newer = {i: min([smallest[i], *(smallest[j] for j in links.get(i, ()))]) for i in label}
        if newer == smallest:
            break
        smallest = newer
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for shard_rows in (4096, 60):
        found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(df, shard_rows=shard_rows).collect()}
        assert found == {i: (len(links.get(i, ())), smallest[i], smallest[i] == i) for i in label}
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("width", [32, 256])
def test_rare_links_between_large_shards_equal_brute_force(width):
    rng = np.random.default_rng(1)
    vectors, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 4000, width)))
    at = rng.choice(4000, 40, replace=False)
    queries[at] = vectors[rng.choice(4000, 40, replace=False)] + 0.1 / np.sqrt(width) * rng.normal(size=(40, width))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    expected = set(zip(*np.nonzero(queries @ vectors.T >= 0.98)))
    assert len(expected) == 40
    graph = small_world.build(vectors)
    # With most links gone, beams end early, which the search must notice.
    sparse = graph._replace(layers=[np.where(np.arange(x.shape[1]) < 3, x, -1) for x in graph.layers])
    for searched in (graph, sparse):
        assert set(zip(*small_world.within(searched, queries, 0.98))) == expected


def test_components_of_a_path_and_a_star(spark):
    ids = list(range(60))
    random.Random(0).shuffle(ids)
    edges = [*zip(ids, ids[1:]), *((100, i) for i in range(101, 300)), (400, 400), (None, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(60)}, **{i: 100 for i in range(100, 300)}}


def page(title, paragraphs, extra=""):
    # Made up for the test.
    return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body class=page><header><p>Site name</p></header>"
            f"<nav><ul><li><a href='/a'>Home</a><li><a>News</a></ul></nav>{extra}"
            f"<div class='content'><h1>{title}</h1>" + "".join(f"<p>{p}" for p in paragraphs) +
            "<div>Read more on our site</div></div><div id='comments'><p>First!</p></div><form>Name <input></form>"
            "<script>if (a < b) x('</p>')</script><footer>&copy; 2020</footer></body></html>")


def test_main_text_without_what_stands_beside_it(spark):
    rng = random.Random(9)
    bodies = [[" ".join(rng.choice(["sun", "moon", "star", "sea"]) + str(rng.randrange(99)) for _ in range(20))
               for _ in range(rng.randrange(1, 6))] for _ in range(12)]
    rows = [(i, f"http://a.example/{i}", page(f"Title {i}", b, "<div class=ad>Buy now</div>" if i % 2 else ""))
            for i, b in enumerate(bodies)]
    rows += [(20, "http://b.example/", "<article><h1>A &amp; B</h1><p><b>x<br>y  z<p>last</p></article><aside>no</aside>"), (21, None, None),
             (22, "http://b.example/", ""), (None, "odd", "plain text")]
    found = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: found[i].text for i in range(12)} == {i: "\n".join([f"Title {i}", *b]) for i, b in enumerate(bodies)}
    assert found[20].text == "A & B\nx y z\nlast" and found[20].n_chars == 16
    assert found[21].text == found[22].text == "" and found[None].text == "plain text"
    assert page_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_one_host_may_differ_in_layout(spark):
    # Made up for the test.
    def text(i):
        return f"Story {i} tells of {i * 7} boats that left the harbour of town {i * 3} in the morning."
    layouts = {"marked": "<body><article><p>{}</p></article></body>", "other": "<body><div class=story><p>{}</p></div></body>",
               "listed": "<body><div class=article-list><p>More {}</p></div><div class=story><p>{}</p></div></body>",
               "content": "<body><div class=content><p>{}</p></div></body>"}
    kinds = [("a", "marked")] * 12 + [("a", "other")] * 3 + [("b", "content")] * 12 + [("b", "other")] * 2 + [("c", "listed")] * 3
    rows = [(i, f"http://{host}.example/{i}", layouts[kind].format(*[i] * (kind == "listed"), text(i)))
            for i, (host, kind) in enumerate(kinds)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: text(i) for i in range(len(kinds))}


def test_fixed_text_of_an_article_stays(spark):
    # Made up for the test.
    pages = [f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs and milk</p></article>" for i in range(12)]
    rows = [(i, "http://a.example/", p) for i, p in enumerate(pages)]
    rows += [(20 + i, "http://b.example/", f"<div><p>News {i} of the town</p></div>") for i in range(9)]
    rows += [(30 + i, "http://b.example/", "<div><p>A speech</p><blockquote>We shall see</blockquote></div>") for i in range(9)]
    found = {r.page_id: r.text for r in page_text.page_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(12)] == [f"Cake {i}\nIngredients\n{i} eggs and milk" for i in range(12)]
    assert {found[30 + i] for i in range(9)} == {"A speech\nWe shall see"}


def host_text(template, pages=8):
    """Text of one page of a host, with the wrapper of all its pages and with none."""
    made = [template.replace("#", str(i)) for i in range(pages)]
    wrapper = []
    for i, html in enumerate(made):
        items = page_text.stream(page_text.blocks(html))
        for item in items:
            for slot in item[0]:
                slot[4] = []
        wrapper = page_text.align(wrapper, items) if i else items
    return page_text.main_text(made[3], wrapper), page_text.main_text(made[3], [])


STORY = "<h1>Boats #</h1><p>Story # tells of men at sea and of their boats.</p>"


@pytest.mark.parametrize("html", [  # made up for the test
    f"<div class='layout has-sidebar'><article>{STORY}</article></div>", f"<div class='no-sidebar'>{STORY}</div>",
    f"<div class='with-banner content'>{STORY}</div>", f"<body class='comments-open'>{STORY}</body>",
    f"<div class='newsletter page'>{STORY}</div>", f"<article>{STORY}<section class=responses><p>Great, # of #!</p></section></article>",
    f"<article><div>We use cookies on this site.</div>{STORY}</article>",
    "<article>" + STORY.replace("of men", "<span class=ad>Buy <span>#</span> now</span>of men") + "</article>",
    f"<main>{STORY}</main><article class=card><p>Next: #</p></article>",
    f"<div class=x1><p>Home</p><p>News</p></div><div class=x2>{STORY}</div><div class=x3><p>Top #</p></div><div><p>All rights</p></div>"])
def test_article_stands_out_whatever_is_around_it(html):
    assert host_text(html)[0] == "Boats 3\nStory 3 tells of men at sea and of their boats."


def test_wrapper_tells_layout_from_text():
    # Made up for the test.
    text, alone = host_text(f"<p>This site is run by the friends of the old harbour and its many boats.</p>{STORY}")
    assert text == "Boats 3\nStory 3 tells of men at sea and of their boats." != alone


def test_copies_of_one_article_keep_their_text():
    # Made up for the test.
    text, _ = host_text("<div class=ad>Offer #</div><article><h1>Old mill</h1><p>It stands by the river.</p></article>")
    assert text == "Old mill\nIt stands by the river."


def test_long_streams_align_in_order():
    rng = random.Random(4)
    for names, size in ((3, 900), (5000, 3000)):
        a, b = (tuple((f"x{rng.randrange(names)}",) for _ in range(size)) for _ in range(2))
        pairs = page_text.matching(a, b)
        assert pairs and all(a[i] == b[j] for i, j in pairs)
        assert all(x < i and y < j for (x, y), (i, j) in zip(pairs, pairs[1:]))
    a, b = (tuple((rng.choice("pqrs"),) for _ in range(60)) for _ in range(2))
    assert len(page_text.matching(a, b)) == len(page_text._best_pairs(a, b))


def test_streams_align_to_one_wrapper():
    a, b = (page_text.stream([(p, p) for p in paths.split()]) for paths in ("nav li li li h1 p p foot", "li li h1 p foot end"))
    wrapper = page_text.align(a, b)
    assert [(item[0][0][0], item[1], item[2]) for item in wrapper] == [
        ("nav", True, False), ("li", False, True), ("h1", False, False), ("p", False, True), ("foot", False, False), ("end", True, False)]
