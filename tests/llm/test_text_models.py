import time

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ROWS
from yearcast.llm import language, main_text

PAGE = """<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Menu</a></li></ul></nav>
<div class="ad">Buy now, pay never.</div><article><h1>A &amp; B</h1><p><b>First<br><p>Second   line &lt;3.</p>
<p>Third with a <a href="/x">link</a>.</article><div class="comments"><p>I liked reading this.</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_the_rest_of_the_page():
    model = main_text.default_model()
    assert main_text.main_text(PAGE, model) == "A & B\n\nFirst\n\nSecond line <3.\n\nThird with a link."
    assert main_text.main_text(None, model) == main_text.main_text("", model) == ""
    assert "Cut" in main_text.main_text("<article><h1>Title</h1><p>Cut here <b", model)
    deep = "<div>" * 5_000 + "<p>Deep text.</p>"
    assert isinstance(main_text.main_text(deep, model), str)


def test_forms_around_and_beside_an_article():
    model = main_text.default_model()
    article = "<h1>Ferry runs again</h1><p>It runs again from Monday on, every half hour.</p><p>Tickets cost the same as before.</p>"
    wanted = "Ferry runs again\n\nIt runs again from Monday on, every half hour.\n\nTickets cost the same as before."
    menu, controls = '<div class="menu"><a href="/">Home</a></div>', "<select><option>One</option></select><button>Go</button>"
    for start, end in (("<article>", "</article>"), ('<div class="content">', "</div>"), ("<div>", "</div>")):
        page = f'<body><form method="post" id="f">{menu}{start}{article}{controls}{end}<div class="footer"><p>All rights reserved.</p></div></form></body>'
        assert main_text.main_text(page, model) == wanted
    letter = '<form action="/join"><h3>Stay in touch</h3><p>We write to you once a month.</p><input name="mail"><button>Join</button></form>'
    assert main_text.main_text(f"<body><article>{article}</article>{letter}</body>", model) == wanted
    assert main_text.main_text(f"<body><article>{letter}{article}</article></body>", model) == wanted


@pytest.mark.parametrize(
    "page, wanted",
    [
        ("<body><h1>Old roads</h1><p>They follow the ridge.</p><p>Carts used them until spring.</p></body>", "Old roads\n\nThey follow the ridge.\n\nCarts used them until spring."),
        ("<table><tr><td><p>The well is forty feet deep.</p><p>It never runs dry.</p></td></tr></table>", "The well is forty feet deep.\n\nIt never runs dry."),
        ("The tide turns at noon, and the boats come in with it.", "The tide turns at noon, and the boats come in with it."),
        ("<article><p class=it's>One sentence here.</p><p>That's another one.</p></article>", "One sentence here.\n\nThat's another one."),
        ("<article><p title='a > b'>Quoted signs stay inside.</p></article>", "Quoted signs stay inside."),
    ],
)
def test_plain_pages_and_apostrophes(page, wanted):
    assert main_text.main_text(page, main_text.default_model()) == wanted


def test_time_grows_with_the_page_and_not_its_nesting():
    took = {}
    for n in (5_000, 50_000):
        page = "<div>" * n + "</span></section>" * n + "<p>Deep text.</p>"
        started = time.process_time()
        main_text.parsed(page)
        took[n] = time.process_time() - started
    assert took[50_000] < 40 * took[5_000]


def test_main_text_as_a_column(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (3, PAGE)], "page_id long, html string")
    found = rows.select("page_id", main_text.extracted(F.col("html")).alias("text"))
    assert [r["text"] != "" for r in found.orderBy("page_id").collect()] == [False, False, True, True]
    assert found.where("text is null").count() == 0 and found.limit(0).collect() == []


def test_marks_and_fractions_are_no_letters(spark):
    network = language.trained(["abab cdcd", "xyxy zzzz"] * 4, ["a", "b"] * 4, epochs=1)
    rows = spark.createDataFrame([("½ ² ① 7 _ !",), ("ab ½",)], "text string").select("text", language.predicted(network, F.col("text")).alias("p"))
    assert {r["text"]: r["p"]["lang"] == "und" for r in rows.collect()} == {"½ ² ① 7 _ !": True, "ab ½": False}


def test_marginals_equal_a_sum_over_all_labellings():
    model = main_text.Model({"tag p": 0.7, "tag div": -0.4, "any": 0.2}, {(0, 0): 0.9, (0, 1): -1.1, (1, 0): -0.3, (1, 1): 0.8})
    nodes, _ = main_text.parsed("<div><p>a</p><div><p>b</p></div></div><p>c</p>")
    import itertools
    import math

    total, ones = 0.0, [0.0] * len(nodes)
    for labels in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(model.weights.get(f, 0) * y for node, y in zip(nodes, labels) for f in node.features)
        weight = math.exp(score + sum(model.links[labels[n.parent], y] for n, y in list(zip(nodes, labels))[1:]))
        total += weight
        ones = [o + weight * y for o, y in zip(ones, labels)]
    belief, _ = model.marginals(nodes)
    assert all(abs(b - o / total) < 1e-9 for b, o in zip(belief, ones))


def test_language_of_texts_not_trained_on(spark, docs, no_docs):
    # Invented sentences of three made-up languages.
    sounds = {"aa": ["kala", "moro", "pili", "tano"], "bb": ["schr", "eint", "ucht", "zwerg"], "cc": ["éau", "çon", "très", "ière"]}
    text = lambda lang, i: " ".join(sounds[lang][(i * k + k) % 4] for k in range(1, 30 + i % 90)) + "."
    rows = [(i, text(lang, i), lang) for i in range(120) for lang in sounds]
    network = language.learned(spark.createDataFrame(rows, "n long, text string, lang string"), key="n")
    tried = [(lang, text(lang, i)) for i in range(500, 520) for lang in sounds]
    found = spark.createDataFrame(tried, "lang string, text string").select("lang", language.predicted(network, F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.95 * len(found)
    odd = docs.select("text", language.predicted(network, F.col("text")).alias("p")).collect()
    assert len(odd) == len(ROWS)
    assert all((r["p"]["lang"] == "und") == (not (r["text"] or "").strip()) and 0 <= r["p"]["score"] <= 1 for r in odd)
    nothing = language.learned(no_docs.withColumn("lang", F.lit("x")), key="doc_id")
    assert nothing is None
    assert {r["p"]["lang"] for r in docs.select(language.predicted(None, F.col("text")).alias("p")).collect()} == {"und"}


def test_lookup_tables_give_the_same_responses_as_the_filters():
    import numpy as np

    network = language.trained(["abab cdcd", "xyxy zzzz"] * 4, ["a", "b"] * 4, epochs=2)
    rows = language.windows("some other text")
    embedded = network.embedding[rows[0]]
    pooled = [max(float((embedded[i : i + len(w)] * w[:, :, f]).sum()) for i in range(language.WINDOW - len(w) + 1)) for w in network.filters for f in range(language.FILTERS)]
    hidden = np.maximum(np.array(pooled) + network.bias, 0)
    wanted = language.softmax((hidden @ network.output + network.output_bias)[None])
    assert np.allclose(network.probabilities(rows, network.tables()), wanted, atol=1e-4)
