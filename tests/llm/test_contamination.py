import random

from tests.llm.conftest import LONG, SENTENCE
from yearcast.llm import contamination

ITEM = "Which metal is liquid at room temperature and was once used in thermometers all over the world"


def test_items_inside_documents(spark):
    filler = " ".join(f"filler{i}" for i in range(3_000))
    words = ITEM.split()
    rows = [
        (1, f"{filler} {ITEM.upper()}! {filler}"),
        (2, " ".join(words[:8])),
        (3, " ".join(words[:-1])),
        (4, filler),
        (5, None),
        (6, ""),
        (None, ITEM),
        (7, ITEM),
        (7, ITEM),
    ]
    items = spark.createDataFrame([(10, ITEM), (11, "short item"), (12, None), (None, ITEM), (13, "..."), (10, ITEM)], "item_id long, text string")
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 10), (3, 10), (7, 10)}
    assert all(r["containment"] <= 1 for r in found)


def test_odd_and_no_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, SENTENCE), (2, " ".join(LONG.split()[600:700]))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (7, 1), (6, 2)}
    assert contamination.leaks(no_docs, items).collect() == []
    assert contamination.leaks(docs, items.limit(0)).collect() == []


def test_smaller_items_need_more_bins():
    assert contamination.load_of_bins(10) < contamination.load_of_bins(100)


def test_items_of_any_length_equal_a_plain_search(spark):
    """Made-up texts over few words, so that short items turn up by chance as well."""
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choices([f"w{i}" for i in range(12)], k=n))
    texts = {i: text(draw.choice([0, 1, 3, 4, 5, 30, 400])) for i in range(60)}
    items = {n: text(n) for n in range(1, 61)}
    for n, item in items.items():
        texts[n % 60] += f" {item} " + text(5)
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    wanted = set()
    for item, own in items.items():
        for doc, found in texts.items():
            size = min(5, len(own.split()))
            shingles = runs(own.split(), size)
            if len(shingles & runs(found.split(), size)) >= 0.8 * len(shingles):
                wanted.add((doc, item))
    table = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    found = contamination.leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted and len(wanted) > 60
