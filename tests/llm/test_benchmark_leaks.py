"""Benchmark passages in documents.  All texts are made up."""

import random
from collections import Counter

from zonekit.llm.benchmark_leaks import benchmark_leaks


def test_passages_are_found_in_any_order_of_their_parts(spark):
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [text(n) for n in (40, 45, 50, 58)]
    docs, expected = [], set()
    for k, item in enumerate(items):
        half = len(item) // 2
        docs.append((k, " ".join(text(70) + item[half:] + item[:half] + text(60))))
        docs.append((10 + k, " ".join(text(30) + item + text(9))))
        docs.append((20 + k, " ".join(text(30) + item[:-4])))
        docs.append((30 + k, " ".join(text(30) + item[:half] + text(30))))
        expected |= {(k, k, 70), (10 + k, k, 30), (20 + k, k, 30)}
    found = benchmark_leaks(
        spark.createDataFrame([*docs, (99, None)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == expected
    assert all(r["similarity"] == 1 for r in found if 10 <= r["doc_id"] < 20)


def runs(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def every_window(words, item, sizes):
    """The best window of a text, by comparing all that are as long as some item."""
    sought, best = runs(item), None
    for size in sizes:
        for start in range(1 - size, len(words)):
            first, last = max(0, start), min(len(words), start + size)
            own = runs(words[first:last])
            shared, every = (own & sought).total(), (own | sought).total()
            if shared and shared >= 0.75 * every:
                best = max(best or (0,), (shared / every, -first, last - first))
    return best and (-best[1], best[2], round(best[0], 9))


def test_equals_every_window(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(300)}"
    items = [[word() for _ in range(rng.randint(5, 50))] for _ in range(12)]
    # A phrase said again and again: its runs weigh as often as they occur.
    items += [["la", "di", "da"] * 9, ["la", "di", "da"] * 4 + [word() for _ in range(12)], items[0][:]]
    texts = []
    for _ in range(25):
        text = [word() for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(items)[:]
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = word()
            if rng.random() < 0.3:
                half = len(passage) // 2
                passage = passage[half:] + passage[:half]
            text += passage + [word() for _ in range(rng.randint(0, 30))]
        texts.append(" ".join(text))
    texts += [None, "", "la di da " * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in benchmark_leaks(docs, benchmark).collect()}
    sizes = {len(x) for x in items}
    want = {(d, i): every_window((t or "").split(), x, sizes) for d, t in enumerate(texts) for i, x in enumerate(items)}
    assert got == {k: v for k, v in want.items() if v}
