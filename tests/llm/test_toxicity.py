"""Toxicity scores.  All texts and labels are made up, the offending words too."""

import random

import pandas as pd

from zonekit.llm import toxicity


def made_up(seed, ids):
    """Texts of common words; every third one also holds one of 20 offending words."""
    rng = random.Random(seed)
    rows = []
    for i in ids:
        words = rng.choices([f"plain{k}" for k in range(300)], k=20)
        if i % 3 == 0:
            words.insert(rng.randrange(20), f"{rng.randrange(20):02}offends")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_labels_that_fill_more_shards_lose_no_toxic_text(spark, monkeypatch):
    learnt = spark.createDataFrame(made_up(1, range(900)), "id long, text string, label int").cache()
    others = spark.createDataFrame(made_up(2, range(1000, 1300)), "id long, text string, label int")

    def found(texts, shard):
        monkeypatch.setattr(toxicity, "SHARD_TEXTS", shard)
        model = toxicity.fit(texts.select("id", "text"), texts.select("id", "label"))
        return toxicity.score(others.where("label = 1"), model).where("score >= 0.5").count()

    few, whole, cut = found(learnt.where("id < 450"), 450), found(learnt, 900), found(learnt, 225)
    assert whole >= 90 and cut >= 0.95 * whole and cut >= few


def test_the_order_of_rows_does_not_matter():
    rows = pd.DataFrame(made_up(3, range(300)), columns=["id", "text", "label"]).assign(turn=lambda x: x["id"] * 7919 % 1009)
    none = pd.DataFrame({"z": [], "n": []})
    first, again = (toxicity._fit_shard(x, none) for x in (rows, rows.sample(frac=1, random_state=1)))
    assert first.equals(again)
