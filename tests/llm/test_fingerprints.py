"""Likeness of fingerprints against the true similarity.  All texts are made up."""

import pytest

from zonekit.llm.fingerprints import fingerprints, likeness


def test_likeness_is_close_to_the_similarity(spark):
    # 60 of the 80 words of either pair are shared: a similarity of 0.75.
    rows = []
    for k in range(200):
        words = [f"t{k}w{i}" for i in range(80)]
        rows += [(k, 0, " ".join(words[:70])), (k, 1, " ".join(words[10:]))]
    marks = fingerprints(spark.createDataFrame(rows, "pair int, copy int, text string"), ["pair", "copy"])
    a, b = (marks.where(f"copy = {c}").select("pair", marks["fingerprint"].alias(f"f{c}")) for c in (0, 1))
    found = [r[0] for r in a.join(b, "pair").select(likeness("f0", "f1")).collect()]
    assert sum(found) / len(found) == pytest.approx(0.75, abs=0.03)
    assert (sum((x - 0.75) ** 2 for x in found) / len(found)) ** 0.5 < 0.075
