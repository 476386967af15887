"""Near duplicates against all pairs of full sets.  All texts are made up."""

import random

import pytest

from zonekit.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string, component_id string"


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[:x]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                p, q = sorted((find(a), find(b)))
                low[q] = p
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120]))
        for _ in range(rng.randint(1, 9)):
            copy = base[:]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", " \t"]).join(copy))
    rows += [None, "", " \r\n", "One", "one", "one two", "One\x0bTwo ", "a b c d", "é é é é é", "É é é é é"]
    rows += ["same words " * 9000, "same words " * 7000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rows = made_up(seed)
    frame = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(frame).collect()}
    assert got == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(2, "a b c d e f", "", ""), (2, "a b c d e f", "", ""), (1, "A b c d e f", "", ""), (None, "a", "", "")]
    got = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
