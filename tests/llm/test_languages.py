"""Languages of made-up texts, against a plain model of the same kind."""

import math
import random
from collections import Counter, defaultdict

import pytest

from zonekit.llm import languages

LETTERS = {"aa": "abcdeé ", "bb": "abxyz ж ", "rare": "qrstuv "}


def made_up(lang, size, rng):
    return "".join(rng.choices(LETTERS[lang], k=size))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = [(k, made_up("aa" if k % 2 else "bb", rng.randint(5, 80), rng), "aa" if k % 2 else "bb") for k in range(60)]
    rows += [(100 + k, made_up("rare", 40, rng), "rare") for k in range(3)]
    return rows + [(200, None, "aa"), (201, "", "bb"), (202, "12 !", "aa"), (203, "abc", None), (203, "abc", None)]


def sequences(text):
    """The four letters that end at each letter or space; digits and signs are spaces,
    and a text begins with its first letter."""
    letters = "".join(c.lower() if c.isalpha() else " " for c in text)
    while "  " in letters:
        letters = letters.replace("  ", " ")
    letters = letters.lstrip()
    return ["".join(("^^^" + letters)[k : k + 4]) for k in range(len(letters))]


class PlainModel:
    def __init__(self, texts, alphabet):
        self.alphabet = alphabet
        self.counts = {4: Counter(s for t in texts for s in sequences(t))}
        for size in (3, 2, 1):
            self.counts[size] = Counter(s[1:] for s in self.counts[size + 1])
        self.after = defaultdict(list)
        for size, counts in self.counts.items():
            for s, n in counts.items():
                self.after[size, s[:-1]].append(n)

    def chance(self, s):
        if not s:
            return 1 / self.alphabet
        shorter, after, counts = self.chance(s[1:]), self.after.get((len(s), s[:-1])), self.counts[len(s)]
        if not after:
            return shorter
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        return (max(counts[s] - discount, 0) + discount * len(after) * shorter) / sum(after)


@pytest.mark.parametrize("held_bits", [0, 300, languages.HELD_BITS])
def test_bits_are_those_of_a_plain_model_whatever_tasks_hold(spark, texts, held_bits):
    table = spark.createDataFrame(texts, "id long, text string, lang string")
    strange = spark.createDataFrame([(300, "ω abq жж"), (301, "Abc--ABC"), (302, None)], "id long, text string")
    models = languages.fit(table, held_bits)
    assert (len(models.frequent.keys) > 0) == (held_bits > 0)
    assert all(math.isfinite(limit) for limit in models.limits)
    known = defaultdict(list)
    for _, text, lang in texts:
        if text and lang:
            known[lang].append(text)
    alphabet = len({s[-1] for some in known.values() for t in some for s in sequences(t)}) + 1
    plain = {lang: PlainModel(some, alphabet) for lang, some in sorted(known.items())}
    given = [(i, t) for i, t, _ in texts] + [tuple(r) for r in strange.collect()]
    found = languages.identify(table.select("id", "text").union(strange), models).collect()
    assert sorted(r.id for r in found) == sorted(i for i, _ in given)
    want = dict(given)
    for row in found:
        text = want[row.id]
        if not any(c.isalpha() for c in text or ""):
            assert (row.lang, row.score, row.bits, row.accepted) == ("und", 0.0, None, False)
            continue
        need = {
            lang: -sum(math.log2(model.chance(s)) for s in sequences(text)) / len(sequences(text))
            for lang, model in plain.items()
        }
        assert row.bits == pytest.approx(min(need.values()), rel=1e-5)
        assert need[row.lang] == pytest.approx(row.bits, rel=1e-5)
        assert 0 < row.score <= 1


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "abc", None), (2, None, "aa")], "id long, text string, lang string")
    assert languages.fit(table) is None
    assert {r.lang for r in languages.identify(table, None).collect()} == {"und"}
