"""The parts that work without Spark.  All texts are made up."""

import io

import numpy as np
import pytest

from zonekit.llm import mixture, quality, warc
from zonekit.llm.textarrays import NOT_SPACE, Words
from zonekit.llm.url_rules import BloomFilter, listed


def block(texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def test_words_are_those_of_split():
    texts = ["One two", "", "two\tone", " é  é\n", "x"]
    words = Words(*block(texts), NOT_SPACE)
    found = [list(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    assert [len(f) for f in found] == [len(t.split()) for t in texts]
    assert found[0] == found[2][::-1] and found[3][0] == found[3][1]
    assert len({*found[0], found[3][0], found[4][0]}) == 4


def test_archive_round_trip():
    payloads = [b"", b"<p>" + b"a" * 3_000_000, "é\r\n\r\n".encode()]
    urls = [None, "http://a.example/a%20b%0A?x=1", "line\nend"]
    raw = b"".join(warc.record(k, u, p, None, "2020-01-01T00:00:00Z") for k, (u, p) in enumerate(zip(urls, payloads)))
    raw += warc.record(9, "http://b.example", payloads[1], 1, "2020-01-01T00:00:00Z")
    read = list(warc.read_records(io.BytesIO(raw)))
    urls[2] = "line%0Aend"
    assert [p for _, _, p in read] == [*payloads, b""]
    assert [f.get("WARC-Target-URI") for f, _, _ in read] == [*urls, "http://b.example"]
    assert read[3][0]["WARC-Type"] == "revisit" and read[3][1]["Content-Length"] == str(len(payloads[1]))
    with pytest.raises(warc.DamagedRecord):
        list(warc.read_records(io.BytesIO(raw[:-20])))


@pytest.mark.parametrize("keys,others", [(3, 199), (5, 10), (400, 9000)])
def test_cascade_is_exact(keys, others):
    rng = np.random.default_rng(keys)
    known, strange = (rng.integers(0, 2**64, (2, n), np.uint64) for n in (keys, others))
    inside, outside, levels = known, strange, []
    while inside.shape[1]:
        level = BloomFilter(inside.shape[1], 0.5 if levels else 0.05, len(levels))
        first, step = inside >> np.uint64(16)
        for k in range(level.probes):
            place = (first + step * np.uint64(k)) % np.uint64(level.size)
            np.bitwise_or.at(level.words, place >> np.uint64(6), np.uint64(1) << (place % np.uint64(64)))
        levels.append(level)
        inside, outside = outside[:, level.holds(*outside)], inside
    assert listed(levels, *known).all() and not listed(levels, *strange).any()


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    given = mixture.leaf_budgets(200, tokens, {}, epochs=1)
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100})
    given = mixture.leaf_budgets(200, {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}, {("b",): 3.0}, epochs=2)
    assert given == pytest.approx({("a", "x"): 20, ("a", "y"): 30, ("b", "x"): 150})
    assert mixture.leaf_budgets(5, {}, {}, 1) == {}


def test_what_weighs_nothing_is_no_supply():
    tokens = {("a", "x"): 1, ("a", "y"): 900, ("b", "x"): 1000}
    given = mixture.leaf_budgets(100, tokens, {("a", "y"): 0.0}, epochs=1)
    assert given == pytest.approx({("a", "x"): 1, ("a", "y"): 0, ("b", "x"): 99})


def test_rising_means():
    got = quality.rising_means(np.array([0.1, 0.5, 0.2, 0.9]), np.array([1.0, 1, 2, 1]))
    assert got == pytest.approx([0.1, 0.3, 0.3, 0.9])
