"""URL rules looked up in cascades of Bloom filters.

A rule names a host and the beginning of a path, like ``example.org/es/``.  It fits
its host and all hosts below it.  The rules that could fit a URL are few: one for
each ending of its host and each length of path that occurs in rules.  These are
the URL's keys, and the keys of all URLs are the universe.

A Bloom filter holds the listed keys, a second one the keys of the universe that
pass the first by mistake, a third the listed keys that pass the second, and so on
until no key passes by mistake.  For every key of the universe, the number of
filters it passes tells exactly whether it is listed, so URLs are judged without a
join, from filters of a few bytes per rule.  There is one cascade for blocked and
one for allowed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import written

ALLOW, BLOCK = "allow", "block"
_A, _B = np.uint64(64), np.uint64(6)
#: Bits of a hash left unused, so that sums of its multiples fit in a long.
_SPARE = 16


class BloomFilter:
    """A bitmap of ``size`` bits with ``probes`` bits per key.  Keys are pairs of 64-bit
    hashes.  Each level of a cascade has a size of its own, so keys that share all
    their bits in one level part in another."""

    def __init__(self, n: int, mistakes: float, level: int = 0):
        self.size = max(64, math.ceil(n * -math.log(mistakes) / math.log(2) ** 2)) // 2 * 2 + 2 * level + 1
        self.probes = min(64, max(1, round(self.size / max(n, 1) * math.log(2))))
        self.words = np.zeros(self.size // 64 + 1, np.uint64)

    def places(self, a: str, b: str) -> Column:
        """The same places as in ``holds``, as a column."""
        first, step = (F.shiftrightunsigned(c, _SPARE) for c in (a, b))
        return F.array(*[(first + step * k) % self.size for k in range(self.probes)])

    def filled(self, keys: DataFrame) -> BloomFilter:
        bits = keys.select(F.explode(self.places("a", "b")).alias("place"))
        # Each task ORs its own words; as many rows as the bitmap has words are left.
        words = bits.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")
        )
        for word, own in words.collect():
            self.words[word] = np.uint64(own & 0xFFFFFFFFFFFFFFFF)
        return self

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        first, step = a >> np.uint64(_SPARE), b >> np.uint64(_SPARE)
        for k in range(self.probes):
            place = (first + step * np.uint64(k)) % np.uint64(self.size)
            found &= (self.words[place >> _B] >> (place % _A)) & np.uint64(1) == 1
        return found


def _passing(batches: Iterator[pa.RecordBatch], level: BloomFilter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
        yield batch.filter(pa.array(level.holds(a, b)))


def cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell which keys of ``universe(a, b)`` are in ``listed(a, b)``."""
    inside, outside = listed.distinct(), universe.join(listed, ["a", "b"], "left_anti")
    inside, outside = written(inside, "keys"), written(outside, "keys")
    n, others = inside.count(), outside.count()
    levels = []
    while n:
        # The first filter lets about as many strangers pass as there are keys.
        mistakes = 0.5 if levels else min(0.5, max(1e-9, n / max(others, 1) / 2))
        levels.append(BloomFilter(n, mistakes, len(levels)).filled(inside))
        wrong = written(outside.mapInArrow(partial(_passing, level=levels[-1]), "a long, b long"), "keys")
        inside, outside = wrong, inside
        n, others = wrong.count(), n
    return levels


def listed(levels: Sequence[BloomFilter], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it passes an odd number of filters."""
    found = np.zeros(len(a), bool)
    left = np.arange(len(a))
    for k, level in enumerate(levels):
        left = left[level.holds(a[left], b[left])]
        found[left] = k % 2 == 0
    return found


def _keys(host: str, path: str, most_labels: int, lengths: Sequence[int]) -> Column:
    """The rules that could fit."""
    labels = F.split(host, r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, most_labels)))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    sizes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda size: size <= F.length(path))
    beginnings = F.transform(sizes, lambda size: F.substring(F.col(path), F.lit(1), size))
    return F.flatten(F.transform(endings, lambda e: F.transform(beginnings, lambda p: F.concat(e, p))))


def _judged(batches: Iterator[pa.RecordBatch], blocked: list, allowed: list) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("keys")
        flat, ends = keys.flatten(), np.cumsum(pc.list_value_length(keys).to_numpy())
        a, b = (batch.column(c).flatten().to_numpy().view(np.uint64) for c in ("a", "b"))
        block = listed(blocked, a, b)
        hits = np.flatnonzero(block | listed(allowed, a, b))
        rows = np.searchsorted(ends, hits, "right")
        # The last of a row's hits by length is the one that stays.
        longest = np.full(batch.num_rows, -1)
        by_length = np.argsort(pc.utf8_length(flat).to_numpy()[hits], kind="stable")
        longest[rows[by_length]] = hits[by_length]
        rule = pc.take(flat, pa.array(longest, mask=longest < 0))
        verdict = np.where(np.append(block, False)[longest], BLOCK, ALLOW)
        kept = [batch.column(c) for c in ("id", "host", "path")]
        yield pa.RecordBatch.from_arrays([*kept, rule, pa.array(verdict)], ["id", "host", "path", "rule", "verdict"])


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit(1)).alias("b"))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], id_col: str, url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` per row of ``urls``.

    ``rules`` are pairs of ``allow`` or ``block`` and a rule.  The longest rule that
    fits decides; a URL that none fits is allowed, with a NULL rule.  A rule that is
    listed both ways blocks.  The host is what stands between the first ``://`` and
    the next ``/``, ``?`` or ``#``, A-Z lower-cased; the path goes on from there to
    ``?`` or ``#``.  Both are empty for a NULL URL or one without ``://``.
    """
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url_col), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    split = urls.select(F.col(id_col).alias("id"), part(1).alias("host"), part(2).alias("path")).withColumn(
        "host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    parts = [rule.partition("/") for _, rule in rules]
    lengths = sorted({len(slash + rest) for _, slash, rest in parts})
    most_labels = max((host.count(".") + 1 for host, _, _ in parts), default=0)
    keyed = written(split.withColumn("keys", _keys("host", "path", most_labels, lengths).cast("array<string>")), "url-keys")
    universe = _hashed(keyed.select(F.explode("keys").alias("key")).distinct())
    spark = urls.sparkSession
    levels = {}
    for verdict in (BLOCK, ALLOW):
        own = [(rule,) for v, rule in rules if v == verdict]
        levels[verdict] = cascade(_hashed(spark.createDataFrame(own, "key string")), universe)
    hashes = keyed.select(
        "*",
        F.transform("keys", lambda k: F.xxhash64(k)).alias("a"),
        F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))).alias("b"),
    )
    id_type = urls.select(id_col).schema[0].dataType.simpleString()
    judged = hashes.mapInArrow(
        partial(_judged, blocked=levels[BLOCK], allowed=levels[ALLOW]),
        f"id {id_type}, host string, path string, rule string, verdict string",
    )
    return judged.withColumnRenamed("id", id_col)
