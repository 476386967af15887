"""Language identification by interpolated Kneser-Ney letter models.

Texts are read as letters, lower-cased, with one space for any run of other
characters.  Each language gets a model of which letter follows three others,
interpolated with shorter contexts by absolute discounting, where the shorter
contexts count in how many different places a sequence occurs.  A text is given
the language whose model needs the fewest bits per letter.

Four letters of 16 bits make one 64-bit key.  Spark sums the counts of all keys over
all training texts and keeps them, with what the models need, in a written table that
grows with the corpus.  Tasks hold the bits of the most frequent keys as sorted hash
arrays of a bounded size; what a text has besides is joined with the table.  So every
sequence counts, however many there are.

A language is accepted only if the text needs no more bits per letter than nearly all
training texts of that language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import written
from .textarrays import blocks

ORDER = 4
#: Bits that each task holds, one for each frequent sequence and language: 32 MB.
HELD_BITS = 8_000_000
ACCEPTED_SHARE = 0.995
#: Letters that count as independent evidence in a score.
EVIDENCE = 30
UNDETERMINED = "und"

_PAD = "﷐" * (ORDER - 1)
_PAD_CODE, _SPACE_CODE = 1, 32
_FLUSH = 2_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the 16-bit code of its lower-case letter, or a space."""
    codes = np.full(0x110000, _SPACE_CODE, np.uint64)
    for point in range(0x110000):
        if chr(point).isalpha():
            lower = ord(chr(point).lower()[0])
            codes[point] = lower if lower < 0x10000 else 0x8000 | (lower & 0x7FFF)
    codes[ord(_PAD[0])] = _PAD_CODE
    return codes


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key that ends at each letter of a block's texts, and where each text's
    keys begin (one more than texts).  Texts without letters have no keys."""
    texts = [_PAD + data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
    codes = _letters()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    starts = np.cumsum([0, *map(len, texts)])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE_CODE) | (codes[:-1] > _SPACE_CODE)
    starts = np.append(0, np.cumsum(keep))[starts]
    codes = codes[keep]
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    ends = codes != _PAD_CODE
    firsts = np.append(0, np.cumsum(ends))[starts]
    return keys[ends], firsts


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list] = {}
    size = 0

    def flushed():
        for lang, parts in held.items():
            keys, counts = _summed(*map(np.concatenate, zip(*parts)))
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(keys), pa.string()), "key": keys.view(np.int64), "n": counts}
            )
        held.clear()

    for rows, data, offsets in blocks(batches, "text"):
        keys, firsts = _keys(data, offsets)
        langs = np.repeat(np.array(rows.column("lang").to_pylist(), object), np.diff(firsts))
        for lang in set(rows.column("lang").to_pylist()):
            found = np.unique(keys[langs == lang], return_counts=True)
            held.setdefault(lang, []).append(found)
            size += len(found[0])
        if size > _FLUSH:
            yield from flushed()
            size = 0
    yield from flushed()


class FrequentSequences:
    """Bits of some sequences in every language, looked up by their hash."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.bits = keys[order], bits[order].astype(np.float32)

    def __getstate__(self):
        return {"keys": self.keys, "bits": self.bits}

    @cached_property
    def slots(self) -> tuple[np.uint64, np.ndarray]:
        """A hash table of places in ``keys``; keys that share a slot are searched for."""
        width = max(4, int(4 * len(self.keys)).bit_length())
        shift = np.uint64(64 - width)
        table = np.zeros(1 << width, np.int32)
        table[(self.keys * np.uint64(0x9E3779B97F4A7C15)) >> shift] = np.arange(len(self.keys))
        return shift, table

    def bits_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each key, and the places of those not held, whose bits are 0."""
        if not len(self.keys):
            return np.zeros((len(keys), self.bits.shape[1])), np.arange(len(keys))
        shift, table = self.slots
        at = table[(keys * np.uint64(0x9E3779B97F4A7C15)) >> shift]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        bits = self.bits[at].astype(np.float64)
        missed = missed[self.keys[at[missed]] != keys[missed]]
        bits[missed] = 0
        return bits, missed


@dataclass(frozen=True)
class LanguageModels:
    """Models of ``languages``.

    ``terms(lang, size, context, code, own, spare, total)`` has a row for each sequence
    of up to four letters, with its discounted count ``own``, and one for each context,
    with the count ``total`` of what follows it and the part ``spare`` of that which is
    left to shorter contexts.  ``limits`` are the most bits per letter that a text
    accepted as the language may need.
    """

    languages: list[str]
    alphabet: int
    terms: DataFrame
    frequent: FrequentSequences
    limits: list[float]

    def bits(self, keys: DataFrame) -> DataFrame:
        """``(key, bits)`` for distinct ``keys(key)``: bits in each language, in order."""
        parts = []
        for size in range(1, ORDER + 1):
            end = _ending("key", size)
            parts.append(F.struct(F.lit(size).alias("size"), F.lit(False).alias("context"), end.alias("code")))
            before = F.shiftrightunsigned(end, 16)
            parts.append(F.struct(F.lit(size).alias("size"), F.lit(True).alias("context"), before.alias("code")))
        asked = keys.select("key", F.explode(F.array(*map(F.lit, self.languages))).alias("lang"))
        found = asked.select("key", "lang", F.inline(F.array(*parts))).join(
            self.terms, ["lang", "size", "context", "code"], "left"
        )
        sizes = range(1, ORDER + 1)
        values = found.groupBy("key", "lang").agg(
            *(F.max(F.when(F.col("size") == s, F.col(c))).alias(f"{c}{s}") for s in sizes for c in ("own", "spare", "total"))
        )
        chance = F.lit(1 / self.alphabet)
        for s in sizes:
            seen = (F.coalesce(f"own{s}", F.lit(0.0)) + F.col(f"spare{s}") * chance) / F.col(f"total{s}")
            values = values.withColumn(f"chance{s}", F.coalesce(seen, chance))
            chance = F.col(f"chance{s}")
        by_language = F.array_sort(F.collect_list(F.struct("lang", (-F.log2(chance)).alias("bits"))))
        return values.groupBy("key").agg(by_language["bits"].alias("bits"))


def _ending(key: str, size: int) -> Column:
    """The last ``size`` letters of a key."""
    return F.col(key) if size == ORDER else F.col(key).bitwiseAND(F.lit((1 << 16 * size) - 1))


def _terms(counts: DataFrame) -> DataFrame:
    """The ``terms`` of the models for ``counts(lang, key, n)``."""
    level = counts.select("lang", F.col("key").alias("code"), "n")
    levels = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy("lang", _ending("code", size).alias("code")).agg(F.count("*").alias("n"))
        levels = levels.unionByName(level.withColumn("size", F.lit(size)))
    levels = written(levels, "letter-sequences")
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = levels.groupBy("lang", "size").agg(
        F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount")
    )
    contexts = levels.groupBy("lang", "size", F.shiftrightunsigned("code", 16).alias("code")).agg(
        F.sum("n").cast("double").alias("total"), F.count("*").alias("kinds")
    )
    none = F.lit(None).cast("double")
    own = levels.join(discounts, ["lang", "size"]).select(
        "lang",
        "size",
        F.lit(False).alias("context"),
        "code",
        F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)).alias("own"),
        none.alias("spare"),
        none.alias("total"),
    )
    left = contexts.join(discounts, ["lang", "size"]).select(
        "lang",
        "size",
        F.lit(True).alias("context"),
        "code",
        none.alias("own"),
        (F.col("discount") * F.col("kinds")).alias("spare"),
        "total",
    )
    return written(own.unionByName(left), "letter-models")


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent keys of ``counts``, ``most`` or fewer: those whose count has at
    least so many binary digits."""
    totals = counts.groupBy("key").agg(F.length(F.bin(F.sum("n"))).alias("digits"))
    least, room = 65, most
    for row in totals.groupBy("digits").count().orderBy(F.desc("digits")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["digits"]
    return totals.where(F.col("digits") >= least).select("key")


def _summed_bits(batches: Iterator[pa.RecordBatch], frequent: FrequentSequences) -> Iterator[pa.RecordBatch]:
    """For each text a row with its number of keys (0 if it has no letter) and the sum of
    the bits held; and a row for each of its keys that is not held, with its count."""
    row = TaskContext.get().partitionId() << 40
    for rows, data, offsets in blocks(batches, "text"):
        n_texts = rows.num_rows
        keys, firsts = _keys(data, offsets)
        size = np.diff(firsts)
        bits, missed = frequent.bits_of(keys)
        sums = np.zeros((n_texts, bits.shape[1]))
        if len(keys):
            sums[size > 0] = np.add.reduceat(bits, firsts[:-1][size > 0], axis=0)
        text = np.searchsorted(firsts, missed, "right") - 1
        order = np.lexsort((keys[missed], text))
        key, text = keys[missed][order], text[order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
        starts = np.flatnonzero(new)
        key, text = key[starts], text[starts]
        missing = pa.nulls(len(key), pa.int64())
        yield pa.RecordBatch.from_pydict(
            {
                "row": np.append(row + np.arange(n_texts), row + text),
                "id": pa.concat_arrays([rows.column("id").cast(pa.int64()), missing]),
                "key": pa.concat_arrays([pa.nulls(n_texts, pa.int64()), pa.array(key.view(np.int64))]),
                "n": np.append(size, np.diff(np.append(starts, len(order)))).astype(np.int64),
                "sums": pa.array([*sums, *[None] * len(key)], pa.list_(pa.float64())),
            }
        )
        row += n_texts


def fit(texts: DataFrame, held_bits: int = HELD_BITS) -> LanguageModels | None:
    """Models of the languages in ``texts(id, text, lang)``; rows without text or
    language teach nothing.  None if there is nothing to learn from."""
    known = texts.where("text is not null and lang is not null").select("id", "text", "lang")
    counts = known.select("text", "lang").mapInArrow(_counted, "lang string, key long, n long")
    counts = written(counts.groupBy("lang", "key").agg(F.sum("n").alias("n")), "letter-counts")
    languages = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    if not languages:
        return None
    alphabet = counts.select(_ending("key", 1)).distinct().count() + 1
    nothing = FrequentSequences(np.zeros(0, np.uint64), np.zeros((0, len(languages))))
    models = LanguageModels(languages, alphabet, _terms(counts), nothing, [float("inf")] * len(languages))
    held = models.bits(_frequent(counts, held_bits // len(languages))).toPandas()
    if len(held):
        frequent = FrequentSequences(held["key"].to_numpy().view(np.uint64), np.stack(held["bits"].to_numpy()))
        models = replace(models, frequent=frequent)
    usual = identify(known, models).groupBy("lang").agg(F.percentile_approx("bits", ACCEPTED_SHARE).alias("limit"))
    limits = {row["lang"]: row["limit"] for row in usual.collect()}
    return replace(models, limits=[limits.get(lang, float("inf")) for lang in languages])


def identify(texts: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``(id, lang, score, bits, accepted)`` for each row of ``texts(id, text)``.

    ``lang`` is ``und`` with score 0 if the text is NULL or has no letter, or if
    there are no models.  ``score`` is the language's share of the evidence, ``bits``
    the bits per letter, and ``accepted`` whether they are usual for the language.
    """
    if models is None:
        nothing = [F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")]
        return texts.select("id", *nothing, F.lit(None).cast("double").alias("bits"), F.lit(False).alias("accepted"))
    summed = written(
        texts.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(
            partial(_summed_bits, frequent=models.frequent),
            "row long, id long, key long, n long, sums array<double>",
        ),
        "letter-bits",
    )
    others = summed.where("key is not null").select("row", "key", "n")
    bits = written(models.bits(others.select("key").distinct()), "rare-letter-bits")
    each = range(len(models.languages))
    rest = others.join(bits, "key").groupBy("row").agg(F.array(*(F.sum(F.col("bits")[k] * F.col("n")) for k in each)).alias("rest"))
    whole = summed.where("key is null").select("row", "id", "n", "sums").join(rest, "row", "left")
    total = F.when(F.col("rest").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "rest", lambda a, b: a + b))
    means = whole.where("n > 0").select("id", "n", F.transform(total, lambda x: x / F.col("n")).alias("means"))
    least, weight = F.array_min("means"), F.least("n", F.lit(EVIDENCE))
    odds = F.aggregate("means", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.lit(2.0), (least - x) * weight))
    best = F.array_position("means", least).cast("int")
    found = means.select(
        "id",
        F.element_at(F.array(*map(F.lit, models.languages)), best).alias("lang"),
        (1 / odds).alias("score"),
        least.alias("bits"),
        (least <= F.element_at(F.array(*map(F.lit, models.limits)), best)).alias("accepted"),
    )
    return found.unionByName(identify(whole.where("n = 0"), None))
