"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full
shingle sets decide.

A text's A-Z are lower-cased and its words are the runs of anything but ASCII
white space.  Its set holds the distinct runs of five words; a shorter text has
its whole word sequence as the only one, a text without words has an empty set
and links with nothing.  Two documents are linked when their sets' Jaccard
similarity reaches the threshold, and linked documents form a component.

How the work stays small whatever the groups' sizes:

* Documents with equal sets are one class; only its smallest id is compared.
* Two classes are candidates when all samples of a MinHash band agree.  With 40
  bands of 5 samples, a pair at similarity 0.75 is missed once in 50,000 times
  and a closer one far less often.
* First, each class of a band's bucket is compared with the bucket's smallest id
  alone.  Groups of near copies are whole after this, and no pair inside one is
  looked at again.  Then only classes outside the largest component of their
  bucket are compared with its other components.
* An odd sketch holds, for every bit, whether an even or odd number of samples
  fell on it.  The bits in which two sketches differ tell how many samples
  differ; pairs that are far too different go before any set is read.  A second
  sketch does the same for the whole set.  Its differing bits are never more than
  the shingles that only one set has, so it parts short texts just below the
  threshold and loses no link.
* What is left is compared on full sets, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_links
from ..sources.workspace import written
from .selection import with_ids
from .textarrays import NOT_SPACE, Words, batch_of, blocks, joined, mix

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 40
BAND_SAMPLES = 5
SKETCH_LONGS = 8
SET_SKETCH_LONGS = 16

_SAMPLES = BANDS * BAND_SAMPLES
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, _SAMPLES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _SAMPLES, np.uint32)


def _sketch_limit(sigmas: float = 5.0) -> int:
    """Most differing bits between sketches of sets that reach the threshold."""
    apart = 1 - PERCENT / 100
    bits = 64 * SKETCH_LONGS
    toggles = 2 * (_SAMPLES * apart + sigmas * np.sqrt(_SAMPLES * apart * (1 - apart)))
    expected = bits * (1 - (1 - 2 / bits) ** toggles) / 2
    return int(np.ceil(expected + sigmas * np.sqrt(expected) / 2))


SKETCH_LIMIT = _sketch_limit()


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    runs = joined(words.hash, SHINGLE_WORDS)
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(runs[first : last - SHINGLE_WORDS + 1])
        else:
            yield joined(words.hash[first:last], last - first) if last > first else runs[:0]


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each of the hash functions takes on the set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [
        (high[k : k + 2048, None] * _FACTORS + _SHIFTS).min(axis=0) for k in range(0, len(high), 2048)
    ]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def _parities(hashes: np.ndarray, longs: int) -> np.ndarray:
    """For each bit, whether an odd number of hashes falls on it."""
    odd = np.bincount((hashes % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)
    bands = np.arange(BANDS, dtype=np.uint64)
    for rows, data, offsets in blocks(batches, "text"):
        n = np.zeros(rows.num_rows, np.int64)
        sums = np.zeros((2, rows.num_rows), np.uint64)
        keys = np.zeros((rows.num_rows, BANDS), np.uint64)
        sketches = np.zeros((rows.num_rows, SKETCH_LONGS), np.uint64)
        set_sketches = np.zeros((rows.num_rows, SET_SKETCH_LONGS), np.uint64)
        for i, shingles in enumerate(shingle_sets(Words(data, offsets, NOT_SPACE))):
            n[i] = len(shingles)
            if not len(shingles):
                continue
            sums[:, i] = shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)
            samples = mix(_samples(shingles).astype(np.uint64) | places)
            keys[i] = bands
            for column in samples.reshape(BANDS, BAND_SAMPLES).T:
                keys[i] = mix(keys[i] + column)
            sketches[i] = _parities(samples, SKETCH_LONGS)
            set_sketches[i] = _parities(shingles, SET_SKETCH_LONGS)
        lists = [
            pa.ListArray.from_arrays(
                pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel().view(np.int64))
            )
            for x in (keys, sketches, set_sketches)
        ]
        sums = {"set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64)}
        yield batch_of(rows, "id", n=n, **sums, bands=lists[0], sketch=lists[1], set_sketch=lists[2])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's whole set, as it is compared."""
    for rows, data, offsets in blocks(batches, "text"):
        sets = list(shingle_sets(Words(data, offsets, NOT_SPACE)))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield batch_of(rows, "id", shingles=pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))


def _bits_apart(a: str, b: str, longs: int) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(longs)), F.lit(0))


def _alike(a: str, b: str) -> Column:
    """Sizes and sketches allow the threshold."""
    sizes = (100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n"))
    samples = _bits_apart(f"{a}.sketch", f"{b}.sketch", SKETCH_LONGS) <= SKETCH_LIMIT
    # Sets at the threshold t differ in at most (1 - t) / (1 + t) of their sizes' sum.
    apart = _bits_apart(f"{a}.set_sketch", f"{b}.set_sketch", SET_SKETCH_LONGS)
    return sizes & samples & ((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n")))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirm candidate ``pairs(src, dst)`` on the full sets of their texts."""
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sets = written(
        with_ids(texts, wanted).mapInArrow(_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "candidates"
    )
    both = pairs.join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst").join(
        sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src"
    )
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    # Shared runs are at least the wanted part of all that either has.
    linked = shared * (100 + PERCENT) >= PERCENT * (F.size("a") + F.size("b"))
    return written(both.where(linked).select("src", "dst"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` per document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the document that has it.  A NULL text is an empty
    one.  Rows without an id are left out.  Rows that repeat an id come back as
    often.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = written(
        texts.mapInArrow(
            _signatures,
            "id long, n long, set_a long, set_b long, bands array<long>, sketch array<long>, set_sketch array<long>",
        ),
        "signatures",
    )
    same_set = ["n", "set_a", "set_b"]
    ids = signed.where("n > 0").select("id", *same_set)
    # An aggregate that is written first joins as a plain table, of which Spark can
    # split a part that many rows share.
    classes = written(ids.groupBy(same_set).agg(F.min("id").alias("rep")), "sets")
    members = written(ids.join(classes, same_set).select("id", "rep").distinct(), "classes")
    reps = members.where("id = rep").select("id")
    marks = signed.select("id", "n", "sketch", "set_sketch").join(reps, "id", "left_semi").dropDuplicates(["id"])
    rows = written(
        signed.join(reps, "id", "left_semi").select("id", F.explode("bands").alias("band")).distinct(), "bands"
    )
    shared = rows.groupBy("band").agg(F.min("id").alias("src"), F.count("*").alias("held")).where("held > 1")
    shared = written(shared, "shared-bands")
    rows = written(
        rows.join(shared.drop("held"), "band").select("band", "id", "src"), "buckets"
    )
    stars = rows.where("src < id").select("src", F.col("id").alias("dst")).distinct()
    stars = (
        stars.join(marks.select(F.col("id").alias("dst"), F.struct("n", "sketch", "set_sketch").alias("b")), "dst")
        .join(marks.select(F.col("id").alias("src"), F.struct("n", "sketch", "set_sketch").alias("a")), "src")
        .where(_alike("a", "b"))
        .select("src", "dst")
    )
    linked = _links(written(stars, "stars"), texts)

    groups = component_links(linked)
    placed = rows.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("held"))
    largest = (
        parts.groupBy("band")
        .agg(F.max(F.struct("held", "part"))["part"].alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )
    largest = written(largest, "largest-parts")
    mixed = written(
        placed.join(largest, "band").join(marks, "id").select("band", "id", "part", "largest", "n", "sketch", "set_sketch"), "mixed"
    )
    outside = mixed.where("part <> largest").alias("a")
    across = (
        outside.join(
            mixed.alias("b"),
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.part") != F.col("b.part"))
            & ((F.col("b.part") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
            & _alike("a", "b"),
        )
        .select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst"))
        .distinct()
        .join(stars, ["src", "dst"], "left_anti")
    )
    linked = linked.unionByName(_links(written(across, "across"), texts))

    components = members.join(
        component_links(linked).withColumnRenamed("id", "rep"), "rep", "left"
    ).select("id", F.coalesce("component", "rep").alias("component_id"))
    return (
        signed.select("id", F.col("n").alias("n_shingles"))
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
