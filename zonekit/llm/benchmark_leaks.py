"""Passages of benchmark items inside documents, found by SimHash and confirmed
on their shingles.

Texts are compared as lower-cased words, in runs of five.  Windows are as long as
an item and may begin at any word, or stick out of the document at either end.  A
window can only reach the similarity asked for if enough of its runs occur in items
of its length, in whatever order, so only windows with that many are cut.  Windows
of equal words are handled once.

A window's fingerprint has 64 bits, each the sign of a sum over its runs.  The
fingerprints are cut into 8 blocks of 8 bits.  Two that differ in at most 23 bits
have a block in which they differ in at most 2, so each item is stored under all
values that near each of its blocks, and a window is looked up under its own.
What lies within 23 bits is then compared exactly: the generalised Jaccard
similarity of the runs, each weighted by how often it occurs.

Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import written
from .selection import BROADCAST_IDS, with_ids

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
_NEAR = [mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= RADIUS // BLOCKS]


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def _runs(words: str) -> Column:
    """Hashes of all runs of five hashed words."""
    last = F.size(words) - SHINGLE_WORDS + 1
    return F.when(
        last > 0,
        F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(F.col(words), i, SHINGLE_WORDS))),
    )


def _numbered(runs: str) -> Column:
    """The runs as a set in which a run that occurs again is another one, so that the
    sizes of intersections count each run as often as both texts have it."""
    again = lambda run, at: F.size(F.filter(F.slice(runs, 1, at), lambda x: x == run))
    numbered = F.transform(runs, lambda run, at: F.when(again(run, at) == 0, run).otherwise(F.xxhash64(run, again(run, at))))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.col(runs)).otherwise(numbered)


def _hashed_words(table: DataFrame, text: str, *keep: str) -> DataFrame:
    """Words as hashes: equal words compare faster, and nothing else is needed."""
    return table.select(*keep, F.transform(_words(text), lambda w: F.xxhash64(w)).alias("words"))


def _signed(passages: DataFrame) -> DataFrame:
    """``passages(words)`` with their ``runs`` and ``mark``, the SimHash."""
    runs = passages.select("words", _runs("words").alias("runs"))
    bits = [F.sum(F.shiftright("run", k).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{k}") for k in range(64)]
    mark = sum((F.shiftleft((F.col(f"b{k}") > 0).cast("long"), k) for k in range(1, 64)), (F.col("b0") > 0).cast("long"))
    signs = runs.select("words", F.explode("runs").alias("run")).groupBy("words").agg(*bits)
    return runs.select("words", _numbered("runs").alias("runs")).join(signs.select("words", mark.alias("mark")), "words")


def _block(k: int) -> Column:
    return F.shiftrightunsigned("mark", k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _near(a: str, b: str) -> Column:
    """Marks within the radius."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= RADIUS


def _first_shared(a: str, b: str) -> Column:
    """The first block in which two marks are near enough to be looked up together."""
    apart = F.col(a).bitwiseXOR(F.col(b))
    block = lambda k: F.shiftrightunsigned(apart, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.coalesce(*[F.when(F.bit_count(block(k)) <= RADIUS // BLOCKS, F.lit(k)) for k in range(BLOCKS)])


def _windows(hits: DataFrame) -> DataFrame:
    """``(doc, version, first_word, n_words)``: the windows that can be similar enough to an
    item, from ``hits(doc, version, length, at, sizes)``: where runs of items lie in a text
    of ``length`` words, and how long those items are."""
    runs = F.col("size") - (SHINGLE_WORDS - 1)
    starts = F.explode(F.sequence(F.col("at") - runs + 1, "at")).alias("start")
    held = (
        hits.select("doc", "version", "length", "at", F.explode("sizes").alias("size"))
        .select("doc", "version", "length", "size", starts)
        .groupBy("doc", "version", "length", "size", "start")
        .agg(F.count("*").alias("shared"))
    )
    first = F.greatest("start", F.lit(0))
    n_words = F.least(F.col("start") + F.col("size"), "length") - first
    enough = F.col("shared") * (1 + LEAST_SIMILARITY) >= (n_words - (SHINGLE_WORDS - 1) + runs) * LEAST_SIMILARITY
    return held.where(enough).select("doc", "version", first.alias("first_word"), n_words.alias("n_words")).distinct()


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, item_col, first_word, n_words, similarity)``: for each document and
    benchmark item found in it, the most similar passage (the first of equals).

    NULL texts hold nothing.  Items of fewer than five words can't be told from
    chance and are never found.  Items with equal words are all reported.
    Documents and items without an id are left out; repeated rows change nothing.
    """
    items = _hashed_words(benchmark.where(F.col(item_col).isNotNull()), text_col, F.col(item_col).alias("item"))
    items = written(items.where(F.size("words") >= SHINGLE_WORDS).distinct(), "benchmark")
    seeds = items.select(F.size("words").alias("size"), F.explode(_runs("words")).alias("run"))
    seeds = written(seeds.groupBy("run").agg(F.collect_set("size").alias("sizes")), "benchmark-runs")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    version = F.xxhash64("words").alias("version")
    runs = _hashed_words(texts, "text", "doc").select(
        "doc", version, F.size("words").alias("length"), F.posexplode(_runs("words")).alias("at", "run")
    )
    # A benchmark too large for every executor is looked up in several passes.
    passes = 1 + seeds.count() // BROADCAST_IDS
    hits = None
    for k in range(passes):
        part = runs.join(F.broadcast(seeds.where(F.pmod("run", F.lit(passes)) == k)), "run").drop("run")
        hits = part if hits is None else hits.unionByName(part)
    places = written(_windows(written(hits.distinct(), "benchmark-hits")), "window-places")
    texts = _hashed_words(with_ids(texts, places.select("doc").distinct(), key="doc"), "text", "doc")
    windows = places.join(texts.withColumn("version", version), ["doc", "version"]).select(
        "doc", "first_word", "n_words", F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words")
    )
    windows = written(windows.distinct(), "windows")

    passages = written(_signed(windows.select("words").distinct()), "passages")
    signed_items = written(_signed(items.select("words").distinct()), "signed-items").select(
        F.col("words").alias("item_words"), F.col("runs").alias("item_runs"), F.col("mark").alias("item_mark")
    )
    # Marks meet as distinct values; each pair of them counts in the first block that they share.
    marks = passages.select("mark").distinct()
    looked_up = marks.select("mark", F.posexplode(F.array(*map(_block, range(BLOCKS)))).alias("block", "value"))
    near = [F.struct(F.lit(k).alias("block"), _block(k).bitwiseXOR(F.lit(m)).alias("value")) for k in range(BLOCKS) for m in _NEAR]
    stored = signed_items.select(F.col("item_mark").alias("mark")).distinct()
    stored = stored.select(F.col("mark").alias("item_mark"), F.inline(F.array(*near)))
    pairs = looked_up.join(stored, ["block", "value"]).where(
        _near("mark", "item_mark") & (_first_shared("mark", "item_mark") == F.col("block"))
    )
    shared = F.size(F.array_intersect("runs", "item_runs"))
    sizes = F.size("runs") + F.size("item_runs")
    matches = (
        passages.join(pairs.select("mark", "item_mark"), "mark")
        .join(signed_items, "item_mark")
        .where(shared * (1 + LEAST_SIMILARITY) >= sizes * LEAST_SIMILARITY)
        .select("words", "item_words", (shared / (sizes - shared)).alias("similarity"))
        .join(items.select(F.col("words").alias("item_words"), "item"), "item_words")
        .select("words", "item", "similarity")
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first"), "n_words"))
    return (
        windows.join(written(matches, "leaks"), "words")
        .groupBy("doc", "item")
        .agg(best.alias("best"))
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias(item_col),
            (-F.col("best.first")).alias("first_word"),
            "best.n_words",
            "best.similarity",
        )
    )
