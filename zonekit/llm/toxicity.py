"""Toxicity scores from hashed word n-grams, learnt by FTRL-proximal logistic regression.

A text's features are its words, the words' first four letters (so inflected
forms share a weight), pairs of neighbouring words and pairs with one word left
out between them, each hashed to one of 2**20 places and counted once per text.
Every place has its own learning rate, and an L1 penalty keeps all but a few
hundred weights at zero, so the model is small enough for every task.

The model is fitted on a bounded sample of the labelled texts, as one sequence.
A task holds up to ``SHARD_TEXTS`` of them and hands what it has learnt to the
next, so every text adds to the same evidence against the L1 penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import written
from .labelled import sampled_ids
from .selection import with_ids
from .textarrays import LETTER_OR_DIGIT, Words, batch_of, blocks, joined, mix

PLACES = 1 << 20
TRAINING_TEXTS = 20_000
SHARD_TEXTS = 5_000
EPOCHS = 3
RATE, RATE_OFFSET, L1, L2 = 1.0, 1.0, 6.0, 0.1
STEM_LETTERS = 4


def _stem_ends(words: Words) -> np.ndarray:
    """Where each word's first letters end; a letter may take several bytes."""
    letters = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=letters[1:])
    # The end is where the next letter but three begins, or the word ends.
    begins = np.flatnonzero(np.diff(letters))
    nth = letters[words.start] + STEM_LETTERS
    ends = np.append(begins, len(words.data))[np.minimum(nth, len(begins))]
    return np.minimum(ends, words.end)


def _places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of a block's texts: its text and its place."""
    words = Words(data, offsets, LETTER_OR_DIGIT)
    text = words.text
    kinds = [(words.hash, text), (words.hash_of(words.start, _stem_ends(words)), text)]
    for step in (1, 2):
        whole = text[: max(0, len(text) - step)] == text[step:]
        kinds.append((joined(words.hash, 2, step)[whole], text[: len(whole)][whole]))
    hashes = np.concatenate([mix(h + np.uint64(k)) for k, (h, _) in enumerate(kinds)])
    return np.concatenate([t for _, t in kinds]), (hashes % np.uint64(PLACES)).astype(np.int64)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _weights(z: np.ndarray, n: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((RATE_OFFSET + np.sqrt(n)) / RATE + L2)


def _penalties() -> np.ndarray:
    """The L1 penalty of each place; the last place of all is the intercept."""
    return np.append(np.full(PLACES, L1), 0)


def _fit_shard(rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """FTRL-proximal over one shard's texts, in the order of their ids' hashes.

    ``state`` has the sums of slopes and of their squares as the shard before left
    them, or no row; the new ones are returned for the next shard."""
    rows = rows.sort_values(["turn", "id"])
    labels, texts = rows["label"].to_numpy(), []
    batch = pa.RecordBatch.from_pydict({"text": pa.array(rows["text"], pa.string())})
    for part, data, offsets in blocks([batch], "text"):
        text, place = _places(data, offsets)
        keys = np.unique(text * PLACES + place)
        cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * PLACES)
        places = (keys % PLACES).astype(np.int32)
        texts += [np.append(places[a:b], np.int32(PLACES)) for a, b in zip(cuts[:-1], cuts[1:])]
    z, n = (np.frombuffer(state[k][0]).copy() if len(state) else np.zeros(PLACES + 1) for k in ("z", "n"))
    penalty = _penalties()
    for _ in range(EPOCHS):
        for at, label in zip(texts, labels):
            w = _weights(z[at], n[at], penalty[at])
            slope = _probability(w.sum()) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / RATE * w
            n[at] += slope * slope
    return pd.DataFrame({"z": [z.tobytes()], "n": [n.tobytes()]})


def _used_weights(states: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for state in states:
        for z, n in zip(state["z"], state["n"]):
            weights = _weights(np.frombuffer(z), np.frombuffer(n), _penalties())
            used = np.flatnonzero(weights)
            yield pd.DataFrame({"place": used, "weight": weights[used]})


def fit(texts: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights of the places that have one, from ``texts(id, text)`` and
    ``labels(id, label)``.  Labels other than 0 and 1 are left out; without any
    labels there are no weights, and every score is NULL."""
    sample = sampled_ids(labels.where("label in (0, 1)"), most)
    shards = max(1, -(-sample.count() // SHARD_TEXTS))
    turn = F.xxhash64(F.lit(7), "id")
    known = with_ids(texts, sample, "inner").select(
        "id", "text", F.col("label").cast("double").alias("label"), turn.alias("turn"), F.pmod(turn, F.lit(shards)).alias("shard")
    )
    state = texts.sparkSession.createDataFrame([], "z binary, n binary")
    for k in range(shards):
        before = state.withColumn("shard", F.lit(k).cast("long")).groupBy("shard")
        fitted = known.where(F.col("shard") == k).groupBy("shard").cogroup(before)
        state = written(fitted.applyInPandas(_fit_shard, "z binary, n binary"), "toxicity-state")
    model = state.mapInPandas(_used_weights, "place long, weight double").toPandas()
    return np.array([model["place"], model["weight"]])


def _scored(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(PLACES + 1)
    weights[model[0].astype(np.int64)] = model[1]
    for rows, data, offsets in blocks(batches, "text"):
        text, place = _places(data, offsets)
        heavy = np.flatnonzero(weights[place])
        keys = np.unique(text[heavy] * PLACES + place[heavy])
        total = np.bincount(keys // PLACES, weights[keys % PLACES], rows.num_rows)
        yield batch_of(rows, "id", score=_probability(total + weights[PLACES]))


def score(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """``(id, score)`` for each row of ``texts(id, text)``: the probability that
    the text is toxic.  A NULL or empty text gets the model's base rate.  A model
    without weights has learnt nothing and gives no scores: they are NULL."""
    if not model.size:
        return texts.select("id", F.lit(None).cast("double").alias("score"))
    return texts.select("id", "text").mapInArrow(partial(_scored, model=model), "id long, score double")
