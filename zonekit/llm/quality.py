"""Quality scores from document statistics, by kernel ridge regression on random
Fourier features and isotonic calibration.

Each text is reduced to a row of statistics in one pass.  Random cosines of the
standardised statistics stand in for a Gaussian kernel.  Every partition adds up
its own part of the normal equations; the sums are as large as the number of
cosines squared, whatever the number of rows.  Three quarters of the labelled
rows fit the ridge; the last quarter tells, by isotonic regression over a fixed
number of score bins, how often a score goes with good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import fold
from .textarrays import LETTER_OR_DIGIT, NOT_SPACE, Words, batch_of, blocks, byte_class

COSINES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
BINS = 400
CALIBRATION_FOLDS = 4

_SHARES = {
    "upper": byte_class((65, 90)),
    "digit": byte_class((48, 57)),
    "symbol": byte_class((35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 126)),
    "stop": byte_class((33, 33), (46, 46), (63, 63)),
    "comma": byte_class((44, 44), (58, 59)),
    "other": byte_class((34, 34), (39, 41), (45, 45), (47, 47)),
    "line": byte_class((10, 10)),
    "beyond_ascii": byte_class((128, 255)),
}
_NOT_LINE_END = ~byte_class((10, 10))
STATISTICS = [*_SHARES, "size", "words", "word_size", "word_spread", "longest", "distinct_words", "bare_words", "lines", "distinct_lines", "line_size"]


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's items."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def _distinct(items: Words) -> np.ndarray:
    return np.array([len(np.unique(items.hash[a:b])) for a, b in zip(items.first[:-1], items.first[1:])], float)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks(batches, "text"):
        size = np.diff(offsets).astype(float)
        some = np.maximum(size, 1)
        words, lines = Words(data, offsets, NOT_SPACE), Words(data, offsets, _NOT_LINE_END)
        length = (words.end - words.start).astype(float)
        n_words, n_lines = np.diff(words.first).astype(float), np.diff(lines.first).astype(float)
        least = np.maximum(n_words, 1)
        mean = _per_text(length, words.first) / least
        spread = np.sqrt(np.maximum(_per_text(length**2, words.first) / least - mean**2, 0))
        longest = np.zeros(rows.num_rows)
        np.maximum.at(longest, words.text, length)
        plain = LETTER_OR_DIGIT[data[words.end - 1]] if len(data) else np.zeros(0)
        columns = [np.sqrt(_per_text(table[data], offsets) / some) for table in _SHARES.values()]
        columns += [np.log1p(size), np.log1p(n_words), mean, spread, np.log1p(longest)]
        columns += [_distinct(words) / least, _per_text(plain, words.first) / least, np.log1p(n_lines)]
        columns += [_distinct(lines) / np.maximum(n_lines, 1), np.log1p(size / np.maximum(n_lines, 1))]
        table = np.stack(columns, axis=1)
        starts = pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32))
        yield batch_of(rows, "id", stats=pa.ListArray.from_arrays(starts, pa.array(table.ravel())))


def measure(texts: DataFrame) -> DataFrame:
    """``(id, stats)`` for each row of ``texts(id, text)``; a NULL text is an empty one."""
    return texts.select("id", "text").mapInArrow(_measured, "id long, stats array<double>")


def _cosines(stats: pd.Series, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(11)
    spin = rng.normal(0, 1 / KERNEL_WIDTH, (len(STATISTICS), COSINES))
    turn = rng.uniform(0, 2 * np.pi, COSINES)
    x = np.clip((np.stack(stats) - centre) / scale, -6, 6)
    return np.hstack([np.sqrt(2 / COSINES) * np.cos(x @ spin + turn), np.ones((len(x), 1))])


def _equations(frames: Iterator[pd.DataFrame], centre: np.ndarray, scale: np.ndarray) -> Iterator[pd.DataFrame]:
    """One partition's part of the normal equations, a row per unknown."""
    total = np.zeros((COSINES + 1, COSINES + 2))
    for frame in frames:
        if len(frame):
            x = _cosines(frame["stats"], centre, scale)
            total += x.T @ np.column_stack([x, frame["label"]])
    yield pd.DataFrame({"row": np.arange(len(total)), "part": list(total)})


def _ridge(frames: Iterator[pd.DataFrame], centre, scale, weights) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            frame["score"] = _cosines(frame["stats"], centre, scale) @ weights
            yield frame.drop(columns="stats")


def rising_means(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence closest to ``value`` by weighted squares."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (v1, w1, n1), (v2, w2, n2) = pools[-2:]
            pools[-2:] = [[(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def fit_and_score(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, score)`` for each row of ``measured(id, stats)``.

    ``labels(id, label)`` names the rows to learn from; labels other than 0 and 1
    are left out.  Without labels every score is NULL.  ``measured`` is read
    several times, so it should be a written table.
    """
    known = measured.join(labels.where("label in (0, 1)").dropDuplicates(["id"]), "id")
    known = known.select("id", "stats", F.col("label").cast("double").alias("label"))
    tested = fold("id", CALIBRATION_FOLDS * 7) % CALIBRATION_FOLDS == 0
    moments = [
        f(F.col("stats")[k]).alias(f"{name}{k}")
        for k in range(len(STATISTICS))
        for name, f in (("mean", F.avg), ("spread", F.stddev_pop))
    ]
    found = known.agg(F.count("*").alias("n"), *moments).first()
    if not found["n"]:
        return measured.select("id", F.lit(None).cast("double").alias("score"))
    centre = np.array([found[f"mean{k}"] for k in range(len(STATISTICS))])
    scale = np.maximum([found[f"spread{k}"] for k in range(len(STATISTICS))], 1e-3)
    sums = (
        known.where(~tested)
        .select("stats", "label")
        .mapInPandas(partial(_equations, centre=centre, scale=scale), "row int, part array<double>")
        .select("row", F.posexplode("part").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    total = np.zeros((COSINES + 1, COSINES + 2))
    total[sums["row"], sums["column"]] = sums["value"]
    ridge = RIDGE * max(1.0, total[-1, COSINES]) * np.eye(COSINES + 1) / COSINES
    weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    apply = partial(_ridge, centre=centre, scale=scale, weights=weights)
    bins = (
        known.where(tested)
        .mapInPandas(apply, "id long, label double, score double")
        .groupBy(F.floor(F.least(F.greatest("score", F.lit(-0.5)), F.lit(1.5)) * (BINS / 2)).alias("bin"))
        .agg(F.avg("label").alias("label"), F.count("*").alias("n"))
        .orderBy("bin")
        .toPandas()
    )
    raw = measured.mapInPandas(apply, "id long, score double")
    if not len(bins):
        return raw.select("id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
    level = rising_means(bins["label"].to_numpy(), bins["n"].to_numpy(float))
    middles = (bins["bin"].to_numpy() + 0.5) / (BINS / 2)

    def calibrated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["score"] = np.interp(frame["score"], middles, level)
            yield frame

    return raw.mapInPandas(calibrated, "id long, score double")
