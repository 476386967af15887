"""Fingerprints of documents by consistent weighted sampling.

A text is a bag of words, each as heavy as it is frequent.  For every
word and sample, a step size (Gamma(2, 1)) and an offset (uniform) cut the
logarithm of the weight into steps, and a value (Gamma(2, 1)) is scaled by the
step that the weight has reached.  A sample keeps the smallest value over all
words.  All random numbers are hashes of the word, so two texts
keep the same value exactly if they choose the same word at the same step, and
that happens with the probability of their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

Everything is built-in column functions.  Words are counted by sorting them
within the row, then each distinct word is a row that updates the smallest
values of its text: tasks keep one row of samples per text, never its words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The likeness of two texts has a standard error of at most 0.5 / sqrt(SAMPLES), 0.06.
SAMPLES = 64
_DIGITS = 4
_BITS = 21


def _quantile_factors(degree: int = 5) -> list[float]:
    """Factors of a polynomial in the root ``s`` of a probability ``u`` that gives the
    quantile of Gamma(2, 1) as ``s * polynomial(s) / (1.02 - u)``.

    Logarithms would take most of the time here.  The error is under one percent
    except for the last few of a thousand quantiles.
    """
    value = np.linspace(1e-6, 16, 400_001)
    u = (np.arange(4096) + 0.5) / 4096
    quantile = np.interp(u, 1 - (1 + value) * np.exp(-value), value)
    return np.polyfit(np.sqrt(u), quantile / np.sqrt(u) * (1.02 - u), degree).tolist()


_FACTORS = _quantile_factors()


def _uniform(bits: Column, part: int) -> Column:
    """The ``part``-th 21 bits of a hash as a number between 0 and 1."""
    own = F.shiftrightunsigned(bits, _BITS * part).bitwiseAND(F.lit((1 << _BITS) - 1))
    return (own + F.lit(0.5)) / F.lit(float(1 << _BITS))


def _gamma(u: Column) -> Column:
    s = F.sqrt(u)
    total = F.lit(_FACTORS[0])
    for factor in _FACTORS[1:]:
        total = total * s + F.lit(factor)
    return s * total / (F.lit(1.02) - u)


def _value(k: int) -> Column:
    """What sample ``k`` gives a word, from its hash and the logarithm of its weight."""
    bits = F.xxhash64("word", F.lit(k))
    step, offset = _gamma(_uniform(bits, 0)), _uniform(bits, 1)
    reached = F.floor(F.col("weight") / step + offset)
    return _gamma(_uniform(bits, 2)) * F.exp(-step * (reached - offset + F.lit(1.0)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``(*keys, fingerprint)`` for each distinct ``keys`` of ``texts``.

    ``keys`` name one text each; rows that repeat a key must repeat its text.  If
    ``texts`` is already partitioned by some of the keys, no row moves.  Words are
    runs of anything but white space.  A text that is NULL or has no words has an
    empty fingerprint.
    """
    words = F.filter(F.split(F.col(text), r"\s+"), lambda w: w != "")
    bags = texts.select(*keys, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("bag"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("bag") - 1), lambda i: (i == 0) | (F.get("bag", i) != F.get("bag", i - 1))
    )
    terms = bags.select(*keys, "bag", F.when(F.size("bag") > 0, starts).alias("starts")).select(
        *keys, "bag", "starts", F.posexplode_outer("starts").alias("k", "at")
    )
    count = F.coalesce(F.get("starts", F.col("k") + 1), F.size("bag")) - F.col("at")
    terms = terms.select(*keys, F.get("bag", F.col("at")).alias("word"), F.log(count).alias("weight"))
    smallest = [F.min(_value(k)).alias(f"s{k}") for k in range(SAMPLES)]
    marks = [F.right(F.lpad(F.hex(F.xxhash64(f"s{k}")), 16, "0"), F.lit(_DIGITS)) for k in range(SAMPLES)]
    return (
        terms.groupBy(*keys)
        .agg(*smallest)
        .select(*keys, F.when(F.col("s0").isNull(), "").otherwise(F.concat(*marks)).alias("fingerprint"))
    )


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated generalised Jaccard similarity of the texts behind two fingerprints:
    the share of samples that agree.  Two texts without words are alike, one of
    them is like no other text."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = sum(
        ((F.substring(a, k * _DIGITS + 1, _DIGITS) == F.substring(b, k * _DIGITS + 1, _DIGITS)).cast("int") for k in range(SAMPLES)),
        F.lit(0),
    )
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(SAMPLES)))
