"""A text quality classifier learned from good examples and unlabelled text.

Good texts are easy to name; a fair sample of bad web text is not.  The
classifier therefore learns from trusted positives and unlabelled text
alone.  With the share ``prior`` of good texts, the risk of calling a bad text
good follows from the unlabelled texts minus what the positives explain:

    risk = prior * E+[loss(score)] + (E[loss(-score)] - prior * E+[loss(-score)])

The part in brackets estimates a risk, so it cannot be negative.  Where a
model makes it so by more than chance, it has begun to learn single examples by
heart, and the fit goes no further in that direction.

The model is logistic over eleven measures of a text.  Every pass over the
stored measures runs on all texts, in tasks that return sums only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("log_words", "word_length", "letters", "upper_case", "digits", "marks", "symbols",
            "distinct_words", "commonest_word", "repeated_lines", "repeated_pairs")

MARKS = b".,;:'\"-?()"
LETTER, UPPER, DIGIT, MARK, SYMBOL = range(1, 6)

# Measures further from the mean than so many standard deviations count as this far.
REACH = 8.0
# Pull of the weights towards 0: a little always, and more where few good texts are known.
RIDGE = 1e-3
RIDGE_OF_FEW = 1.0  # divided by the root of their number
# The estimated risk may fall this far below zero by chance.
SLACK = 0.02
MAX_PASSES = 25
TOLERANCE = 1e-4


def byte_kinds() -> np.ndarray:
    """The kind of each UTF-8 byte; white space is 0, and bytes beyond ASCII count as letters."""
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[[ord(c) for c in " \t\n\v\f\r"]] = 0
    kinds[list(range(ord("a"), ord("z") + 1)) + list(range(128, 256))] = LETTER
    kinds[ord("A"):ord("Z") + 1] = UPPER
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[list(MARKS)] = MARK
    return kinds


def measure(text: str | None, kinds: np.ndarray) -> list[float]:
    """The ``MEASURES`` of one whole text; null and white-space texts measure 0 throughout."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(kinds[data], minlength=6)
    size, letters = int(counts[1:].sum()), int(counts[LETTER] + counts[UPPER])
    lines = [line for line in text.split("\n") if line.strip()]
    seen = Counter(words)
    pairs = Counter(zip(words, words[1:]))
    return [float(np.log1p(len(words))), size / len(words), letters / size, counts[UPPER] / max(letters, 1),
            counts[DIGIT] / size, counts[MARK] / size, counts[SYMBOL] / size, len(seen) / len(words),
            max(seen.values()) / len(words), 1 - len(set(lines)) / len(lines),
            1 - len(pairs) / max(len(words) - 1, 1)]


def text_measures(text: Column) -> Column:
    """The ``MEASURES`` of every whole text as an array of doubles."""
    kinds = byte_kinds()

    @F.arrow_udf("array<double>")
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([measure(t.as_py(), kinds) for t in texts], pa.list_(pa.float64()))

    return measures(text)


@dataclass
class QualityModel:
    """A fitted model: how measures are standardised, and their weights after a constant."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, measures: str) -> Column:
        """How likely a text is good, from 0 to 1."""
        value = F.lit(float(self.weights[0]))
        for i, weight in enumerate(self.weights[1:]):
            shifted = (F.get(measures, F.lit(i)) - float(self.mean[i])) / float(self.spread[i])
            value += float(weight) * F.greatest(F.lit(-REACH), F.least(F.lit(REACH), shifted))
        return F.round(1 / (1 + F.exp(-value)), 9)


def _sums(measured: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Column sums of ``terms(measures, trusted)`` over all rows; only the sums reach the driver."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                x = batch["measures"].flatten().to_numpy().reshape(batch.num_rows, -1)
                total = total + terms(x, batch["trusted"].to_numpy(zero_copy_only=False))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    rows = (measured.select("measures", "trusted").mapInArrow(of_task, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).collect())
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["at"])])


def fit_quality(measured: DataFrame, prior: float) -> QualityModel:
    """Minimise the non-negative risk over all rows of (measures, trusted).

    ``trusted`` marks the known good texts; every row counts as unlabelled
    text, the good ones too.  ``prior`` is the share of good texts.  Without
    rows or without trusted ones every text scores 0.5.
    """
    width = len(MEASURES)
    totals = _sums(measured, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    if not len(totals) or not totals[1]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1))
    rows, n_good = totals[:2]
    mean = totals[2:2 + width] / rows
    spread = np.maximum(np.sqrt(np.maximum(totals[2 + width:] / rows - mean ** 2, 0)), 1e-3)
    ridge = np.full(width + 1, RIDGE + RIDGE_OF_FEW / np.sqrt(n_good))
    ridge[0] = RIDGE

    def at(weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Total risk, its bracketed part, gradient and curvature at some weights."""

        def terms(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            z = np.hstack([np.ones((len(x), 1)), np.clip((x - mean) / spread, -REACH, REACH)])
            g = z @ weights
            called_good, p = np.logaddexp(0, g), 1 / (1 + np.exp(-g))
            return np.concatenate([
                [called_good.sum(), called_good[good].sum(), np.logaddexp(0, -g[good]).sum()],
                z[good].sum(0), z.T @ p, ((z * (p * (1 - p))[:, None]).T @ z).ravel()])

        found = _sums(measured, terms)
        size = width + 1
        bad = found[0] / rows - prior * found[1] / n_good
        risk = prior * found[2] / n_good + max(bad, 0.0) + (ridge * weights) @ weights / 2
        slope = found[3 + size:3 + 2 * size] / rows - prior * found[3:3 + size] / n_good + ridge * weights
        curve = found[3 + 2 * size:].reshape(size, size) / rows + np.diag(ridge)
        return risk, bad, slope, curve

    weights = np.zeros(width + 1)
    risk, _, slope, curve = at(weights)
    step = -np.linalg.solve(curve, slope)
    for _ in range(MAX_PASSES):
        if np.abs(step).max() < TOLERANCE:
            break
        step *= min(1.0, 3.0 / np.abs(step).max())
        new_risk, bad, new_slope, new_curve = at(weights + step)
        if bad < -SLACK or new_risk > risk:
            step = step / 2
            continue
        weights, risk = weights + step, new_risk
        step = -np.linalg.solve(new_curve, new_slope)
    return QualityModel(mean, spread, weights)


def estimate_prior(labels: DataFrame) -> float:
    """Share of good texts among labelled ones (column ``quality``, 0 or 1), kept off 0 and 1.

    0.5 without labels.
    """
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return 0.5 if share is None else min(max(share, 0.01), 0.99)
