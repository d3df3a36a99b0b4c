"""Text quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
a text.  Every task sums its part of the normal equations; their solution gives
ridge scores, which isotonic regression turns into probabilities.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Labelled documents used for fitting, at most.
MAX_LABELLED = 30_000
ACCEPT_SCORE = 0.5
FEATURES = 256
RIDGE = 1e-3
SEED = 7
# One labelled document in so many calibrates the scores instead of fitting them.
CALIBRATION_PART = 4

KINDS = ["lower", "upper", "digit", "space", "line end", "stop", "shout", "symbol", "other letter", "rest"]


def character_kinds() -> np.ndarray:
    """Kind of each character below U+0250; later ones count as other letters."""
    kinds = np.full(0x250, KINDS.index("rest"), dtype=np.uint8)
    for code in range(0x250):
        c = chr(code)
        kind = ("line end" if c == "\n" else "space" if c.isspace() else "stop" if c in ".,;:'\"()-"
                else "shout" if c in "!?" else "digit" if c.isdigit() else "upper" if c.isupper()
                else "lower" if c.islower() else "symbol" if unicodedata.category(c)[0] in "SP" else "rest")
        kinds[code] = KINDS.index(kind)
    return kinds


CHARACTER_KINDS = character_kinds()
STATISTICS = len(KINDS) + 8


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: size, shares of character kinds, word
    lengths and how much of it repeats.  Null and empty texts give zeros."""
    if not text:
        return [0.0] * STATISTICS
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = codes[codes < 0x250]
    counts = np.bincount(CHARACTER_KINDS[low], minlength=len(KINDS)).astype(float)
    counts[KINDS.index("other letter")] += len(codes) - len(low)
    words, lines = text.split(), text.split("\n")
    n, different = max(1, len(words)), set(words)
    again = sum(map(str.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return [*np.sqrt(counts / len(codes)).tolist(), math.log1p(len(codes)), math.log1p(len(words)),
            len(text) / n ** 0.5 / 100 if n > 1 else 0.0, min(20.0, len(text) / n), len(different) / n,
            pairs / n, again / n, len(set(lines)) / len(lines)]


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and calibration steps."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        random = np.random.default_rng(SEED)
        width = 1.0 / math.sqrt(x.shape[1])
        directions = random.normal(0.0, width, (x.shape[1], FEATURES))
        phases = random.uniform(0.0, 2 * math.pi, FEATURES)
        z = np.clip((x - self.center) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ directions + phases) * math.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, rising with the ridge score."""
        return np.interp(self.raw(x), self.edges, self.values)


def isotonic(scores: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of ``targets`` over ``scores``: pools of neighbours
    that would fall are averaged.  Returns the pools' mean scores and values.
    One good and one poor document, half each, are added to every pool, which
    keeps values off 0 and 1."""
    def value(pool: list[float]) -> float:
        return (pool[1] + 0.5) / (pool[2] + 1)

    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for s, t in zip(scores[order].tolist(), targets[order].tolist()):
        pools.append([s, t, 1.0])
        while len(pools) > 1 and value(pools[-2]) >= value(pools[-1]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([s / n for s, _, n in pools]), np.array([value(pool) for pool in pools])


def normal_equations(measured: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times targets, added up by
    task first and then by matrix cell."""
    width = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, STATISTICS)
            z = model.features(x)
            total += z.T @ np.column_stack([z, batch.column("target").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         names=["cell", "part"])

    cells = measured.mapInArrow(sums, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("part"))
    total = np.zeros(width * (width + 1))
    for cell, part in cells.collect():
        total[cell] = part
    total = total.reshape(width, width + 1)
    return total[:, :width], total[:, width]


def fit_quality(sample: DataFrame) -> QualityModel | None:
    """Model fitted to ``sample`` (text, target 0 or 1), or None without both
    kinds of documents."""
    from zoneflow.session import materialize

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("target"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["target", "statistics"])

    measured = materialize(sample.mapInArrow(measure, "target int, statistics array<double>").withColumn(
        "calibrates", F.pmod(F.xxhash64("statistics"), F.lit(CALIBRATION_PART)) == 0))
    stats = [F.col("statistics")[k] for k in range(STATISTICS)]
    row = measured.agg(F.min("target"), F.max("target"), *map(F.avg, stats), *map(F.stddev_pop, stats)).first()
    if row[0] is None or row[0] == row[1]:
        return None
    center, spread = np.array(row[2:2 + STATISTICS]), np.array(row[2 + STATISTICS:])
    model = QualityModel(center, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    products, targets = normal_equations(measured.filter(~F.col("calibrates")), model)
    rows = max(1.0, products[-1, -1])
    model.weights = np.linalg.solve(products + RIDGE * rows * np.eye(FEATURES + 1) / FEATURES, targets)
    held = measured.filter("calibrates").collect() or measured.collect()
    x = np.array([r.statistics for r in held])
    model.edges, model.values = isotonic(model.raw(x), np.array([r.target for r in held], dtype=float))
    return model


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Quality of each whole text between 0 and 1; 0.5 without a model."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(model.score(np.array([statistics(t.as_py()) for t in texts])), pa.float64())

    return score(text)
