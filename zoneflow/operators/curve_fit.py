"""Planned arrival curves fitted to observed arrivals."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Curves are fitted on the executors; ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTHS = (0.5, 1.0, 2.0)
PEAKS = 3
CURVE = ("scenario_id string, term int, from_hour int, to_hour int, height double, peak double, width double, "
         "min_rate double")


def best_curve(rates: np.ndarray) -> tuple[float, list[tuple[float, float, float]]]:
    """Constant and up to three peaks (hour, width, height) with the least
    squared error against ``rates``, one value per hour from hour 0 on.

    Peaks lie on whole hours.  Heights that may not be negative are, where they
    are positive, those of a free least-squares fit, so it is enough to fit every
    choice of terms freely and keep the best one without a negative height.
    """
    hours = np.arange(len(rates), dtype=float)
    terms = [(peak, width) for peak in hours for width in WIDTHS]
    columns = np.column_stack([np.ones(len(rates)), *(np.exp(-0.5 * ((hours - p) / w) ** 2) for p, w in terms)])
    products, target = columns.T @ columns, columns.T @ rates
    best, chosen, heights = float(rates @ rates), np.array([], dtype=int), np.array([])
    for size in range(1, min(PEAKS + 1, len(rates)) + 1):
        peaks = range(1, len(terms) + 1)
        picks = np.array([(0, *c) for c in combinations(peaks, size - 1)] + (list(combinations(peaks, size)) if size <= PEAKS else []))
        matrix = products[picks[:, :, None], picks[:, None, :]] + 1e-12 * np.eye(size)
        wanted = target[picks]
        found = np.maximum(np.linalg.solve(matrix, wanted[:, :, None])[:, :, 0], 0.0)
        errors = rates @ rates - 2 * (found * wanted).sum(1) + np.einsum("ni,nij,nj->n", found, matrix, found)
        least = int(errors.argmin())
        if errors[least] < best:
            best, chosen, heights = float(errors[least]), picks[least], found[least]
    constant = sum(float(h) for k, h in zip(chosen, heights) if k == 0)
    return constant, [(*terms[k - 1], float(h)) for k, h in zip(chosen, heights) if k > 0]


def arrival_curve_fit(observed: DataFrame) -> DataFrame:
    """A planned arrival curve per scenario from people first seen per hour
    (scenario_id, hour, observed), in the layout of planned curves: one constant
    and three peaks, of which some may have height 0.  A scenario is one row of
    at most 24 hours, so every fit is a small task of its own."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for scenario, seen in zip(batch.scenario_id, batch.seen):
                counts = {s["hour"]: s["observed"] for s in seen}
                first, end = min(counts), max(counts) + 1
                constant, peaks = best_curve(np.array([counts.get(h, 0) / 60 for h in range(first, end)]))
                peaks = sorted(peaks + [(0.0, 1.0, 0.0)] * (PEAKS - len(peaks)))
                rows.append((scenario, 0, first, end, constant, None, 1.0, 0.0))
                rows += [(scenario, k, first, end, height, first + peak, width, 0.0)
                         for k, (peak, width, height) in enumerate(peaks, 1)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CURVE.split(", ")])

    hours = observed.where("observed > 0").groupBy("scenario_id").agg(F.collect_list(F.struct("hour", "observed")).alias("seen"))
    return hours.mapInPandas(fit, CURVE)
