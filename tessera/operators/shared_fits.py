"""Several linear models fitted over the same rows at once.

Backtests and cross-validation fit one model for each set of row groups
(months, folds). Every pass over the rows serves all fits that still run: a
task sums, for each of them, the rows of its groups, so the number of passes is
that of the slowest fit and not the total.
"""

from __future__ import annotations

from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.operators.newton import partial_sums_fn, unpacked_sums
from tessera.operators.partials import column_values, stack_vectors, sum_partials


@dataclass
class GroupedFit:
    """The steps of one solver, the positions of ``x`` it reads and, for every group number, whether it learns from it."""

    steps: Generator
    positions: list[int]
    learns_from: np.ndarray


def fit_together(rows: DataFrame, width: int, fits: dict) -> dict:
    """Run all ``fits`` to their end; {name: result of its steps}.

    ``rows`` holds ``x`` (an array of ``width`` numbers), ``s`` (the sign of the
    label) and ``g`` (the group's number, from 0), and should be cached. Every
    fit needs at least one row to learn from.
    """
    data = rows.select("x", "s", "g")
    requests = {name: next(fit.steps) for name, fit in fits.items()}
    results = {}
    while requests:
        parts = {name: partial_sums_fn(*request) for name, request in requests.items()}
        plan = [(parts[name][0], fits[name].positions, fits[name].learns_from) for name in requests]

        def per_batch(batch: pa.RecordBatch, plan=plan) -> np.ndarray:
            x, s, g = stack_vectors(batch, "x", width), column_values(batch, "s"), column_values(batch, "g")
            return np.concatenate([sums(x[np.ix_(learns[g], positions)], s[learns[g]]) for sums, positions, learns in plan])

        lengths = [length for _, length in parts.values()]
        vectors = np.split(sum_partials(data, per_batch, sum(lengths)), np.cumsum(lengths)[:-1])
        following = {}
        for (name, (_, direction, loss, _)), vec in zip(requests.items(), vectors):
            fit = fits[name]
            try:
                following[name] = fit.steps.send(unpacked_sums(vec, len(fit.positions), direction is not None, loss))
            except StopIteration as done:
                results[name] = done.value
        requests = following
    return results


def logistic_losses(rows: DataFrame, width: int, weights: dict[int, np.ndarray]) -> dict[int, tuple[float, int]]:
    """{group: (summed log loss, correctly classified rows)} of each group's rows under the weights given for it."""
    groups = list(weights)

    def per_batch(batch: pa.RecordBatch) -> np.ndarray:
        x, s, g = stack_vectors(batch, "x", width), column_values(batch, "s"), column_values(batch, "g")
        out = []
        for group in groups:
            own = g == group
            margin = x[own] @ weights[group]
            out += [np.logaddexp(0.0, -s[own] * margin).sum(), ((margin > 0) == (s[own] > 0)).sum()]
        return np.array(out, dtype=float)

    sums = sum_partials(rows.select("x", "s", "g"), per_batch, 2 * len(groups)).reshape(-1, 2)
    return {group: (float(loss), int(round(right))) for group, (loss, right) in zip(groups, sums)}
