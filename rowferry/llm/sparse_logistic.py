"""Distributed logistic regression on sparse features.

Each task sums the loss and gradient over its partition. Only those sums are collected, and L-BFGS
(Nocedal, "Updating Quasi-Newton Matrices with Limited Storage", 1980) updates the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 20

# Stop once a step's predicted relative decrease in loss falls below this value.
_TOLERANCE = 1e-3

# Bounds the size of the collected result, since each task returns two values per weight.
_MAX_TASKS = 16

_QUANTIZATION_STEP = 2.0**-24


class _Loss(NamedTuple):
    value: float
    slope: np.ndarray
    curvature: np.ndarray


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to a fixed step so that sums are exact and independent of partitioning."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def fit_logistic(
    df: DataFrame, initial_weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise log loss plus the L2 term ``penalties @ weights**2 / 2``.

    Each row is a sparse vector with ``values`` at the indices in ``columns``. It represents ``n``
    examples, of which ``hits`` are positive.
    """
    df = df.coalesce(_MAX_TASKS)
    weights = initial_weights
    loss = _evaluate_loss(df, initial_weights, penalties)
    history = []
    for _ in range(_MAX_ITERATIONS):
        step = _compute_lbfgs_step(loss, history[-_LBFGS_HISTORY_SIZE:])
        if loss.slope @ step <= _TOLERANCE * loss.value:
            break
        while (
            new_loss := _evaluate_loss(df, weights - step, penalties)
        ).value > loss.value:
            step = step / 4
        if step @ (loss.slope - new_loss.slope) > 0:
            history.append((step, loss.slope - new_loss.slope))
        weights, loss = weights - step, new_loss
    return weights


def _compute_lbfgs_step(
    loss: _Loss, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    step, alphas = loss.slope, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    step = step / loss.curvature
    if not history:
        return step / max(1, np.abs(step).max())
    weight_delta, grad_delta = history[-1]
    step *= weight_delta @ grad_delta / (grad_delta @ (grad_delta / loss.curvature))
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (alpha - grad_delta @ step / (weight_delta @ grad_delta)) * weight_delta
    return step


def _evaluate_loss(df: DataFrame, weights: np.ndarray, penalties: np.ndarray) -> _Loss:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_sum_loss_and_derivatives(batch, weights) for batch in batches),
            np.zeros(2 * len(weights) + 1),
        )
        yield pa.record_batch({"sums": [sums]})

    partials = pc.list_flatten(
        df.mapInArrow(sum_partition, "sums array<double>").toArrow()["sums"]
    )
    sums = partials.to_numpy().reshape(-1, 2 * len(weights) + 1).sum(axis=0)
    gradient, hessian_diag = np.split(sums[1:], 2)
    value = sums[0] + penalties @ weights**2 / 2
    return _Loss(value, gradient + penalties * weights, hessian_diag + penalties)


def _sum_loss_and_derivatives(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return the batch's loss, gradient and Hessian diagonal, concatenated in that order."""
    row_indices = pc.list_parent_indices(batch["columns"]).to_numpy()
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    n = batch["n"].to_numpy()
    n_positive = batch["hits"].to_numpy()
    margins = np.bincount(row_indices, values * weights[columns], len(batch))
    probs = logistic(margins)
    loss = quantize(n * np.logaddexp(0, margins) - n_positive * margins).sum()
    gradients = (n * probs - n_positive)[row_indices] * values
    hessians = (n * probs * (1 - probs))[row_indices] * values**2
    derivatives = (
        np.bincount(columns, quantize(x), len(weights)) for x in (gradients, hessians)
    )
    return np.concatenate([[loss], *derivatives])
