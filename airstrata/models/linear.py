"""Regularized linear models, fitted to convergence with Newton's method.

Examples have a ``label``, a ``numbers`` struct of numeric features, and a ``codes`` struct of
hashed features, each with a bucket index (``slot``) and a value (``amount``). One pass over the
data aggregates the gradient and Hessian of the loss for all penalties at once, and a few passes
suffice. Only these aggregates are collected to the driver: at most one per pair of weights,
regardless of the number of examples.

Serializing individual rows to Python costs far more than the aggregation. The examples are
therefore serialized once into compressed columnar blocks, which later passes transfer as is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from airstrata.sources.scratch import Scratch

# Fitting runs until the loss converges. Reaching this many iterations is an error.
GIVE_UP_AFTER = 2000
# A fit has converged once a step's expected improvement is below this fraction of the loss.
CONVERGENCE_TOLERANCE = 1e-9
MAX_INNER_ITERATIONS = 3000
BATCHES_AT_A_TIME = 16
N_HASH_BUCKETS = 2**13
BLOCK_SCHEMA = (
    "is_held_out boolean, size bigint, label_sum double, label_squares double, "
    "lowest_label double, highest_label double, examples binary"
)

Predictor = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


class Penalty(NamedTuple):
    """Elastic net penalty: ``strength`` in weight standard errors, ``lasso_share`` as L1 ratio."""

    strength: float
    lasso_share: float

    def rates(self, examples: int, label_std: float) -> tuple[float, float]:
        """Return the L1 and L2 coefficients for standardized weights, relative to the mean loss."""
        reg_param = self.strength * label_std / math.sqrt(examples)
        return reg_param * self.lasso_share, reg_param * (1 - self.lasso_share)


class _LossAggregates(NamedTuple):
    """One model's loss, gradient (``slope``) and symmetric Hessian (``curvature``, COO format)."""

    loss: float
    squared_error: float
    slope: np.ndarray
    row: np.ndarray
    column: np.ndarray
    curvature: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.curvature * vector[self.column], len(vector))

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's curvature-weighted mean and sum of squared deviations."""
        first, second = (
            np.bincount(
                self.row, self.curvature * (self.column == col_idx), len(self.slope)
            )
            for col_idx in (0, self.row)
        )
        scatter = second - first**2 / first[0]
        return first / first[0], np.where(scatter > 1e-11 * second, scatter, 0.0)


PENALTIES = (
    Penalty(4.0, 1.0),
    Penalty(2.0, 1.0),
    Penalty(1.0, 1.0),
    Penalty(100.0, 0.0),
)


def require_convergence(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(f"the fit had not settled after {iterations} passes")


def fit_with_best_penalty(
    examples: DataFrame, is_held_out: Column, logistic: bool
) -> Predictor:
    """Select the penalty with the lowest holdout error, then refit on all examples.

    The ``prediction`` is the probability of label 1 if ``logistic``, and otherwise the
    least-squares estimate of the label.
    """
    numeric_cols = _fields(examples, "numbers")
    hashed_cols = _fields(examples, "codes")
    flat_cols = {f"number_{i}": col for i, col in enumerate(numeric_cols)}
    for i, col in enumerate(hashed_cols):
        flat_cols |= {f"slot_{i}": col["slot"], f"amount_{i}": col["amount"]}
    flat_cols |= {"label": F.col("label")}
    width = 1 + len(numeric_cols) + N_HASH_BUCKETS
    with Scratch(examples.sparkSession, "examples") as scratch:
        blocks = scratch.materialize(
            _pack_into_blocks(examples, flat_cols, is_held_out)
        )
        candidate_weights = _fit_weights(
            blocks.filter("NOT is_held_out"), PENALTIES, width, logistic
        )
        held_out = blocks.filter("is_held_out")
        n_held_out = max(_describe_labels(held_out)[0], 1)
        # Round so that equivalent models tie regardless of floating-point summation order.
        _, aggregates = _sum_up(held_out, candidate_weights, logistic)
        errors = [round(agg.squared_error / n_held_out, 9) for agg in aggregates]
        (weights,) = _fit_weights(
            blocks, [PENALTIES[errors.index(min(errors))]], width, logistic
        ).tolist()

    bucket_weights = ",".join(map(repr, weights[-N_HASH_BUCKETS:]))
    bucket_weights = F.split(lit(bucket_weights), ",").cast("array<double>")
    margin = sum(
        (col * w for col, w in zip(numeric_cols, weights[1:])), lit(weights[0])
    )
    margin = sum(
        (bucket_weights[col["slot"]] * col["amount"] for col in hashed_cols), margin
    )
    prediction = 1 / (1 + exp(-margin)) if logistic else margin
    return lambda rows: rows.withColumn("prediction", prediction)


def _fields(rows: DataFrame, struct_col: str) -> list[Column]:
    return [F.col(struct_col)[name] for name in rows.schema[struct_col].dataType.names]


def _pack_into_blocks(
    examples: DataFrame, flat_cols: Mapping[str, Column], is_held_out: Column
) -> DataFrame:
    """Pack each partition into Parquet blocks, one per row, keeping held-out examples separate."""
    names = list(flat_cols)
    batches_per_chunk = BATCHES_AT_A_TIME

    def build_block(values: pa.ChunkedArray, split: pa.Array) -> pa.RecordBatch:
        columns = dict(
            zip(names, pc.list_flatten(values).to_numpy().reshape(-1, len(names)).T)
        )
        label = columns["label"]
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), sink, write_statistics=False)
        return pa.record_batch(
            {
                "is_held_out": split,
                "size": [len(label)],
                "label_sum": [label.sum()],
                "label_squares": [label @ label],
                "lowest_label": [label.min()],
                "highest_label": [label.max()],
                "examples": [sink.getvalue().to_pybytes()],
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            values, held_out = pa.Table.from_batches(chunk).columns
            splits = held_out.unique()
            for split in (splits.slice(i, 1) for i in range(len(splits))):
                yield build_block(values.filter(pc.is_in(held_out, split)), split)

    # A single array column transfers to Python faster than separate columns.
    values = array(*(value.cast("double") for value in flat_cols.values()))
    rows = examples.select(values.alias("values"), is_held_out.alias("is_held_out"))
    return rows.mapInArrow(pack_partition, BLOCK_SCHEMA)


def _fit_weights(
    blocks: DataFrame, penalties: Sequence[Penalty], width: int, logistic: bool
) -> np.ndarray:
    """Fit one row of weights per penalty, ordered as intercept, numeric features, hash buckets."""
    n_examples, mean, label_std = _describe_labels(blocks)
    weights = np.zeros((len(penalties), width))
    if logistic and not label_std:
        mean = (mean * n_examples + 1) / (n_examples + 2)
    weights[:, 0] = math.log(mean / (1 - mean)) if logistic else mean
    if not label_std:
        return weights

    unconverged = list(range(len(penalties)))
    best_weights = weights.copy()
    best_costs = [math.inf] * len(penalties)
    for iteration in count(1):
        require_convergence(iteration, GIVE_UP_AFTER)
        active_idx, aggregates = _sum_up(blocks, weights[unconverged], logistic)
        if iteration == 1:
            # All examples still have the same curvature, so the Hessian gives feature variances.
            variance = (
                aggregates[0].moments()[1]
                / (n_examples - 1)
                / (mean * (1 - mean) if logistic else 1)
            )
        for model_idx, agg in zip(unconverged.copy(), aggregates):
            lasso, ridge = penalties[model_idx].rates(n_examples, label_std)
            lasso = lasso * n_examples * np.sqrt(variance)
            ridge = ridge * n_examples * variance / (1 if logistic else label_std)
            current = weights[model_idx, active_idx]
            cost = agg.loss + lasso @ np.abs(current) + ridge @ current**2 / 2
            if cost > best_costs[model_idx] * (1 + CONVERGENCE_TOLERANCE):
                weights[model_idx] = (weights[model_idx] + best_weights[model_idx]) / 2
                continue
            best_weights[model_idx], best_costs[model_idx] = weights[model_idx], cost
            step = _newton_step(agg, current, lasso, ridge)
            weights[model_idx, active_idx] += step
            if step @ agg.times(step) <= CONVERGENCE_TOLERANCE * cost:
                unconverged.remove(model_idx)
        if not unconverged:
            return weights


def _newton_step(
    agg: _LossAggregates, weights: np.ndarray, lasso: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Find the step minimizing the penalized quadratic, by accelerated proximal gradient descent.

    The intercept is unpenalized, so it always takes the value that centres the features.
    """
    means, scatter = agg.moments()
    hessian_diag = np.where(scatter > 0, scatter + ridge, 1.0)
    gradient = agg.slope - means * agg.slope[0]

    def centre(step: np.ndarray) -> np.ndarray:
        return np.concatenate([[-means[1:] @ step[1:]], step[1:]])

    solution = weights
    lookahead = weights
    momentum_steps = 0
    lipschitz = 1.0
    for _ in range(MAX_INNER_ITERATIONS):
        step_size = (scatter > 0) / (lipschitz * hessian_diag)
        candidate = lookahead - step_size * (
            gradient + agg.times(centre(lookahead - weights)) + ridge * lookahead
        )
        candidate = np.sign(candidate) * np.maximum(
            np.abs(candidate) - step_size * lasso, 0
        )
        delta = candidate - lookahead
        sq_norm = hessian_diag @ delta**2
        if sq_norm <= 1e-22 * agg.loss:
            solution = candidate
            break
        if (
            centre(delta) @ agg.times(centre(delta)) + ridge @ delta**2
            > 1.01 * lipschitz * sq_norm
        ):
            lipschitz *= 1.5
            continue
        momentum_steps = (
            momentum_steps + 1
            if (hessian_diag * delta) @ (candidate - solution) > 0
            else 0
        )
        solution, lookahead = candidate, candidate + (
            candidate - solution
        ) * momentum_steps / (momentum_steps + 3)
    step = centre(solution - weights)
    step[0] -= agg.slope[0] / agg.curvature[(agg.row == 0) & (agg.column == 0)].sum()
    return step


def _sum_up(
    blocks: DataFrame, weights: np.ndarray, logistic: bool
) -> tuple[np.ndarray, list[_LossAggregates]]:
    """Return the indices of the weights in use and each model's aggregates over them, in one pass.

    Tasks accumulate the cells of a matrix with one row and column per weight; adding its transpose
    gives the Hessian. An extra row holds the gradient, and a final row the loss and squared error.
    """
    width = weights.shape[1]
    model_cols = [f"model_{i}" for i in range(len(weights))]

    def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(values).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)

    def compute_cells(rows: pa.Table) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        def get_columns(prefix: str) -> list[np.ndarray]:
            return [
                rows[name].to_numpy()
                for name in rows.column_names
                if name.startswith(prefix)
            ]

        label = rows["label"].to_numpy()
        dense = np.array([np.ones(len(label)), *get_columns("number_")])
        dense_idx = np.arange(len(dense))
        slots = [
            slot.astype(np.int64) + len(dense_idx) for slot in get_columns("slot_")
        ]
        hashed = list(zip(slots, get_columns("amount_")))
        margin = weights[:, dense_idx] @ dense + sum(
            weights[:, slot] * amount for slot, amount in hashed
        )
        if logistic:
            softplus = np.logaddexp(0, margin)
            prob = np.exp(margin - softplus)
            loss, error, curvature = (
                softplus - label * margin,
                prob - label,
                prob * (1 - prob),
            )
        else:
            loss, error, curvature = (
                (margin - label) ** 2 / 2,
                margin - label,
                np.ones_like(margin),
            )

        yield (width + 1) * width + np.arange(2), np.c_[
            loss.sum(axis=1), (error**2).sum(axis=1)
        ]
        yield width * width + dense_idx, error @ dense.T
        yield np.add.outer(dense_idx * width, dense_idx), [
            (dense * h) @ dense.T / 2 for h in curvature
        ]
        for i, (slot, amount) in enumerate(hashed):
            unique_slots, index = dictionary_encode(slot)
            scaled_curvature = curvature * amount
            yield width * width + unique_slots, [
                np.bincount(index, e * amount) for e in error
            ]
            yield unique_slots * width + unique_slots, [
                np.bincount(index, h * amount) / 2 for h in scaled_curvature
            ]
            cross_terms = [
                [np.bincount(index, h * feature) for feature in dense]
                for h in scaled_curvature
            ]
            yield np.add.outer(dense_idx * width, unique_slots), cross_terms
            for other_slot, other_amount in hashed[:i]:
                pairs, index = dictionary_encode(slot * width + other_slot)
                yield pairs, [
                    np.bincount(index, h * other_amount) for h in scaled_curvature
                ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.empty(0, np.int64)
        sums = np.empty((len(model_cols), 0))
        for block in (block for batch in batches for block in batch["examples"]):
            rows = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )
            block_cells, values = zip(*compute_cells(rows))
            cells, index = dictionary_encode(
                np.concatenate([cells, *map(np.ravel, block_cells)])
            )
            values = np.hstack(
                [sums, *(np.reshape(chunk, (len(model_cols), -1)) for chunk in values)]
            )
            sums = np.array(
                [np.bincount(index, model_values) for model_values in values]
            )
        yield pa.record_batch([cells, *sums], ["cell", *model_cols])

    schema = ", ".join(["cell bigint", *(f"{name} double" for name in model_cols)])
    partial_sums = blocks.select("examples").mapInArrow(aggregate_partition, schema)
    totals = partial_sums.groupBy("cell").sum(*model_cols).toArrow()
    cells, *model_totals = (
        column.to_numpy() for column in totals.sort_by("cell").columns
    )
    row, column = np.divmod(cells, width)
    active_idx = column[row == width]
    is_hessian = row < width
    row_idx = np.searchsorted(active_idx, row[is_hessian])
    col_idx = np.searchsorted(active_idx, column[is_hessian])
    symmetric_idx = np.r_[row_idx, col_idx], np.r_[col_idx, row_idx]

    def build_aggregates(values: np.ndarray) -> _LossAggregates:
        loss, squared_error = values[row > width] if len(values) else (0.0, 0.0)
        hessian = np.tile(values[is_hessian], 2)
        return _LossAggregates(
            loss, squared_error, values[row == width], *symmetric_idx, hessian
        )

    return active_idx, [build_aggregates(values) for values in model_totals]


def _describe_labels(blocks: DataFrame) -> tuple[int, float, float]:
    """Return the count, mean and standard deviation of the labels."""
    totals = map(F.sum, ("size", "label_sum", "label_squares"))
    labels_differ = F.min("lowest_label") < F.max("highest_label")
    n_examples, label_sum, sum_squares, has_variance = blocks.agg(
        *totals, labels_differ
    ).first()
    if not n_examples:
        return 0, 0.0, 0.0
    mean = label_sum / n_examples
    return (
        n_examples,
        mean,
        (
            math.sqrt(max(sum_squares / n_examples - mean**2, 0.0))
            if has_variance
            else 0.0
        ),
    )
