"""A Gaussian hidden Markov model, shared across many sequences and trained with Baum-Welch on Spark.

A sequence is one row whose ``steps`` column is an array of feature arrays. Tasks compute expected counts for
their sequences and Spark aggregates them, so each iteration collects only a few dozen sums to the driver.
"""

import sys
import warnings
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickyield.schemas import to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of the prior in pseudo-observations per state, which keeps rare states well defined.
PRIOR_WEIGHT = 5.0

# Variance floor as a fraction of the prior variance. Prevents a state from collapsing onto one frequent value.
MIN_VARIANCE_SHARE = 0.1

MAX_PASSES = 100
MIN_GAIN_PER_STEP = 2e-3


class HiddenMarkovModel(NamedTuple):
    """Initial state and transition probabilities, with per-state feature means and variances."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def train(sequences: DataFrame, prior: HiddenMarkovModel) -> HiddenMarkovModel:
    """Run Baum-Welch from ``prior`` until the per-step log-likelihood converges. Warn if it does not converge."""
    n_states, n_features = prior.means.shape
    model, mean_log_likelihood = prior, -np.inf
    for _ in range(MAX_PASSES):
        counts = sequences.select("steps").mapInArrow(
            partial(_compute_expected_counts, model=model), "slot int, amount double"
        )
        sufficient_stats = np.array(
            [
                value
                for _, value in sorted(counts.groupBy("slot").sum("amount").collect())
            ]
        )
        if not sufficient_stats.size:
            return model
        sizes = [1, n_states, n_states * n_states, n_states, n_states * n_features]
        (
            log_likelihood,
            start_counts,
            transition_counts,
            state_counts,
            obs_sums,
            obs_sq_sums,
        ) = np.split(sufficient_stats, np.cumsum(sizes))
        weights = state_counts[:, None] + PRIOR_WEIGHT
        means = (obs_sums.reshape(n_states, -1) + PRIOR_WEIGHT * prior.means) / weights
        second_moments = (
            obs_sq_sums.reshape(n_states, -1)
            + PRIOR_WEIGHT * (prior.variances + prior.means**2)
        ) / weights
        start_counts = start_counts + PRIOR_WEIGHT * prior.start
        transition_counts = (
            transition_counts.reshape(n_states, -1) + PRIOR_WEIGHT * prior.transitions
        )
        variances = np.maximum(
            second_moments - means**2, MIN_VARIANCE_SHARE * prior.variances
        )
        model = HiddenMarkovModel(
            start_counts / start_counts.sum(),
            transition_counts / transition_counts.sum(1, keepdims=True),
            means,
            variances,
        )
        prev_log_likelihood = mean_log_likelihood
        mean_log_likelihood = log_likelihood[0] / state_counts.sum()
        if mean_log_likelihood - prev_log_likelihood < MIN_GAIN_PER_STEP:
            return model
    warnings.warn(
        f"the regime model did not converge in {MAX_PASSES} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def with_state_posteriors(sequences: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Add ``odds``: the posterior probability of each state at each step, given the whole sequence."""
    schema = to_ddl({**dict(sequences.dtypes), "odds": "array<array<double>>"})
    return sequences.mapInArrow(partial(_append_posteriors, model=model), schema)


class _InferenceResult(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray
    odds: np.ndarray
    moves: np.ndarray
    log_likelihood: float


def _forward_backward(
    batch: pa.RecordBatch, model: HiddenMarkovModel
) -> _InferenceResult:
    """Run the scaled forward-backward algorithm, vectorized across all sequences in a batch."""
    lengths = batch["steps"].value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    obs = (
        batch["steps"].flatten().flatten().to_numpy().reshape(-1, model.means.shape[1])
    )
    emission_nll = (
        (obs[:, None] - model.means) ** 2 / model.variances + np.log(model.variances)
    ).sum(2) / 2
    min_nll = emission_nll.min(1, keepdims=True)
    emissions = np.exp(min_nll - emission_nll)
    rows_by_step = [
        offsets[:-1][lengths > step] + step for step in range(lengths.max(initial=0))
    ]

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty_like(min_nll)
    for step, rows in enumerate(rows_by_step):
        joint = (
            forward[rows - 1] @ model.transitions if step else model.start
        ) * emissions[rows]
        scale[rows] = joint.sum(1, keepdims=True)
        forward[rows] = joint / scale[rows]
    transition_weights = np.zeros_like(model.transitions)
    for rows in reversed(rows_by_step[1:]):
        evidence = emissions[rows] * backward[rows] / scale[rows]
        backward[rows - 1] = evidence @ model.transitions.T
        transition_weights += forward[rows - 1].T @ evidence
    return _InferenceResult(
        obs,
        offsets,
        forward * backward,
        transition_weights * model.transitions,
        (np.log(scale) - min_nll).sum(),
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        obs, offsets, posteriors, transition_counts, log_likelihood = _forward_backward(
            batch, model
        )
        stats = (
            log_likelihood,
            posteriors[offsets[:-1]].sum(0),
            transition_counts,
            posteriors.sum(0),
            posteriors.T @ obs,
            posteriors.T @ obs**2,
        )
        flat_stats = np.concatenate([np.ravel(stat) for stat in stats])
        yield pa.record_batch(
            {"slot": np.arange(flat_stats.size, dtype=np.int32), "amount": flat_stats}
        )


def _append_posteriors(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        result = _forward_backward(batch, model)
        step_posteriors = pa.ListArray.from_arrays(
            np.arange(0, result.odds.size + 1, len(model.start)), result.odds.ravel()
        )
        yield batch.append_column(
            "odds", pa.ListArray.from_arrays(result.offsets, step_posteriors)
        )
