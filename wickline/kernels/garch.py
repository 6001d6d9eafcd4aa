"""GARCH(1,1) likelihood evaluation over a parameter grid, one chunk of returns at a time."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

MAX_PERSISTENCE = 0.999 - 1e-12
NUM_SWEEPS = 8

# Grid for the first sweep, denser around typical fitted values.
_ALPHAS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.35, 0.6, 0.9)
_BETAS = (0.0, 0.25, 0.5, 0.7, 0.8, 0.85, 0.9, 0.94, 0.97, 0.985, 0.995)

_CARRYOVER_COLUMNS = ("own", "decay")
_METADATA_COLUMNS = ("symbol", "chunk", "return_count", "long_run_variance")


def build_parameter_grid(
    sweep: int, alpha: float, beta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate alphas and betas. Later sweeps refine the grid around the best pair so far and include it."""
    if sweep == 0:
        return np.array(_ALPHAS), np.array(_BETAS)
    steps = np.arange(-4, 5) * 0.1 / 3**sweep
    return tuple(
        np.unique(np.clip(centre + steps, 0, MAX_PERSISTENCE))
        for centre in (alpha, beta)
    )


def compute_log_likelihoods(
    squared_returns: np.ndarray,
    carryover: Iterable[float],
    long_run_variance: float,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> np.ndarray:
    """Return one (alpha, beta, log-likelihood, next variance) row per feasible parameter pair.

    The conditional variance is the long-run variance plus alpha times a decayed sum of past shocks, so that sum is
    computed once per beta and reused for all alphas. ``carryover`` holds its initial value for each beta, accumulated
    from the preceding chunks.
    """
    results = []
    for beta, initial_state in zip(betas, carryover):
        shocks = np.concatenate([[initial_state], squared_returns - long_run_variance])
        stride = 1
        while stride < len(shocks):
            shocks[stride:] += beta**stride * shocks[:-stride]
            stride *= 2
        valid_alphas = np.unique(np.minimum(alphas, MAX_PERSISTENCE - beta))
        variances = long_run_variance + valid_alphas[:, None] * shocks
        loglik = -0.5 * (
            np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]
        ).sum(axis=1)
        results.append(
            np.column_stack(
                [
                    valid_alphas,
                    np.full_like(valid_alphas, beta),
                    loglik,
                    variances[:, -1],
                ]
            )
        )
    return np.concatenate(results)


def bequests(chunks: Iterator[pa.RecordBatch], sweep: int) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's carryover terms for every beta in a sweep.

    ``own`` is the chunk's decayed sum of shocks, and ``decay`` is the factor applied to its incoming state.
    """
    for batch in chunks:
        for chunk, squared_returns in zip(
            batch.drop_columns("squares").to_pylist(), batch["squares"]
        ):
            shocks = (
                squared_returns.values.to_numpy()[::-1] - chunk["long_run_variance"]
            )
            lags, (_, betas) = np.arange(len(shocks)), build_parameter_grid(
                sweep, chunk["alpha"], chunk["beta"]
            )
            shock_sums = [beta**lags @ shocks for beta in betas]
            decay = betas ** len(lags)
            carryover = pa.ListArray.from_arrays(
                [0, len(betas)],
                pa.StructArray.from_arrays([shock_sums, decay], _CARRYOVER_COLUMNS),
            )
            yield pa.record_batch(
                {
                    "symbol": [chunk["symbol"]],
                    "chunk": [chunk["chunk"]],
                    "bequest": carryover,
                }
            )


def search(
    chunks: Iterator[pa.RecordBatch], sweeps: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    """Run grid search ``sweeps`` from each chunk's ``alpha`` and ``beta``, and yield the last sweep's results."""
    for batch in chunks:
        for chunk, squared_returns in zip(
            batch.drop_columns("squares").to_pylist(), batch["squares"]
        ):
            best = (chunk["alpha"], chunk["beta"])
            carryover = chunk.get("inherited") or repeat(0.0)
            for sweep in sweeps:
                results = compute_log_likelihoods(
                    squared_returns.values.to_numpy(),
                    carryover,
                    chunk["long_run_variance"],
                    *build_parameter_grid(sweep, *best)
                )
                best = results[results[:, 2].argmax(), :2]
            metadata = {
                name: pa.repeat(chunk[name], len(results)) for name in _METADATA_COLUMNS
            }
            yield pa.record_batch(
                metadata
                | dict(
                    zip(("alpha", "beta", "log_likelihood", "next_variance"), results.T)
                )
            )
