"""Tree-structured conditional random field (CRF) with sum-product inference and maximum-likelihood training.

Each node is boilerplate, a wrapper around the article, or content. The potential between a node
and its parent is the exponential of the sum of the 3 x 3 weight tables of the node's features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from curbcast.llm.arrays import run_offsets

BOILERPLATE, WRAPPER, CONTENT = range(3)
NUM_STATES = 3


def sum_product(
    potentials: np.ndarray, parents: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run exact inference on a forest, level by level, given log ``potentials[node, parent state, state]``.

    Returns each node's distribution conditioned on its parent's state, and its marginal. Roots have
    depth 0 and are conditioned on a virtual parent in the ``WRAPPER`` state.
    """
    order = np.argsort(depths, kind="stable")
    roots, *levels = np.split(order, run_offsets(depths[order])[1:-1])
    child_messages = np.zeros((len(parents), NUM_STATES))
    conditionals = np.empty_like(potentials)
    for level in [*reversed(levels), roots]:
        beliefs = potentials[level] + child_messages[level, None, :]
        max_log_beliefs = np.maximum.reduce(list(np.moveaxis(beliefs, 2, 0)))
        beliefs = np.exp(beliefs - max_log_beliefs[..., None])
        totals = beliefs @ np.ones(NUM_STATES)
        conditionals[level] = beliefs / totals[..., None]
        np.add.at(child_messages, parents[level], max_log_beliefs + np.log(totals))

    marginals = np.empty((len(parents), NUM_STATES))
    marginals[roots] = conditionals[roots, WRAPPER]
    for level in levels:
        marginals[level] = np.einsum(
            "np,nps->ns", marginals[parents[level]], conditionals[level]
        )
    return conditionals, marginals


def log_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the sum of the weight tables indexed by each row of ``features``."""
    return sum(weights.take(column, axis=0) for column in features.T)


def fit_weights(
    features: np.ndarray,
    parents: np.ndarray,
    depths: np.ndarray,
    states: np.ndarray,
    num_tables: int,
    l2_penalty: float = 1.0,
    max_iterations: int = 80,
) -> np.ndarray:
    """Fit ``num_tables`` weight tables by maximising the L2-regularised log-likelihood of ``states``."""
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    observed = (
        np.arange(len(states)),
        np.where(depths == 0, WRAPPER, states[parents]),
        states,
    )

    def compute_loss_and_gradient(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = log_potentials(
            flat_weights.reshape(num_tables, NUM_STATES, NUM_STATES), patterns
        )[pattern_ids]
        conditionals, marginals = sum_product(potentials, parents, depths)
        parent_marginals = np.where(
            (depths == 0)[:, None], np.eye(NUM_STATES)[WRAPPER], marginals[parents]
        )
        residuals = parent_marginals[:, :, None] * conditionals
        residuals[observed] -= 1
        pattern_residuals = (
            np.bincount(pattern_ids, cell)
            for cell in residuals.reshape(len(states), -1).T
        )
        gradient = [
            np.bincount(patterns.ravel(), cell.repeat(patterns.shape[1]), num_tables)
            for cell in pattern_residuals
        ]
        neg_log_likelihood = -np.log(np.maximum(conditionals[observed], 1e-300)).sum()
        return (
            neg_log_likelihood + l2_penalty * flat_weights @ flat_weights / 2,
            np.column_stack(gradient).ravel() + l2_penalty * flat_weights,
        )

    return _minimise_lbfgs(
        compute_loss_and_gradient,
        np.zeros(num_tables * NUM_STATES * NUM_STATES),
        max_iterations,
    ).reshape(num_tables, NUM_STATES, NUM_STATES)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
