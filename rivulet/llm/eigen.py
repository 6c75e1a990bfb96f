"""Leading eigenpairs of a symmetric matrix that is known only by its products (Jacobi-Davidson method).

A small subspace holds approximations.  Each step takes the best ones from it
(Rayleigh-Ritz), solves for each a correction orthogonal to it, roughly, by a few
MINRES steps, and adds the corrections to the subspace.  Pairs are locked once their
residual is at the level of rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: MINRES steps spent on a correction.
INNER_STEPS = 3
#: The subspace may always grow to this many vectors before it starts again.
LEAST_SPACE = 64
#: Steps without a smaller residual after which rounding errors are taken to have the last word.
PATIENCE = 4


def _without(basis: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The part of x that is orthogonal to a basis; the second pass removes the rounding errors of the first."""
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def _divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b > 0)


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``right``; all advance by one product a step."""
    size = np.linalg.norm(right, axis=0)
    least = size * 1e-14
    old, now, eta = np.zeros_like(right), _divided(right, size), size
    solution, w_old, w_now = (np.zeros_like(right) for _ in range(3))
    c_old = c_now = np.ones_like(size)
    s_old = s_now = beta = np.zeros_like(size)
    for _ in range(steps):
        new = product(now)
        alpha = (now * new).sum(axis=0)
        new = new - alpha * now - beta * old
        beta_new = np.linalg.norm(new, axis=0)
        beta_new = np.where(beta_new > least, beta_new, 0)  # the Krylov space is exhausted
        diagonal = c_now * alpha - c_old * s_now * beta
        first = np.hypot(diagonal, beta_new)
        second, third = s_now * alpha + c_old * c_now * beta, s_old * beta
        w_new = _divided(now - third * w_old - second * w_now, first)
        c_old, c_now = c_now, _divided(diagonal, first)
        s_old, s_now = s_now, _divided(beta_new, first)
        solution = solution + c_now * eta * w_new
        eta = -s_now * eta
        w_old, w_now, old, now, beta = w_now, w_new, now, _divided(new, beta_new), beta_new
    return solution


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, of ``width`` rows and without negative
    eigenvalues, with the columns that it gets.  Residuals reach double precision
    against the largest eigenvalue.
    """
    wanted = min(wanted, width)
    block = min(wanted + 2, width)
    largest = min(width, max(8 * block, LEAST_SPACE))
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, block)))[0]
    images = product(space)
    best, waited = np.inf, 0
    while True:
        inner = space.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        turn = turn[:, ::-1]
        values, ritz, ritz_images = values[::-1][:block], space @ turn[:, :block], images @ turn[:, :block]
        residuals = ritz_images - values * ritz
        sizes = np.linalg.norm(residuals, axis=0)
        precise = 4 * max(width, 16) * np.finfo(float).eps * max(values[0], 0)
        locked = np.logical_and.accumulate(sizes <= precise)
        worst = sizes[:wanted].max()
        best, waited = (worst, 0) if worst < best / 2 else (best, waited + 1)
        if locked[:wanted].all() or waited > PATIENCE and worst <= 1e3 * precise:
            return values[:wanted], ritz[:, :wanted] / np.linalg.norm(ritz[:, :wanted], axis=0)
        if largest < min(width, space.shape[1] + block):  # start again from the best approximations, locked ones among them
            keep = turn[:, : 2 * block]
            space, images = space @ keep, images @ keep
        free = np.flatnonzero(~locked)

        def projected(x: np.ndarray) -> np.ndarray:
            """The equations of the corrections, which stay orthogonal to every pair in hand."""
            x = _without(ritz, x)
            return _without(ritz, product(x) - values[free] * x)

        added = minres(projected, -_without(ritz, residuals[:, free]), INNER_STEPS)
        added = _without(space, _divided(added, np.linalg.norm(added, axis=0)))
        left, scale, _ = np.linalg.svd(added, full_matrices=False)
        added = np.linalg.qr(_without(space, left[:, scale > 1e-10]))[0]
        if added.shape[1]:
            space, images = np.hstack([space, added]), np.hstack([images, product(added)])
