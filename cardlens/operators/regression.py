"""Least squares from one table of cross products, with factors dropped that have no effect."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cardlens.functions.dist import betainc, t_two_sided

DEPENDENT = 1e-9


@dataclass
class Term:
    """``dropped`` counts from 1; None for a term that stayed. A term that others determine has no estimate."""

    factor: str
    name: str
    coef: float | None = None
    std_err: float | None = None
    t: float | None = None
    p_value: float | None = None
    dropped: int | None = None


def sweep(matrix: np.ndarray, k: int) -> None:
    """Move term ``k`` of a cross-product matrix into the regression, in place; swept again, it leaves."""
    pivot, inside = matrix[k, k], 1.0 if matrix[k, k] > 0 else -1.0
    row = matrix[k].copy()
    column = matrix[:, k].copy()
    matrix -= np.outer(column, row) / pivot
    matrix[k], matrix[:, k] = inside * row / pivot, inside * column / pivot
    matrix[k, k] = -1 / pivot


def f_p_value(f: float, above: int, below: int) -> float:
    """Chance that an F-distributed value with ``above`` and ``below`` degrees of freedom exceeds ``f``."""
    return 0.0 if math.isinf(f) else betainc(below / 2, above / 2, below / (below + above * max(f, 0.0)))


def backward_elimination(products: np.ndarray, rows: int, terms: list[tuple[str, str]], limit: float = 0.05) -> list[Term]:
    """Regress the last column of ``products`` on the others, which ``terms`` names as (factor, term).

    While a factor's partial F test has a p-value above ``limit``, the one with the greatest is dropped. Each step sweeps
    the stored matrix instead of fitting anew. The first term is the intercept, which stays. Terms that are
    linear combinations of earlier ones are never used. A dropped term keeps the estimate of the last fit that held it.
    """
    matrix, out = products.astype(float).copy(), [Term(*t) for t in terms]
    used = []
    for k in range(len(terms)):
        if matrix[k, k] > DEPENDENT * max(products[k, k], 1e-300):
            sweep(matrix, k)
            used.append(k)
    dropped = 0
    while True:
        free = rows - len(used)
        left = max(matrix[-1, -1], 0.0)
        left = left if left > 1e-12 * products[-1, -1] else 0.0
        variance = left / free if free > 0 else math.nan
        for k in used:
            term, error = out[k], math.sqrt(-matrix[k, k] * variance) if free > 0 else None
            term.coef, term.std_err = float(matrix[k, -1]), error
            term.t = term.coef / error if error else None
            term.p_value = t_two_sided(term.t, free) if error else None
        worst, held = limit, None
        for factor in dict.fromkeys(out[k].factor for k in used[1:]) if free > 0 else ():
            own = [k for k in used if out[k].factor == factor]
            effect = matrix[own, -1]
            explained = float(effect @ np.linalg.solve(-matrix[np.ix_(own, own)], effect))
            even = explained <= 1e-12 * products[-1, -1]
            p = 1.0 if even else f_p_value(explained / len(own) / variance if variance else math.inf, len(own), free)
            if p > worst:
                worst, held = p, own
        if held is None:
            return out
        dropped += 1
        for k in held:
            sweep(matrix, k)
            out[k].dropped = dropped
            used.remove(k)
