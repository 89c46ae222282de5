"""A dense solver for penalised logistic regression, exact to rounding, to hold fitted models against."""

from __future__ import annotations

import numpy as np


def exact_logistic(x: np.ndarray, y: np.ndarray, penalty: float, l1_share: float) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise mean log-loss plus the penalty on weights times standard deviation.

    Newton steps on the columns whose weights are not zero. Columns join while
    their gradient exceeds the L1 penalty, and leave when their sign would turn.
    """
    deviation = x.std(axis=0, ddof=1)
    varied = np.flatnonzero(deviation > 0)
    z = np.hstack([np.ones((len(x), 1)), x[:, varied] / deviation[varied]])
    l1, l2 = penalty * l1_share, penalty * (1 - l1_share)
    w, sign = np.zeros(z.shape[1]), np.zeros(z.shape[1])
    active = np.zeros(z.shape[1], dtype=bool)
    active[0] = True
    for _ in range(500):
        for _ in range(100):
            chance = 1 / (1 + np.exp(-z[:, active] @ w[active]))
            curved = np.where(np.flatnonzero(active) > 0, l2, 0.0)
            slope = z[:, active].T @ (chance - y) / len(y) + curved * w[active] + l1 * sign[active]
            bend = (z[:, active] * (chance * (1 - chance) / len(y))[:, None]).T @ z[:, active] + np.diag(curved)
            step = np.linalg.solve(bend, slope)
            w[active] -= step
            if np.abs(step).max() < 1e-13:
                break
        turned = active & (w * sign < 0)
        w[turned], sign[turned], active[turned] = 0.0, 0.0, False
        chance = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (chance - y) / len(y)
        joining = ~active & (np.abs(slope) > l1 + 1e-12)
        if not turned.any() and not joining.any():
            weights = np.zeros(x.shape[1])
            weights[varied] = w[1:] / deviation[varied]
            return float(w[0]), weights
        if not turned.any():
            # A few at a time, the steepest first, so that few have to leave again.
            steepest = np.argsort(-np.abs(slope) * joining)[:max(20, active.sum() // 2) if l1 else None]
            joining &= np.isin(np.arange(len(joining)), steepest)
            sign[joining], active[joining] = -np.sign(slope[joining]) * (l1 > 0), True
    raise AssertionError("no convergence")
