import numpy as np


def exact_svm(x, y, c, steps=400_000):
    """Weights, intercept and least objective of a hinge-loss classifier, from its dual by exact steps on pairs of rows: one that violates optimality most, and the partner that gains most."""
    alpha, w, squares = np.zeros(len(y)), np.zeros(x.shape[1]), (x * x).sum(axis=1)
    for _ in range(steps):
        slope = y - x @ w
        up = np.where((alpha < c) & (y > 0) | (alpha > 0) & (y < 0), slope, -np.inf)
        down = np.where((alpha < c) & (y < 0) | (alpha > 0) & (y > 0), slope, np.inf)
        i = int(np.argmax(up))
        if up[i] - down.min() < 1e-6:
            break
        curve = np.maximum(squares[i] + squares - 2 * (x @ x[i]), 1e-12)
        j = int(np.argmax(np.where(up[i] > down, (up[i] - down) ** 2 / curve, -np.inf)))
        step = min((up[i] - down[j]) / curve[j], c - alpha[i] if y[i] > 0 else alpha[i], alpha[j] if y[j] > 0 else c - alpha[j])
        alpha[i] += y[i] * step
        alpha[j] -= y[j] * step
        w += step * (x[i] - x[j])
    return w, (up.max() + down.min()) / 2, alpha.sum() - 0.5 * w @ w


def least_objective(x, y, c):
    return exact_svm(x, y, c)[2]
