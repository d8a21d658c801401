"""Linear models fitted from Spark aggregates.

Least squares, ridge and lasso need only the centred cross-products of the features and target:
one Spark aggregate of (d+1)^2 sums, partial on every partition.  The driver then solves a
d-square system (model-sized).  Logistic regression and the squared-hinge support vector
classifier are fitted by Newton steps; each step is one pass that sums the loss, gradient and
Hessian over the rows (Arrow batches in NumPy, then a Spark sum per entry).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.parallel import summed_vectors


@dataclass
class Moments:
    """Centred second moments of features x and target y over n rows."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray  # sum (x - mean_x)(x - mean_x)^T
    sxy: np.ndarray  # sum (x - mean_x)(y - mean_y)
    syy: float


def moments(df: DataFrame, features: list[str], target: str) -> Moments:
    """Two aggregates: means, then centred cross-products (numerically stable for raw magnitudes)."""
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)], F.avg(target).alias("my")).collect()[0]
    n = int(first["n"])
    mx = np.array([first[f"m{i}"] or 0.0 for i in range(len(features))], dtype=float)
    my = float(first["my"] or 0.0)
    cx = [(F.col(c) - F.lit(float(mx[i]))) for i, c in enumerate(features)]
    cy = F.col(target) - F.lit(my)
    aggs = []
    d = len(features)
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(cx[i] * cx[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cx[i] * cy).alias(f"xy_{i}"))
    aggs.append(F.sum(cy * cy).alias("yy"))
    row = df.agg(*aggs).collect()[0]
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    sxy = np.array([row[f"xy_{i}"] or 0.0 for i in range(d)])
    return Moments(n, mx, my, sxx, sxy, float(row["yy"] or 0.0))


def _partial_cross_products(features: list[str], target: str, mx: np.ndarray, my: float):
    d = len(features)

    def run(batches):
        sxx = np.zeros((d, d))
        sxy = np.zeros(d)
        syy = 0.0
        for b in batches:
            if b.empty:
                continue
            x = np.column_stack([b[f].to_numpy(dtype=float) for f in features]) - mx
            y = b[target].to_numpy(dtype=float) - my
            sxx += x.T @ x
            sxy += x.T @ y
            syy += float(y @ y)
        yield pd.DataFrame({"k": [0], "v": [np.concatenate([sxx.ravel(), sxy, [syy]])]})

    return run


def moments_wide(df: DataFrame, features: list[str], target: str) -> Moments:
    """The same centred moments for many features: per-partition cross-products in NumPy, summed
    on the executors, instead of d^2 aggregate expressions."""
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)], F.avg(target).alias("my")).collect()[0]
    d = len(features)
    mx = np.array([first[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    my = float(first["my"] or 0.0)
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias(target))
    total = summed_vectors(parts.mapInPandas(_partial_cross_products(features, target, mx, my), "k int, v array<double>"), 1, d * d + d + 1)[0]
    return Moments(int(first["n"]), mx, my, total[: d * d].reshape(d, d), total[d * d : d * d + d], float(total[-1]))


@dataclass
class LinearFit:
    features: list[str]
    weights: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.weights):
            expr = expr + F.col(c) * F.lit(float(w))
        return expr


def least_squares(m: Moments, features: list[str]) -> LinearFit:
    """min sum (y - w.x - b)^2; the minimum-norm w when it is not unique.

    A full-rank system is solved on unit-diagonal (correlation) scale, which keeps raw magnitudes
    such as population next to fractions well conditioned; a rank-deficient one uses the
    pseudo-inverse in the original coordinates, which gives the minimum-norm solution.
    """
    d = np.sqrt(np.clip(np.diag(m.sxx), 0.0, None))
    live = d > 0
    w = np.zeros(len(features))
    if live.any():
        s = m.sxx[np.ix_(live, live)] / np.outer(d[live], d[live])
        eig = np.linalg.eigvalsh(s)
        if eig.min() > 1e-10 * eig.max():
            w[live] = np.linalg.solve(s, m.sxy[live] / d[live]) / d[live]
        else:
            w = np.linalg.pinv(m.sxx, rcond=1e-12, hermitian=True) @ m.sxy
    return LinearFit(features, w, m.mean_y - float(w @ m.mean_x))


def ridge(m: Moments, features: list[str], alpha: float) -> LinearFit:
    """min sum (y - w.x - b)^2 + alpha |w|^2 (intercept not penalised)."""
    if alpha == 0:
        return least_squares(m, features)
    w = np.linalg.solve(m.sxx + alpha * np.eye(len(features)), m.sxy)
    return LinearFit(features, w, m.mean_y - float(w @ m.mean_x))


def lasso(m: Moments, features: list[str], alpha: float, max_iter: int = 100000, tol: float = 1e-12) -> LinearFit:
    """min sum (y - w.x - b)^2 / (2n) + alpha |w|_1 by cyclic coordinate descent on the Gram matrix."""
    d = len(features)
    g = m.sxx / m.n
    c = m.sxy / m.n
    w = np.zeros(d)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(d):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(g[j, j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.sqrt(np.mean(c * c)) if d else 1.0):
            break
    else:
        raise RuntimeError(f"the lasso weights have not settled after {max_iter} rounds")
    w = w + 0.0  # no negative zeros
    return LinearFit(features, w, m.mean_y - float(w @ m.mean_x))


def r2_scores(df: DataFrame, target: str, predictions: dict[str, Column], split: str) -> dict[tuple, float]:
    """1 - SSE/SST per (split value, named prediction), all in one grouped aggregate (can be negative)."""
    y = F.col(target)
    aggs = [F.var_pop(y).alias("_vy"), F.count(F.lit(1)).alias("_n")]
    for i, p in enumerate(predictions.values()):
        aggs.append(F.sum((y - p) * (y - p)).alias(f"sse_{i}"))
    out = {}
    for row in df.groupBy(split).agg(*aggs).collect():
        sst = (row["_vy"] or 0.0) * row["_n"]
        for i, name in enumerate(predictions):
            out[(row[split], name)] = (1.0 - row[f"sse_{i}"] / sst) if sst else None
    return out


# ---------------------------------------------------------------- Newton-fitted classifiers

def _partial_stats(features: list[str], thetas: np.ndarray, loss: str, cs: list[float], classes: list, groups: list | None):
    """Sums of loss, gradient and Hessian for every problem k (classes[k] against the rest, penalty
    weight cs[k], rows of groups[k])."""
    k_count, p = thetas.shape

    def run(batches):
        acc = np.zeros((k_count, 1 + p + p * p))
        for b in batches:
            if b.empty:
                continue
            every = np.column_stack([b[f].to_numpy(dtype=float) for f in features] + [np.ones(len(b))])
            labels = b["_label"].to_numpy()
            for k in range(k_count):
                c = cs[k]
                own = b["_group"].to_numpy() == groups[k] if groups else slice(None)
                x, lab = every[own], labels[own]
                y = np.where(lab == classes[k], 1.0, -1.0)
                z = y * (x @ thetas[k])
                if loss == "logistic":
                    lossv = np.logaddexp(0.0, -z)
                    s = 1.0 / (1.0 + np.exp(z))  # sigma(-z)
                    grad = -(c * (y * s)) @ x
                    wts = c * s * (1.0 - s)
                else:  # squared hinge
                    margin = np.maximum(0.0, 1.0 - z)
                    lossv = margin * margin
                    grad = -(2.0 * c * (y * margin)) @ x
                    wts = 2.0 * c * (margin > 0)
                hess = (x * wts[:, None]).T @ x
                acc[k, 0] += c * lossv.sum()
                acc[k, 1 : 1 + p] += grad
                acc[k, 1 + p :] += hess.ravel()
        yield pd.DataFrame({"k": np.arange(k_count, dtype=np.int32), "v": list(acc)})

    return run


def _evaluate(df: DataFrame, features, thetas, loss, cs, classes, groups):
    k_count, p = thetas.shape
    parts = df.mapInPandas(_partial_stats(features, thetas, loss, cs, classes, groups), "k int, v array<double>")
    out = summed_vectors(parts, k_count, 1 + p + p * p)
    f = out[:, 0] + 0.5 * np.einsum("kp,kp->k", thetas, thetas)
    g = out[:, 1 : 1 + p] + thetas
    h = out[:, 1 + p :].reshape(k_count, p, p) + np.eye(p)[None, :, :]
    return f, g, h


def newton_classifier(
    df: DataFrame,
    features: list[str],
    label: str,
    classes: list,
    c: float | list[float],
    loss: str = "logistic",
    max_iter: int = 100,
    tol: float = 1e-10,
    group: str | None = None,
    groups: list | None = None,
) -> np.ndarray:
    """Weights [w, b] per problem k minimising 0.5(|w|^2 + b^2) + C_k sum loss(y (w.x + b)), y = +1
    for classes[k].

    ``loss`` is "logistic" or "squared_hinge".  The intercept is penalised like the weights.
    ``c`` is one penalty weight for all problems or one per problem (so a sweep over C is one
    set of problems).  With ``group``, problem k sees only the rows whose ``group`` is ``groups[k]``.
    All problems are fitted together: one pass over the rows per Newton step.  Raises an error if
    ``max_iter`` steps do not settle the weights.
    """
    cs = [float(c)] * len(classes) if np.isscalar(c) else [float(v) for v in c]
    if len(cs) != len(classes):
        raise ValueError("one penalty weight per problem is needed")
    data = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).alias("_label"), *([F.col(group).alias("_group")] if group else [])).persist()
    p = len(features) + 1
    thetas = np.zeros((len(classes), p))
    f, g, h = _evaluate(data, features, thetas, loss, cs, classes, groups)
    done = np.zeros(len(classes), dtype=bool)
    try:
        for _ in range(max_iter):
            steps = np.zeros_like(thetas)
            for k in range(len(classes)):
                if not done[k]:
                    steps[k] = -np.linalg.solve(h[k], g[k])
            t = np.ones(len(classes))
            for _ in range(60):  # backtracking line search, all classes evaluated in one pass
                trial = thetas + t[:, None] * steps
                f2, g2, h2 = _evaluate(data, features, trial, loss, cs, classes, groups)
                ok = done | (f2 <= f + 1e-4 * t * np.einsum("kp,kp->k", g, steps)) | (np.abs(f2 - f) <= 1e-15 * np.abs(f))
                if ok.all():
                    break
                t = np.where(ok, t, t * 0.5)
            moved = np.max(np.abs(trial - thetas), axis=1)
            thetas, f, g, h = np.where(done[:, None], thetas, trial), np.where(done, f, f2), np.where(done[:, None], g, g2), np.where(done[:, None, None], h, h2)
            done = done | (moved <= tol * np.maximum(1.0, np.max(np.abs(thetas), axis=1))) | (np.max(np.abs(g), axis=1) <= tol)
            if done.all():
                break
        else:
            raise RuntimeError(f"the weights have not settled after {max_iter} Newton steps")
    finally:
        data.unpersist()
    return thetas


def margin_column(features: list[str], theta: np.ndarray) -> Column:
    """w.x + b as a Column."""
    expr = F.lit(float(theta[-1]))
    for f, w in zip(features, theta[:-1]):
        expr = expr + F.col(f) * F.lit(float(w))
    return expr
