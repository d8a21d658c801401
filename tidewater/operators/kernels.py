"""Exact feature maps of polynomial kernels."""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import factorial, prod, sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F


def polynomial_kernel_columns(features: list[str], degree: int = 3, gamma: float = 1.0) -> list[Column]:
    """Exact feature map of the kernel (gamma x.z)^degree: one column per multiset of ``degree``
    features, sqrt(gamma^degree * multinomial coefficient) * product of the features, so that the
    inner product of two mapped rows equals the kernel value."""
    out = []
    for combo in combinations_with_replacement(range(len(features)), degree):
        counts = [combo.count(j) for j in range(len(features))]
        coef = factorial(degree) / prod(factorial(c) for c in counts)
        term = F.lit(sqrt(gamma**degree * coef))
        for j in combo:
            term = term * F.col(features[j]).cast("double")
        out.append(term.alias("p_" + "_".join(features[j] for j in combo)))
    return out
