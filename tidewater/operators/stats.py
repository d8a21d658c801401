"""Two-sample t-tests as one Spark aggregate per group.

Each side needs only its count, mean and sample variance, which Spark aggregates partially on
every partition, so a group holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import t_test_p_value


def two_sample_t_test(
    df: DataFrame,
    value: str,
    flag: str,
    keys: list[str] | tuple = (),
    equal_var: bool = True,
    names: tuple[str, str] = ("towns", "others"),
    lower_labels: tuple[str, str] = ("university_towns", "other_towns"),
) -> DataFrame:
    """Compare ``value`` between rows with ``flag`` true (first group) and false (second group).

    Returns per key: n_*, mean_*, t_stat, dof, p_value (two-sided) and lower_group, the label of
    the group with the lower mean (null on equal means).  Pooled variance by default; Welch's
    test with ``equal_var=False``.  With fewer than 2 rows in a group the test values are null.
    """
    a, b = names
    v = F.col(value)
    f = F.col(flag)
    stats = df.groupBy(*keys).agg(
        F.count(F.when(f, v)).alias(f"n_{a}"),
        F.count(F.when(~f, v)).alias(f"n_{b}"),
        F.avg(F.when(f, v)).alias(f"mean_{a}"),
        F.avg(F.when(~f, v)).alias(f"mean_{b}"),
        F.var_samp(F.when(f, v)).alias("_va"),
        F.var_samp(F.when(~f, v)).alias("_vb"),
    )
    na, nb = F.col(f"n_{a}").cast("double"), F.col(f"n_{b}").cast("double")
    ma, mb = F.col(f"mean_{a}"), F.col(f"mean_{b}")
    va, vb = F.col("_va"), F.col("_vb")
    enough = (F.col(f"n_{a}") >= 2) & (F.col(f"n_{b}") >= 2)
    if equal_var:
        pooled = F.try_divide((na - 1) * va + (nb - 1) * vb, na + nb - 2)
        se = F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb))
        dof = na + nb - 2
    else:
        qa, qb = va / na, vb / nb
        se = F.sqrt(qa + qb)
        dof = F.try_divide((qa + qb) * (qa + qb), qa * qa / (na - 1) + qb * qb / (nb - 1))
    t = F.when(enough, F.try_divide(ma - mb, se))
    out = stats.withColumn("t_stat", t).withColumn("dof", F.when(enough, dof.cast("double")))
    out = out.withColumn("p_value", t_test_p_value(F.col("t_stat"), F.col("dof")))
    lower = F.when(ma < mb, F.lit(lower_labels[0])).when(ma > mb, F.lit(lower_labels[1]))
    return out.withColumn("lower_group", lower).drop("_va", "_vb")
