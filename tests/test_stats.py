import math

import pytest

from tidewater.functions.distributions import regularized_beta, t_two_sided_p
from tidewater.operators.stats import two_sample_t_test


def _groups(spark):
    rows = [(float(v), True) for v in (1, 2, 3, 4)] + [(float(v), False) for v in (2, 4, 6, 8, 10)]
    return spark.createDataFrame(rows, "r double, flag boolean")


def test_pooled_t_test(spark):
    r = two_sample_t_test(_groups(spark), "r", "flag").collect()[0]
    assert r.n_towns == 4 and r.n_others == 5
    assert r.t_stat == pytest.approx(-2.057807, abs=1e-6)
    assert r.dof == pytest.approx(7.0)
    assert r.p_value == pytest.approx(0.078619, abs=1e-6)
    assert r.lower_group == "university_towns"


def test_welch_t_test(spark):
    r = two_sample_t_test(_groups(spark), "r", "flag", equal_var=False).collect()[0]
    assert r.t_stat == pytest.approx(-2.251436, abs=1e-6)
    assert r.dof == pytest.approx(5.520788, abs=1e-6)
    assert r.p_value == pytest.approx(0.069134, abs=1e-6)


def test_small_groups_give_null(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False), (3.0, False)], "r double, flag boolean")
    r = two_sample_t_test(df, "r", "flag").collect()[0]
    assert r.t_stat is None and r.dof is None and r.p_value is None
    assert r.lower_group == "university_towns"


def test_beta_function_edges():
    assert regularized_beta(0.0, 2, 3) == 0.0
    assert regularized_beta(1.0, 2, 3) == 1.0
    # I_x(1, 1) = x
    assert regularized_beta(0.3, 1.0, 1.0) == pytest.approx(0.3)
    # t = 0 gives p = 1; a huge t gives p close to 0
    assert t_two_sided_p(0.0, 5.0) == pytest.approx(1.0)
    assert t_two_sided_p(50.0, 30.0) < 1e-20
    # one degree of freedom is the Cauchy distribution: p = 1 - 2 atan(t) / pi
    assert t_two_sided_p(1.7, 1.0) == pytest.approx(1 - 2 * math.atan(1.7) / math.pi)
