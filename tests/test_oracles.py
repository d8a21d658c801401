import duckdb
import pytest

from duck_tables import duck_views
from tidewater.plans import  housing


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-12)
    return a == b


@pytest.mark.parametrize("job,sql", [
    (housing.university_town_price_test, housing.PRICE_RATIO_POOLED_T_SQL),
    (housing.price_ratio_welch_test, housing.PRICE_RATIO_WELCH_T_SQL),
], ids=["pooled", "welch"])
def test_t_statistics_match_reference_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    con = duck_views(duckdb.connect(), root, ["home_values", "state_codes", "town_lines", "gdp_sheet_lines"])
    want = con.sql(sql).fetchall()[0]
    got = job(spark, root).collect()[0]
    for a, b in zip(tuple(got)[:6], want):
        assert _close(a, b) if isinstance(a, float) else a == b
    assert 0.0 <= got.p_value <= 1.0


def test_state_t_statistics_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck_views(duckdb.connect(), root, ["home_values", "state_codes", "town_lines", "gdp_sheet_lines"])
    want = {r[0]: r for r in con.sql(housing.PRICE_RATIO_STATE_T_SQL).fetchall()}
    got = {r.state: r for r in housing.price_ratio_state_tests(spark, root).collect()}
    assert set(got) == set(want)
    for state, r in got.items():
        for a, b in zip(tuple(r)[:7], want[state]):
            assert (a is None and b is None) or (_close(a, b) if isinstance(a, float) else a == b), (state, a, b)
