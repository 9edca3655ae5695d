"""Approximate jobs against exact answers: each estimate within its stated error."""

import math

import pytest

from tests.compare import data_dir, duck
from tidecast.plans import news as N
from tidecast.plans import studies as S


def _key(v):
    return None if v is None else str(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_links_within_five_percent(spark, scale):
    location = data_dir(scale)
    exact = {(_key(r[0]), _key(r[1])): r[2] for r in duck(location).execute(N.DISTINCT_ARTICLES_SQL).fetchall()}
    got = {(_key(r.source), _key(r.month)): r.approx_articles
           for r in N.distinct_articles_approx(spark, location).collect()}
    assert set(got) == set(exact)
    for key, count in exact.items():
        assert abs(got[key] - count) <= 0.05 * count, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    location = data_dir(scale)
    values = {}
    sql = f"SELECT model_type, sentiment, mape FROM ({S.READ_STUDY_RESULTS_SQL}) WHERE mape IS NOT NULL"
    for model, arm, mape in duck(location).execute(sql).fetchall():
        values.setdefault((model, arm), []).append(mape)
    got = S.mape_quantiles_approx(spark, location).collect()
    assert {(r.model_type, r.sentiment) for r in got} == set(values)
    for r in got:
        ordered = sorted(values[(r.model_type, r.sentiment)])
        n = len(ordered)
        assert r.n == n
        tolerance = max(1.0, 0.01 * n)
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tolerance, (r.model_type, r.sentiment, q)
