"""Customer jobs with an exact statement equal it on generated and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from tillflow.plans import customers
from tillflow.plans import customers_sql as S


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_retention_matches_sql(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = customers.cohort_retention(spark, data_dir)
    cols, expected = duck(S.COHORT_RETENTION_SQL, data_dir)
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period_comparison_matches_sql(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = customers.period_comparison(spark, data_dir)
    cols, expected = duck(S.PERIOD_COMPARISON_SQL, data_dir)
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_forecast_matches_sql(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = customers.revenue_forecast(spark, data_dir)
    cols, expected = duck(S.REVENUE_FORECAST_SQL, data_dir)
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_recommendations_match_sql(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    got = {(r.user_id, r.category): r.score for r in customers.category_recommendations(spark, data_dir).collect()}
    _, expected = duck(S.CATEGORY_RECOMMENDATIONS_SQL, data_dir)
    assert got == pytest.approx({(user, category): score for user, category, score in expected}, abs=1e-12)
