import pytest

from pricelens.plans import feed, star


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [star.market_metrics, star.price_above_floor, star.dim_product, feed.message_route,
                                 feed.offers_normalize, star.deals_heatmap])
def test_no_python_and_no_window_in_hot_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan


def test_monthly_minimum_is_broadcast_not_shuffled_with_the_fact(spark, sf0001):
    plan = _plan(star.fact(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "HashAggregate(keys=[product_key" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = star.price_above_floor(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "raw_data" not in plan


@pytest.mark.parametrize("job", [star.price_leaderboard, star.golden_hour_heatmap, star.dq_positive_price])
def test_reports_without_deals_need_no_monthly_minimum(spark, sf0001, job):
    assert "month_min_price" not in _plan(job(spark, sf0001))
