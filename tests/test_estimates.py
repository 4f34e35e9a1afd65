"""Compare approximate aggregations on the sample data against exact results."""

from tests.helpers import assert_is_quantile, collect_dicts
from wearily.operators.estimates import DELAY_QUANTILES, HEART_RATE_QUANTILES
from wearily.plans import monitoring, monitoring_sql


def fetch_by_key(relation):
    return {row[:2]: row[2:] for row in relation.fetchall()}


def test_active_wearers_are_within_five_percent(spark, data_dir, duck):
    exact = fetch_by_key(duck.sql(monitoring_sql.EXACT_ACTIVE_WEARERS))
    rows = collect_dicts(monitoring.approx_active_wearers(spark, data_dir))
    assert sorted((row["metric"], row["day"]) for row in rows) == sorted(exact)
    for row in rows:
        estimates = row["wearers"], row["wearers_10d"]
        for estimate, exact_count in zip(estimates, exact[row["metric"], row["day"]]):
            assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_arrival_delay_quantiles_are_close_in_rank(spark, data_dir, duck):
    exact = fetch_by_key(duck.sql(monitoring_sql.ALL_ARRIVAL_DELAYS))
    rows = collect_dicts(monitoring.approx_arrival_delays(spark, data_dir))
    assert sorted((row["metric"], row["week_start"]) for row in rows) == sorted(exact)
    for row in rows:
        (delays,) = exact[row["metric"], row["week_start"]]
        assert (row["n_samples"], row["max_delay"]) == (len(delays), max(delays))
        for name, quantile in DELAY_QUANTILES.items():
            assert_is_quantile(row[name], delays, quantile, 0.002)


def test_heart_rate_quantiles_are_exact(spark, data_dir, duck):
    exact = fetch_by_key(duck.sql(monitoring_sql.ALL_HEART_RATES))
    rows = collect_dicts(monitoring.approx_heart_rate_ranges(spark, data_dir))
    assert sorted((row["age_band"], row["hour_of_day"]) for row in rows) == sorted(
        exact
    )
    for row in rows:
        (heart_rates,) = exact[row["age_band"], row["hour_of_day"]]
        assert row["n_samples"] == len(heart_rates)
        for name, quantile in HEART_RATE_QUANTILES.items():
            assert_is_quantile(row[name], heart_rates, quantile, 1e-12)
