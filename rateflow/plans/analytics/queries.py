"""Entry points for running the rate analytics against a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.plans.analytics import (
    anomalies,
    estimates,
    gaps,
    market,
    periods,
    regimes,
    trends,
)
from rateflow.plans.history.current import get_valid_daily_rates
from rateflow.sources.catalog import Catalog


def _load_valid_days(spark: SparkSession, folder: str) -> DataFrame:
    return get_valid_daily_rates(Catalog(spark, folder)["rate_history"])


def daily_rates_forward_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill gaps in each series with the last valid rate."""
    return gaps.forward_fill(_load_valid_days(spark, folder))


def missing_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """List the gaps in each series and the number of full weeks they remove from the weekly comparison."""
    return gaps.find_gap_ranges(_load_valid_days(spark, folder))


def rate_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rates that deviate by more than 10% from the median of the previous seven days."""
    return anomalies.detect_spikes(_load_valid_days(spark, folder))


def frozen_rate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more consecutive days at an identical rate, distinguishing stale feeds from pegs."""
    return anomalies.detect_constant_rate_runs(_load_valid_days(spark, folder))


def rate_regime_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect persistent regime changes in each series: devaluations, peg changes and volatility shifts."""
    return regimes.detect_regime_changes(_load_valid_days(spark, folder))


def period_rate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each series by week, month, quarter and year."""
    return periods.summarise_periods(_load_valid_days(spark, folder))


def top_weekly_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three pairs with the largest absolute percent change per feed and week."""
    return periods.find_top_movers(_load_valid_days(spark, folder))


def slope_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive weeks in which a series trended in the same direction."""
    return periods.find_weekly_streaks(_load_valid_days(spark, folder))


def rolling_rate_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean and volatility of each series over the trailing 30 days."""
    return trends.compute_rolling_statistics(_load_valid_days(spark, folder))


def smoothed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exponentially smoothed trend line for each series."""
    return trends.apply_exponential_smoothing(_load_valid_days(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown of each series and its recovery."""
    return trends.compute_max_drawdown(_load_valid_days(spark, folder))


def feed_consensus_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the consensus rate per pair and day, and count the feeds that deviate from it by more than 1%."""
    return market.compute_consensus(Catalog(spark, folder)["rate_history"])


def cross_rates_in_mxn(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the MXN cross rate for every other listed currency."""
    catalog = Catalog(spark, folder)
    return market.compute_cross_rates(
        catalog["rate_history"], catalog["currency_pairs"]
    )


def convert_event_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert event amounts from USD to MXN at the latest market rate before the event date."""
    catalog = Catalog(spark, folder)
    return market.convert_to_pesos(catalog["events"], catalog["rate_history"])


def pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily rate changes for the listed currencies."""
    catalog = Catalog(spark, folder)
    return market.compute_correlations(
        market.filter_listed_pairs(catalog["rate_history"], catalog["currency_pairs"])
    )


def linked_currency_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group highly correlated currencies into blocs."""
    return market.find_currency_blocs(
        pair_correlation(spark, folder), Catalog(spark, folder)["currency_pairs"]
    )


def daily_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily percent changes for each pair."""
    return estimates.change_quantiles(_load_valid_days(spark, folder))


def load_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of quote arrival delay per provider and month."""
    catalog = Catalog(spark, folder)
    return estimates.delay_quantiles(catalog["rate_history"], catalog["rate_feeds"])


def pair_coverage_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many feeds and feed-days cover each pair by month, by year and overall."""
    return estimates.coverage_estimates(Catalog(spark, folder)["rate_history"])
