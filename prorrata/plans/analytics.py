"""Jobs that analyse cash flow, payment behaviour and costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prorrata.analytics import cash, costs, dollars, exposure, payers, sketches
from prorrata.functions.calendar import date_to_month_index
from prorrata.plans.outputs import open_output_store
from prorrata.sources.books import Books
from prorrata.sources.files import PAYMENT_FILES
from prorrata.sources.scratch import keeps_only_result


def weekly_cash_by_consortium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each building's weekly cash inflows and outflows."""
    return cash.weekly_cash(Books.open(spark, data_dir))


def collection_by_type_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each building's monthly collections by type, in proportion to its charges."""
    return cash.prorated_collections(Books.open(spark, data_dir))


def consortium_cash_position(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 9, 1),
) -> DataFrame:
    """Compute each building's monthly cash position and twelve-month collection rate."""
    first_index = date_to_month_index(first_month)
    last_index = date_to_month_index(last_month)
    return cash.cash_position(Books.open(spark, data_dir), first_index, last_index)


def collection_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts collected on time, between due dates and late, per building and month."""
    return cash.punctuality(Books.open(spark, data_dir))


def payment_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's minimum, maximum, mean and median interval between payment dates."""
    return payers.payment_rhythm(Books.open(spark, data_dir))


def unpaid_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a unit paid nothing."""
    return payers.unpaid_streaks(Books.open(spark, data_dir))


def payment_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units' monthly transitions between fully paid, partially paid and unpaid states."""
    return payers.state_transitions(Books.open(spark, data_dir))


def holder_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all holders by outstanding debt, with their cumulative share of the total."""
    return exposure.holder_exposure(Books.open(spark, data_dir))


def shortfall_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops, via shared holders, from each building to one with a collection shortfall."""
    return exposure.hops_to_shortfall(Books.open(spark, data_dir))


def payments_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to dollars at the exchange rate in effect on its date."""
    return dollars.payments_in_dollars(Books.open(spark, data_dir))


def late_payment_dollar_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's annual dollar loss from late payments."""
    return dollars.late_payment_loss(Books.open(spark, data_dir))


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of each extraordinary work paid in installments."""
    return costs.installment_plans(Books.open(spark, data_dir))


def charge_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index for each charge category."""
    return costs.price_index(Books.open(spark, data_dir))


def charge_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly charges far above their building's recent baseline."""
    return costs.charge_spikes(Books.open(spark, data_dir))


def expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual expenses by building and category, with all subtotals."""
    return costs.expense_rollup(Books.open(spark, data_dir))


def peer_cost_ranking(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Rank each building's cost per unit in each category against buildings of similar size."""
    return costs.peer_cost_ranking(Books.open(spark, data_dir), year)


def approx_paying_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches of paying units and estimate distinct counts for longer periods."""
    monthly = sketches.monthly_unit_sketches(Books.open(spark, data_dir))
    return sketches.paying_units(
        open_output_store(spark, output_dir).save("unit_sketches", monthly)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of payment amount and posting delay in days."""
    return sketches.payment_quantiles(Books.open(spark, data_dir))


@keeps_only_result
def approx_frequent_accounts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Find bank accounts with a disproportionate share of payment lines (heavy hitters)."""
    return sketches.frequent_accounts(
        PAYMENT_FILES.read(Books.open(spark, data_dir), path)
    )
