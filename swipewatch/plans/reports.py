"""Jobs that report on fraud in the payment history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from swipewatch.functions.payments import entry_mode_description
from swipewatch.operators import compromise, sketches, summaries
from swipewatch.operators.bursts import IDLE_MINUTES, summarise_bursts
from swipewatch.operators.cleaning import enrich_transactions
from swipewatch.operators.evaluation import FRAUD_COST_MULTIPLIER
from swipewatch.operators.features import add_first_visit, add_payment_features
from swipewatch.operators.links import find_fraud_groups
from swipewatch.plans.inputs import (
    FEATURED_SQL,
    LABELLED_SQL,
    load_history,
    load_labelled,
)
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table

SCREENED_FEATURES = (
    "amount_binned",
    "transaction_hour",
    "mcc",
    "merchant_country",
    "merchant_zip3_country",
)

_COUNTS_SQL = "count(*) AS n_transactions, count(reported_time) AS n_frauds"
_FRAUD_AMOUNT_SQL = (
    "coalesce(sum(transaction_amount) FILTER (is_fraud = 1), 0) AS fraud_amount"
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history in one row: class counts, fraud rate, total amount, fraud loss and time range."""
    return summaries.overview(load_labelled(spark, data_dir))


DATASET_SUMMARY_SQL = f"""
WITH {LABELLED_SQL}
SELECT count(*) AS n_transactions, count(*) FILTER (is_fraud = 0) AS n_legitimate,
    count(reported_time) AS n_frauds, avg(is_fraud) AS fraud_rate,
    coalesce(sum(transaction_amount), 0) AS total_amount, {_FRAUD_AMOUNT_SQL},
    min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM labelled
"""


def fraud_breakdown(
    spark: SparkSession, data_dir: str, multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Compare legitimate and fraudulent payments by count, share and amount, and estimate the total fraud cost."""
    return summaries.class_breakdown(load_labelled(spark, data_dir), multiplier)


FRAUD_BREAKDOWN_SQL = f"""
WITH {LABELLED_SQL}
SELECT is_fraud, count(event_id) AS n_transactions,
    coalesce(count(event_id) / nullif((SELECT count(*) FROM labelled), 0), 0) AS "share",
    coalesce(sum(transaction_amount), 0) AS total_amount, 5 * is_fraud * total_amount AS fraud_cost
FROM (VALUES (0), (1)) classes(is_fraud) LEFT JOIN labelled USING (is_fraud)
GROUP BY is_fraud
"""


def channel_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud rate and loss by payment channel and whether the merchant is new to the account."""
    channel = coalesce(entry_mode_description(), lit("unlisted")).alias("channel")
    return summaries.aggregate_fraud_loss(
        add_first_visit(load_labelled(spark, data_dir)), channel, "is_new_merchant"
    )


CHANNEL_FRAUD_LOSS_SQL = f"""
WITH {FEATURED_SQL}
SELECT coalesce(pos_entry_mode_description, 'unlisted') AS channel, is_new_merchant, {_COUNTS_SQL},
    avg(is_fraud) AS fraud_rate, {_FRAUD_AMOUNT_SQL}
FROM featured GROUP BY ALL
"""


def feature_fraud_lift(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SCREENED_FEATURES
) -> DataFrame:
    """Screen candidate features by computing each value's lift over the overall fraud rate."""
    return summaries.compute_fraud_lift(
        add_payment_features(enrich_transactions(load_labelled(spark, data_dir))),
        features,
    )


_SCREENED_COLUMNS_SQL = ", ".join(
    f"coalesce({name}::VARCHAR, '(null)') AS {name}" for name in SCREENED_FEATURES
)

FEATURE_FRAUD_LIFT_SQL = f"""
WITH {FEATURED_SQL}
SELECT feature, feature_value, {_COUNTS_SQL}, avg(is_fraud) AS fraud_rate,
    avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM labelled) AS lift
FROM (SELECT is_fraud, reported_time, {_SCREENED_COLUMNS_SQL} FROM featured)
    UNPIVOT (feature_value FOR feature IN ({", ".join(SCREENED_FEATURES)}))
GROUP BY feature, feature_value
"""


def top_fraud_merchants(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the merchants with the greatest fraud loss in each month."""
    return summaries.rank_merchants_by_fraud(load_labelled(spark, data_dir), top)


TOP_FRAUD_MERCHANTS_SQL = f"""
WITH {LABELLED_SQL},
totals AS (
    SELECT date_trunc('month', transaction_time)::DATE AS month_start, merchant_id, {_COUNTS_SQL},
        count(DISTINCT account_number) FILTER (is_fraud = 1) AS n_victims, {_FRAUD_AMOUNT_SQL},
        avg(is_fraud) AS risk_score
    FROM labelled GROUP BY 1, 2 HAVING n_frauds > 0
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY round(fraud_amount, 2) DESC, merchant_id)::INT
        AS loss_rank,
    * EXCLUDE (month_start)
FROM totals QUALIFY loss_rank <= 10
"""


def entity_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and monthly payment and fraud totals by account, by merchant and overall."""
    return summaries.entity_totals(load_labelled(spark, data_dir))


ENTITY_ROLLUPS_SQL = f"""
WITH {LABELLED_SQL},
entities AS (
    SELECT *, unnest(['account', 'merchant', 'all']) AS entity_type,
        unnest([account_number, merchant_id, 'all']) AS entity_id
    FROM labelled
)
SELECT entity_type, entity_id, grain, date_trunc(grain, transaction_time)::DATE AS period_start,
    {_COUNTS_SQL}, sum(transaction_amount) AS total_amount, {_FRAUD_AMOUNT_SQL}
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM entities)
GROUP BY ALL
"""


def approx_distinct_counterparties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of accounts per merchant and merchants per account, monthly and overall.

    Saves ``monthly_counterparties``, the sketches that are merged to produce the overall estimates.
    """
    monthly_sketches = sketches.monthly_counterparty_sketches(
        load_history(spark, data_dir)
    )
    return sketches.estimate_distinct_counterparties(
        Store(spark, output_dir).save("monthly_counterparties", monthly_sketches)
    )


def fraud_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the account-merchant fraud graph, so related cases can be investigated together."""
    return find_fraud_groups(load_labelled(spark, data_dir))


FRAUD_LINK_GROUPS_SQL = f"""
WITH RECURSIVE {LABELLED_SQL},
frauds AS (SELECT 'a' || account_number AS account, 'm' || merchant_id AS merchant FROM labelled WHERE is_fraud = 1),
links AS (SELECT account AS node, merchant AS other FROM frauds UNION SELECT merchant, account FROM frauds),
reached(node, origin) AS (
    SELECT account, account FROM frauds UNION SELECT other, origin FROM reached JOIN links USING (node)
),
members AS (
    SELECT node, min(origin) AS root, (SELECT count(*) FROM frauds WHERE account = node) AS n_frauds
    FROM reached GROUP BY node
)
SELECT CASE node[1] WHEN 'a' THEN 'account' ELSE 'merchant' END AS entity_type, node[2:] AS entity_id,
    root[2:] AS group_id, count(*) FILTER (node[1] = 'a') OVER whole AS group_accounts,
    count(*) FILTER (node[1] = 'm') OVER whole AS group_merchants,
    (sum(n_frauds) OVER whole)::BIGINT AS group_frauds
FROM members WINDOW whole AS (PARTITION BY root)
"""


def common_points_of_purchase(
    spark: SparkSession,
    data_dir: str,
    days: int = compromise.EXPOSURE_PERIOD.days,
    min_victims: int = compromise.MIN_VICTIMS,
    min_z_score: float = compromise.MIN_Z_SCORE,
) -> DataFrame:
    """Flag merchant-months where unusually many victims transacted in the ``days`` before their first fraud."""
    onsets = materialize(compromise.get_fraud_onsets(load_labelled(spark, data_dir)))
    payments = read_table(spark, data_dir, "card_transactions")
    return compromise.compute_victim_concentration(
        payments, onsets, timedelta(days=days), min_victims, min_z_score
    )


COMMON_POINTS_OF_PURCHASE_SQL = f"""
WITH {LABELLED_SQL},
counted AS (
    SELECT *, min(transaction_time) FILTER (is_fraud = 1) OVER (PARTITION BY account_number) AS onset
    FROM labelled QUALIFY onset IS NULL OR transaction_time < onset
),
visited AS (
    SELECT merchant_id, date_trunc('month', transaction_time)::DATE AS month_start,
        count(DISTINCT account_number) AS n_accounts,
        count(DISTINCT account_number) FILTER (transaction_time >= onset - INTERVAL 720 HOURS) AS n_victims
    FROM counted GROUP BY ALL
),
rated AS (
    SELECT *, sum(n_victims) OVER period / sum(n_accounts) OVER period AS rate
    FROM visited WINDOW period AS (PARTITION BY month_start)
)
SELECT merchant_id, month_start, n_accounts, n_victims, n_accounts * rate AS expected_victims,
    CASE WHEN rate = 1 THEN 0 ELSE (n_victims - expected_victims) / sqrt(expected_victims * (1 - rate)) END AS z_score,
    n_victims >= 3 AND round(z_score, 6) > 3 AS is_suspect
FROM rated WHERE n_victims > 0
"""


def account_bursts(
    spark: SparkSession, data_dir: str, idle_minutes: float = IDLE_MINUTES
) -> DataFrame:
    """Sessionize each account's payments into bursts by inactivity gap, with counts, spend and fraud per burst.

    A gap of exactly ``idle_minutes`` does not start a new burst, and bursts have no maximum length.
    """
    return summarise_bursts(
        load_labelled(spark, data_dir), timedelta(minutes=idle_minutes)
    )


ACCOUNT_BURSTS_SQL = f"""
WITH {LABELLED_SQL},
gaps AS (
    SELECT *, coalesce(transaction_time > lag(transaction_time) OVER timeline + INTERVAL 30 MINUTES, true) AS opens
    FROM labelled WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_time, event_id)
)
SELECT account_number, burst_no, min(transaction_time) AS start_time, max(transaction_time) AS end_time,
    count(*) AS n_transactions, sum(is_fraud)::BIGINT AS n_frauds, count(DISTINCT merchant_id) AS n_merchants,
    sum(transaction_amount) AS total_amount, coalesce(sum(transaction_amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_number ORDER BY transaction_time) AS burst_no FROM gaps
)
GROUP BY account_number, burst_no
"""
