"""Each job with a SQL statement of its result gives the same rows as DuckDB running that statement.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from tablelens.plans import (
    accounts,
    app,
    balances,
    cards,
    cash,
    categories,
    customers,
    loans,
    merchants,
    retail,
    statements,
)
from tablelens.plans.oracles import ORACLE_SQL
from tests.conftest import duck_for
from tests.frames import assert_same_rows

JOBS = {
    "column_info_card_txns": cards.column_info_card_txns,
    "describe_amount_by_channel": cards.describe_amount_by_channel,
    "describe_categorical_txns": cards.describe_categorical_txns,
    "currency_value_counts": cards.currency_value_counts,
    "distinct_merchants_per_account": cards.distinct_merchants_per_account,
    "txn_derived_columns": cards.txn_derived_columns,
    "txn_calendar_parts": cards.txn_calendar_parts,
    "amount_arithmetic": cards.amount_arithmetic,
    "extract_order_numbers": cards.extract_order_numbers,
    "non_rub_transactions": cards.non_rub_transactions,
    "sample_card_txns": cards.sample_card_txns,
    "txns_sorted_by_amount": cards.txns_sorted_by_amount,
    "txn_page_by_time": cards.txn_page_by_time,
    "gap_since_previous_txn": cards.gap_since_previous_txn,
    "hourly_txn_counts": cards.hourly_txn_counts,
    "status_by_channel_shares": cards.status_by_channel_shares,
    "channel_month_pivot": cards.channel_month_pivot,
    "amount_cashback_grid": cards.amount_cashback_grid,
    "amount_histogram_by_channel": cards.amount_histogram_by_channel,
    "amount_decile_bins": cards.amount_decile_bins,
    "description_tag_counts": cards.description_tag_counts,
    "clean_card_txns": cards.clean_card_txns,
    "amount_density": cards.amount_density,
    "amount_violin_by_channel": cards.amount_violin_by_channel,
    "amount_ecdf": cards.amount_ecdf,
    "amount_outlier_rows": cards.amount_outlier_rows,
    "global_amount_rank": cards.global_amount_rank,
    "running_total_all_purchases": cards.running_total_all_purchases,
    "running_spend_per_account": cards.running_spend_per_account,
    "rolling_5_purchase_mean": cards.rolling_5_purchase_mean,
    "rolling_7day_spend": cards.rolling_7day_spend,
    "share_of_account_month": cards.share_of_account_month,
    "largest_purchase_per_account": cards.largest_purchase_per_account,
    "busy_merchant_purchases": cards.busy_merchant_purchases,
    "amount_stats_by_mcc": cards.amount_stats_by_mcc,
    "merchant_mcc_mismatch": cards.merchant_mcc_mismatch,
    "late_booking_share_by_month": cards.late_booking_share_by_month,
    "amount_box_by_category": merchants.amount_box_by_category,
    "merchant_category_report": merchants.merchant_category_report,
    "merchant_rank_in_category": merchants.merchant_rank_in_category,
    "spend_composition_top_categories": merchants.spend_composition_top_categories,
    "top_merchants_per_city": merchants.top_merchants_per_city,
    "normalize_merchant_names": merchants.normalize_merchant_names,
    "parse_income_text": accounts.parse_income_text,
    "recode_account_codes": accounts.recode_account_codes,
    "segment_indicators": accounts.segment_indicators,
    "accounts_without_txns": accounts.accounts_without_txns,
    "orphan_txns": accounts.orphan_txns,
    "txn_account_match": accounts.txn_account_match,
    "account_activity_summary": accounts.account_activity_summary,
    "monthly_segment_spend_share": accounts.monthly_segment_spend_share,
    "branch_monthly_dashboard": accounts.branch_monthly_dashboard,
    "branch_spend_hierarchy": accounts.branch_spend_hierarchy,
    "profile_accounts": accounts.profile_accounts,
    "latest_balance_per_day": balances.latest_balance_per_day,
    "forward_fill_balances": balances.forward_fill_balances,
    "balance_change": balances.balance_change,
    "daily_balance_series": balances.daily_balance_series,
    "write_balances_by_month": balances.write_balances_by_month,
    "complete_loan_applications": loans.complete_loan_applications,
    "fill_income_by_channel": loans.fill_income_by_channel,
    "loan_numeric_columns": loans.loan_numeric_columns,
    "melt_loan_measures": loans.melt_loan_measures,
    "loan_measure_correlation": loans.loan_measure_correlation,
    "loan_amount_by_purpose": loans.loan_amount_by_purpose,
    "income_amount_trendline": loans.income_amount_trendline,
    "scatter_points_by_decision": loans.scatter_points_by_decision,
    "weekly_loan_decisions": loans.weekly_loan_decisions,
    "loan_age_band_profile": loans.loan_age_band_profile,
    "loan_pair_grid": loans.loan_pair_grid,
    "ingest_statement_csv": statements.ingest_statement_csv,
    "flag_repeated_statement_lines": statements.flag_repeated_statement_lines,
    "statement_monthly_totals": statements.statement_monthly_totals,
    "combined_account_ledger": statements.combined_account_ledger,
    "segment_monthly_revenue": retail.segment_monthly_revenue,
    "ingest_app_events_json": app.ingest_app_events_json,
    "app_transfer_funnel_daily": app.app_transfer_funnel_daily,
    "daily_active_app_accounts": app.daily_active_app_accounts,
    "app_session_lengths": app.app_session_lengths,
    "app_last_seen": app.app_last_seen,
    "active_customers_trend": customers.active_customers_trend,
    "category_affinity": categories.category_affinity,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "customer_timeline": customers.customer_timeline,
    "daily_spend_anomalies": categories.daily_spend_anomalies,
    "loan_applicant_snapshot": loans.loan_applicant_snapshot,
    "monthly_category_stack": categories.monthly_category_stack,
    "purchase_cohort_retention": customers.purchase_cohort_retention,
    "region_segment_mean_purchase": customers.region_segment_mean_purchase,
    "spend_concentration_curve": customers.spend_concentration_curve,
    "statement_card_overlap": statements.statement_card_overlap,
    "account_attribute_mix": accounts.account_attribute_mix,
    "customer_pair_grid_by_segment": customers.customer_pair_grid_by_segment,
    "loan_measures_by_decision": loans.loan_measures_by_decision,
    "monthly_balance_bridge": cash.monthly_balance_bridge,
    "monthly_cash_flow": cash.monthly_cash_flow,
    "overdraft_episodes": cash.overdraft_episodes,
    "refund_origins": cash.refund_origins,
}

# Key columns that identify a row of each result, for stable sorting.
KEYS = {
    "txn_account_match": ["txn_id", "account_id"],
    "combined_account_ledger": ["source", "txn_id", "account_id", "op_ts"],
    "sample_card_txns": ["txn_id"],
}

# Jobs whose statement needs more tolerance: a kernel sum over many terms.
RTOL = {"amount_density": 1e-6, "amount_violin_by_channel": 1e-6}


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    if name == "segment_monthly_revenue" and folder_name == "odd":
        pytest.skip("order tables are checked at sf0.01")
    con = duck_for(folder)
    expected = con.execute(ORACLE_SQL[name]).df()
    actual = JOBS[name](spark, folder).toPandas()
    assert_same_rows(actual, expected, key=KEYS.get(name), rtol=RTOL.get(name, 1e-6))
