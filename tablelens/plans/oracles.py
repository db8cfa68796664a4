"""SQL statements of what the jobs return, collected by job name.

Each statement is written in DuckDB's dialect over views named like the
tables, and lives beside its job as a module constant; this module only
gathers them, so a test can run a job and its statement on the same data
with two independent engines.
"""

from __future__ import annotations

from tablelens.plans import accounts, app, balances, cards, cash, categories, customers, loans, merchants, retail, statements

ORACLE_SQL: dict[str, str] = {
    # card transactions
    "column_info_card_txns": cards.COLUMN_INFO_CARD_TXNS_SQL,
    "describe_amount_by_channel": cards.DESCRIBE_AMOUNT_BY_CHANNEL_SQL,
    "describe_categorical_txns": cards.DESCRIBE_CATEGORICAL_TXNS_SQL,
    "currency_value_counts": cards.CURRENCY_VALUE_COUNTS_SQL,
    "distinct_merchants_per_account": cards.DISTINCT_MERCHANTS_PER_ACCOUNT_SQL,
    "txn_derived_columns": cards.TXN_DERIVED_COLUMNS_SQL,
    "txn_calendar_parts": cards.TXN_CALENDAR_PARTS_SQL,
    "amount_arithmetic": cards.AMOUNT_ARITHMETIC_SQL,
    "extract_order_numbers": cards.EXTRACT_ORDER_NUMBERS_SQL,
    "non_rub_transactions": cards.NON_RUB_TRANSACTIONS_SQL,
    "sample_card_txns": cards.SAMPLE_CARD_TXNS_SQL,
    "txns_sorted_by_amount": cards.TXNS_SORTED_BY_AMOUNT_SQL,
    "txn_page_by_time": cards.TXN_PAGE_BY_TIME_SQL,
    "gap_since_previous_txn": cards.GAP_SINCE_PREVIOUS_TXN_SQL,
    "hourly_txn_counts": cards.HOURLY_TXN_COUNTS_SQL,
    "status_by_channel_shares": cards.STATUS_BY_CHANNEL_SHARES_SQL,
    "channel_month_pivot": cards.CHANNEL_MONTH_PIVOT_SQL,
    "amount_cashback_grid": cards.AMOUNT_CASHBACK_GRID_SQL,
    "amount_histogram_by_channel": cards.AMOUNT_HISTOGRAM_BY_CHANNEL_SQL,
    "amount_decile_bins": cards.AMOUNT_DECILE_BINS_SQL,
    "description_tag_counts": cards.DESCRIPTION_TAG_COUNTS_SQL,
    "clean_card_txns": cards.CLEAN_CARD_TXNS_SQL,
    "amount_density": cards.AMOUNT_DENSITY_SQL,
    "amount_violin_by_channel": cards.AMOUNT_VIOLIN_BY_CHANNEL_SQL,
    "amount_ecdf": cards.AMOUNT_ECDF_SQL,
    "amount_outlier_rows": cards.AMOUNT_OUTLIER_ROWS_SQL,
    "global_amount_rank": cards.GLOBAL_AMOUNT_RANK_SQL,
    "running_total_all_purchases": cards.RUNNING_TOTAL_ALL_PURCHASES_SQL,
    "running_spend_per_account": cards.RUNNING_SPEND_PER_ACCOUNT_SQL,
    "rolling_5_purchase_mean": cards.ROLLING_5_PURCHASE_MEAN_SQL,
    "rolling_7day_spend": cards.ROLLING_7DAY_SPEND_SQL,
    "share_of_account_month": cards.SHARE_OF_ACCOUNT_MONTH_SQL,
    "largest_purchase_per_account": cards.LARGEST_PURCHASE_PER_ACCOUNT_SQL,
    "busy_merchant_purchases": cards.BUSY_MERCHANT_PURCHASES_SQL,
    "amount_stats_by_mcc": cards.AMOUNT_STATS_BY_MCC_SQL,
    "merchant_mcc_mismatch": cards.MERCHANT_MCC_MISMATCH_SQL,
    "late_booking_share_by_month": cards.LATE_BOOKING_SHARE_BY_MONTH_SQL,
    # merchants
    "amount_box_by_category": merchants.AMOUNT_BOX_BY_CATEGORY_SQL,
    "merchant_category_report": merchants.MERCHANT_CATEGORY_REPORT_SQL,
    "merchant_rank_in_category": merchants.MERCHANT_RANK_IN_CATEGORY_SQL,
    "spend_composition_top_categories": merchants.SPEND_COMPOSITION_TOP_CATEGORIES_SQL,
    "top_merchants_per_city": merchants.TOP_MERCHANTS_PER_CITY_SQL,
    "normalize_merchant_names": merchants.NORMALIZE_MERCHANT_NAMES_SQL,
    # accounts
    "parse_income_text": accounts.PARSE_INCOME_TEXT_SQL,
    "recode_account_codes": accounts.RECODE_ACCOUNT_CODES_SQL,
    "segment_indicators": accounts.SEGMENT_INDICATORS_SQL,
    "accounts_without_txns": accounts.ACCOUNTS_WITHOUT_TXNS_SQL,
    "orphan_txns": accounts.ORPHAN_TXNS_SQL,
    "txn_account_match": accounts.TXN_ACCOUNT_MATCH_SQL,
    "account_activity_summary": accounts.ACCOUNT_ACTIVITY_SUMMARY_SQL,
    "monthly_segment_spend_share": accounts.MONTHLY_SEGMENT_SPEND_SHARE_SQL,
    "branch_monthly_dashboard": accounts.BRANCH_MONTHLY_DASHBOARD_SQL,
    "branch_spend_hierarchy": accounts.BRANCH_SPEND_HIERARCHY_SQL,
    "profile_accounts": accounts.PROFILE_ACCOUNTS_SQL,
    # balances
    "latest_balance_per_day": balances.LATEST_BALANCE_PER_DAY_SQL,
    "forward_fill_balances": balances.FORWARD_FILL_BALANCES_SQL,
    "balance_change": balances.BALANCE_CHANGE_SQL,
    "daily_balance_series": balances.DAILY_BALANCE_SERIES_SQL,
    "write_balances_by_month": balances.WRITE_BALANCES_BY_MONTH_SQL,
    # loans
    "complete_loan_applications": loans.COMPLETE_LOAN_APPLICATIONS_SQL,
    "fill_income_by_channel": loans.FILL_INCOME_BY_CHANNEL_SQL,
    "loan_numeric_columns": loans.LOAN_NUMERIC_COLUMNS_SQL,
    "melt_loan_measures": loans.MELT_LOAN_MEASURES_SQL,
    "loan_measure_correlation": loans.LOAN_MEASURE_CORRELATION_SQL,
    "loan_amount_by_purpose": loans.LOAN_AMOUNT_BY_PURPOSE_SQL,
    "income_amount_trendline": loans.INCOME_AMOUNT_TRENDLINE_SQL,
    "scatter_points_by_decision": loans.SCATTER_POINTS_BY_DECISION_SQL,
    "weekly_loan_decisions": loans.WEEKLY_LOAN_DECISIONS_SQL,
    "loan_age_band_profile": loans.LOAN_AGE_BAND_PROFILE_SQL,
    "loan_pair_grid": loans.LOAN_PAIR_GRID_SQL,
    "loan_applicant_snapshot": loans.LOAN_APPLICANT_SNAPSHOT_SQL,
    # statements
    "statement_card_overlap": statements.STATEMENT_CARD_OVERLAP_SQL,
    "ingest_statement_csv": statements.INGEST_STATEMENT_CSV_SQL,
    "flag_repeated_statement_lines": statements.FLAG_REPEATED_STATEMENT_LINES_SQL,
    "statement_monthly_totals": statements.STATEMENT_MONTHLY_TOTALS_SQL,
    "combined_account_ledger": statements.COMBINED_ACCOUNT_LEDGER_SQL,
    # app events
    "ingest_app_events_json": app.INGEST_APP_EVENTS_JSON_SQL,
    "app_transfer_funnel_daily": app.APP_TRANSFER_FUNNEL_DAILY_SQL,
    "daily_active_app_accounts": app.DAILY_ACTIVE_APP_ACCOUNTS_SQL,
    "app_session_lengths": app.APP_SESSION_LENGTHS_SQL,
    "app_last_seen": app.APP_LAST_SEEN_SQL,
    # categories
    "category_affinity": categories.CATEGORY_AFFINITY_SQL,
    "daily_spend_anomalies": categories.DAILY_SPEND_ANOMALIES_SQL,
    "monthly_category_stack": categories.MONTHLY_CATEGORY_STACK_SQL,
    # customers
    "active_customers_trend": customers.ACTIVE_CUSTOMERS_TREND_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "customer_timeline": customers.CUSTOMER_TIMELINE_SQL,
    "purchase_cohort_retention": customers.PURCHASE_COHORT_RETENTION_SQL,
    "region_segment_mean_purchase": customers.REGION_SEGMENT_MEAN_PURCHASE_SQL,
    "spend_concentration_curve": customers.SPEND_CONCENTRATION_CURVE_SQL,
    "customer_pair_grid_by_segment": customers.CUSTOMER_PAIR_GRID_BY_SEGMENT_SQL,
    "account_attribute_mix": accounts.ACCOUNT_ATTRIBUTE_MIX_SQL,
    "loan_measures_by_decision": loans.LOAN_MEASURES_BY_DECISION_SQL,
    # cash
    "monthly_balance_bridge": cash.MONTHLY_BALANCE_BRIDGE_SQL,
    "monthly_cash_flow": cash.MONTHLY_CASH_FLOW_SQL,
    "overdraft_episodes": cash.OVERDRAFT_EPISODES_SQL,
    "refund_origins": cash.REFUND_ORIGINS_SQL,
    # orders
    "segment_monthly_revenue": retail.SEGMENT_MONTHLY_REVENUE_SQL,
}
