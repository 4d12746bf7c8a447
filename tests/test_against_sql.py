"""Every job with a DuckDB restatement returns exactly the rows the SQL does.

The SQL uses straight EXISTS subqueries and band predicates, so agreement
also checks the binned joins of the Spark jobs.
"""

from __future__ import annotations

import os

import pytest

from caudal.plans import duckdb_sql as S
from caudal.plans import jobs
from sql_compare import assert_same_rows, duck_connect

PAIRS = {
    "standardize_itau": S.STANDARDIZE_ITAU_SQL,
    "standardize_scotia": S.STANDARDIZE_SCOTIA_SQL,
    "standardize_bbva": S.STANDARDIZE_BBVA_SQL,
    "drop_balance_rows": S.DROP_BALANCE_ROWS_SQL,
    "drop_blank_rows": S.DROP_BLANK_ROWS_SQL,
    "normalize_dates": S.NORMALIZE_DATES_SQL,
    "normalize_amounts": S.NORMALIZE_AMOUNTS_SQL,
    "row_hashes": S.ROW_HASHES_SQL,
    "dedup_latest": S.DEDUP_LATEST_SQL,
    "match_transfer_credits": S.MATCH_TRANSFER_CREDITS_SQL,
    "match_transfer_debits": S.MATCH_TRANSFER_DEBITS_SQL,
    "flag_transfers": S.FLAG_TRANSFERS_SQL,
    "classify_movements": S.CLASSIFY_MOVEMENTS_SQL,
    "transfer_pairs": S.TRANSFER_PAIRS_SQL,
    "build_silver_ledger": S.SILVER_LEDGER_SQL,
    "build_fact_transactions": S.FACT_TRANSACTIONS_SQL,
    "build_dim_date": S.DIM_DATE_SQL,
    "build_monthly_cashflow": S.MONTHLY_CASHFLOW_SQL,
    "build_monthly_cashflow_total": S.MONTHLY_CASHFLOW_TOTAL_SQL,
    "build_quarterly_cashflow": S.QUARTERLY_CASHFLOW_SQL,
    "build_semester_cashflow": S.SEMESTER_CASHFLOW_SQL,
    "build_yearly_cashflow": S.YEARLY_CASHFLOW_SQL,
    "check_not_null": S.CHECK_NOT_NULL_SQL,
    "check_unique": S.CHECK_UNIQUE_SQL,
    "check_accepted_values": S.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": S.CHECK_RELATIONSHIPS_SQL,
    "run_quality_suite": S.RUN_QUALITY_SUITE_SQL,
    "rollup_consistency": S.ROLLUP_CONSISTENCY_SQL,
    "reconcile_layers": S.RECONCILE_LAYERS_SQL,
    "audit_flow": S.AUDIT_FLOW_SQL,
    "bronze_totals": S.BRONZE_TOTALS_SQL,
    "silver_totals": S.SILVER_TOTALS_SQL,
    "silver_totals_by_type": S.SILVER_TOTALS_BY_TYPE_SQL,
    "parse_reject_counts": S.PARSE_REJECT_COUNTS_SQL,
    "filter_scope": S.FILTER_SCOPE_SQL,
    "monthly_imbalance": S.MONTHLY_IMBALANCE_SQL,
    "focus_month": S.FOCUS_MONTH_SQL,
    "trailing_summary": S.TRAILING_SUMMARY_SQL,
    "trailing_detail": S.TRAILING_DETAIL_SQL,
    "income_summary": S.INCOME_SUMMARY_SQL,
    "income_by_bank": S.INCOME_BY_BANK_SQL,
    "top_income_descriptions": S.TOP_INCOME_DESCRIPTIONS_SQL,
    "exact_cycles": S.EXACT_CYCLES_SQL,
    "exact_cycles_all": S.EXACT_CYCLES_ALL_SQL,
    "term_cycles": S.TERM_CYCLES_SQL,
    "fee_cycles": S.FEE_CYCLES_SQL,
    "open_cycles": S.OPEN_CYCLES_SQL,
    "investment_descriptions": S.INVESTMENT_DESCRIPTIONS_SQL,
    "description_profile": S.DESCRIPTION_PROFILE_SQL,
    "investment_activity": S.INVESTMENT_ACTIVITY_SQL,
    "cycle_monthly_impact": S.CYCLE_MONTHLY_IMPACT_SQL,
    "cycle_monthly_totals_once": S.CYCLE_MONTHLY_TOTALS_ONCE_SQL,
    "cycle_match_summary": S.CYCLE_MATCH_SUMMARY_SQL,
    "investment_overview": S.INVESTMENT_OVERVIEW_SQL,
    "keyword_matches": S.KEYWORD_MATCHES_SQL,
    "quarantine_rejected_rows": S.QUARANTINE_REJECTED_ROWS_SQL,
    "load_bronze": S.LOAD_BRONZE_SQL,
    "export_raw_jsonl": S.EXPORT_RAW_JSONL_SQL,
    "select_changed_files": S.SELECT_CHANGED_FILES_SQL,
    "monthly_imbalance_all_banks": S.MONTHLY_IMBALANCE_ALL_BANKS_SQL,
    "file_load_summary": S.FILE_LOAD_SUMMARY_SQL,
}


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return duck_connect(sf01)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf01, duck_sf01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck_sf01, PAIRS[name])


# Jobs whose input is most sensitive to NULLs, repeats and repeated keys.
ODD_JOBS = ["build_silver_ledger", "transfer_pairs", "exact_cycles_all", "fee_cycles", "audit_flow",
            "quarantine_rejected_rows", "parse_reject_counts", "bronze_totals", "top_income_descriptions",
            "file_load_summary"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows next to the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_connect(odd), PAIRS[name])
