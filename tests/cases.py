"""Pairs of (job over a table folder, reference SQL) checked against DuckDB."""

from ledgerflow.operators import (batch, causes, chart, conform, history, layout, parse, registry, reports,
                                  restatements, review)
from ledgerflow.plans import folder_jobs as jobs

SQL_CASES = {
    "parse_trial_balance": (jobs.parse_trial_balance, parse.PARSE_TRIAL_BALANCE_SQL),
    "sheet_headers": (jobs.sheet_headers, layout.SHEET_HEADERS_SQL),
    "header_gaps": (jobs.header_gaps, layout.HEADER_GAPS_SQL),
    "bad_amount_cells": (jobs.bad_amount_cells, parse.BAD_AMOUNT_CELLS_SQL),
    "skipped_body_rows": (jobs.skipped_body_rows, parse.SKIPPED_BODY_ROWS_SQL),
    "manifest_validation": (jobs.manifest_validation, batch.MANIFEST_VALIDATION_SQL),
    "mapping_dedup": (jobs.mapping_dedup, chart.MAPPING_DEDUP_SQL),
    "mapping_conflicts": (jobs.mapping_conflicts, chart.MAPPING_CONFLICTS_SQL),
    "category_case_variants": (jobs.category_case_variants, chart.CATEGORY_CASE_VARIANTS_SQL),
    "enrich_ledger": (jobs.enrich_ledger, chart.ENRICH_LEDGER_SQL),
    "net_by_company_category": (jobs.net_by_company_category, chart.NET_BY_COMPANY_CATEGORY_SQL),
    "unmapped_accounts": (jobs.unmapped_accounts, chart.UNMAPPED_ACCOUNTS_SQL),
    "category_drift": (jobs.category_drift, chart.CATEGORY_DRIFT_SQL),
    "actual_vs_budget": (jobs.actual_vs_budget, batch.ACTUAL_VS_BUDGET_SQL),
    "restated_balances_latest": (jobs.restated_balances_latest, batch.RESTATED_BALANCES_LATEST_SQL),
    "file_overlap_conflicts": (jobs.file_overlap_conflicts, batch.FILE_OVERLAP_CONFLICTS_SQL),
    "restatement_history": (jobs.restatement_history, restatements.RESTATEMENT_HISTORY_SQL),
    "mismatch_causes": (jobs.mismatch_causes, causes.MISMATCH_CAUSES_SQL),
    "conformed_ledger": (jobs.conformed_ledger, conform.CONFORMED_LEDGER_SQL),
    "income_statement_yoy": (jobs.income_statement_yoy, conform.INCOME_STATEMENT_YOY_SQL),
    "sheet_registry": (jobs.sheet_registry, registry.SHEET_REGISTRY_SQL),
    "late_deliveries": (jobs.late_deliveries, batch.LATE_DELIVERIES_SQL),
    "company_name_variants": (jobs.company_name_variants, history.COMPANY_NAME_VARIANTS_SQL),
    "recategorised_accounts": (jobs.recategorised_accounts, history.RECATEGORISED_ACCOUNTS_SQL),
    "mapping_coverage_by_file": (jobs.mapping_coverage_by_file, history.MAPPING_COVERAGE_BY_FILE_SQL),
    "duplicate_loads": (jobs.duplicate_loads, history.DUPLICATE_LOADS_SQL),
    "ledger_dedup_reruns": (jobs.ledger_dedup_reruns, history.LEDGER_DEDUP_RERUNS_SQL),
    "date_parse_failures": (jobs.date_parse_failures, history.DATE_PARSE_FAILURES_SQL),
    "ledger_table_profile": (jobs.ledger_table_profile, history.LEDGER_TABLE_PROFILE_SQL),
    "category_quarter_totals": (jobs.category_quarter_totals, reports.CATEGORY_QUARTER_TOTALS_SQL),
    "company_period_net": (jobs.company_period_net, reports.COMPANY_PERIOD_NET_SQL),
    "ytd_period_movement": (jobs.ytd_period_movement, reports.YTD_PERIOD_MOVEMENT_SQL),
    "consolidating_report": (jobs.consolidating_report, reports.CONSOLIDATING_REPORT_SQL),
    "category_company_rollup": (jobs.category_company_rollup, reports.CATEGORY_COMPANY_ROLLUP_SQL),
    "top_accounts_by_company": (jobs.top_accounts_by_company, reports.TOP_ACCOUNTS_BY_COMPANY_SQL),
    "cost_outliers": (jobs.cost_outliers, reports.COST_OUTLIERS_SQL),
    "balance_anomaly_model": (jobs.balance_anomaly_model, review.BALANCE_ANOMALY_MODEL_SQL),
    "ledger_replace_by_file": (jobs.ledger_replace_by_file, history.LEDGER_REPLACE_BY_FILE_SQL),
}
