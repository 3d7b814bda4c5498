"""Every job of the library, run over a table folder.

Each function takes a SparkSession and the folder holding the input tables
(``tb_manifest``, ``sheet_cells``, ``workbook_files``, ``gl_accounts`` and
``ledger_history`` as Parquet) and returns the job's result as a DataFrame.
Jobs that maintain tables write them under a fresh folder inside the shared
checkpoint folder of the session and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import (batch, causes, chart, conform, history, layout, parse, profile, reconcile, registry, reports,
                                  restatements, review, star, trend)
from ledgerflow.plans import ingest
from ledgerflow.session import run_folder, stage_table, staged_small
from ledgerflow.sources import ledger_table, sinks
from ledgerflow.sources.tables import TableFolder


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return parse.parse_trial_balance(t.manifest(), t.cells(), t.cells().count())


def _long_materialised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long ledger written once to the shared checkpoint folder, for
    reports that read it several times (each would otherwise parse again)."""
    return stage_table(_long(spark, tables_dir), "long_ledger")


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chart.enrich_ledger(_long(spark, tables_dir), t.chart())


def _seed_ledger_table(spark: SparkSession, t: TableFolder, label: str) -> str:
    """Copy the accumulated ledger into a ledger table the job may modify."""
    path = f"{run_folder(spark, label)}/ledger"
    ledger_table.append_ledger(t.ledger(), path)
    return path


# Parsing and sheet layout -------------------------------------------------

def parse_trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long ledger of every registered sheet."""
    return _long(spark, tables_dir)


def sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company, date and metric labels of every amount column."""
    t = _tables(spark, tables_dir)
    return layout.sheet_headers(t.manifest(), t.cells())


def header_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount columns with missing labels and ignored unlabelled columns."""
    t = _tables(spark, tables_dir)
    return layout.header_gaps(t.manifest(), t.cells())


def bad_amount_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-number amount cells, written to a quarantine table and returned."""
    t = _tables(spark, tables_dir)
    path = f"{run_folder(spark, 'quarantine')}/bad_amount_cells"
    sinks.overwrite_table(parse.bad_amount_cells(t.manifest(), t.cells()), path)
    return spark.read.parquet(path)


def skipped_body_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body rows without an account number (such as Total lines)."""
    t = _tables(spark, tables_dir)
    return parse.skipped_body_rows(t.manifest(), t.cells())


def sheet_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layout of every sheet as its cells show it, compared with the
    registry; sheets that are new are added to a registry table."""
    t = _tables(spark, tables_dir)
    found = stage_table(registry.sheet_registry(t.cells(), t.manifest()), "sheet_registry")
    path = f"{run_folder(spark, 'registry')}/tb_manifest"
    sinks.overwrite_table(t.manifest(), path)
    sinks.append_table(registry.new_registrations(found), path)
    return found


def manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sheets that cannot load, written to a quarantine table."""
    t = _tables(spark, tables_dir)
    path = f"{run_folder(spark, 'quarantine')}/manifest_rejects"
    sinks.overwrite_table(batch.manifest_validation(t.manifest(), t.workbook_files()), path)
    return spark.read.parquet(path)


# Enrichment and the chart -------------------------------------------------

def mapping_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chart row per account number."""
    return chart.mapping_dedup(_tables(spark, tables_dir).chart())


def mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated chart accounts with their competing categories."""
    return chart.mapping_conflicts(_tables(spark, tables_dir).chart())


def category_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart categories differing only in case or surrounding space."""
    return chart.category_case_variants(_tables(spark, tables_dir).chart())


def enrich_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of the batch, appended to a ledger table and returned."""
    path = f"{run_folder(spark, 'enrich')}/ledger"
    ledger_table.append_ledger(_enriched(spark, tables_dir), path)
    return ledger_table.read_ledger_table(spark, path)


def net_by_company_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount and rows per company and category of the new batch."""
    return chart.net_by_company_category(_enriched(spark, tables_dir))


def unmapped_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and expense accounts of the batch missing from the chart."""
    t = _tables(spark, tables_dir)
    return chart.unmapped_accounts(_long(spark, tables_dir), t.chart())


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored categories that differ from the current chart's."""
    t = _tables(spark, tables_dir)
    return chart.category_drift(t.ledger(), t.chart())


# Profile and reconciliation of the new batch ---------------------------------

def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality profile of the batch's long ledger."""
    return profile.profile_report(_long_materialised(spark, tables_dir))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per profiled column of the long ledger."""
    return profile.missing_counts(_long(spark, tables_dir))


def missing_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share per profiled column, as a percentage rounded half-even."""
    return profile.missing_percent(_long(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row repeats in the long ledger beyond each first occurrence."""
    return profile.duplicate_count(_long(spark, tables_dir))


def account_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest account and the exact number of distinct accounts."""
    return profile.account_stats(_long(spark, tables_dir))


def cost_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and sample standard deviation of amounts."""
    return profile.cost_stats(_long(spark, tables_dir))


def negative_cost_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of amounts below zero."""
    return profile.negative_cost_count(_long(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last parsable period, or status not_temporal."""
    return profile.date_range(_long(spark, tables_dir))


def consolidated_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the consolidated company occurs in the batch."""
    return profile.consolidated_presence(_long(spark, tables_dir))


def company_net_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount and rows per company of the batch."""
    return profile.company_net_balance(_long(spark, tables_dir))


def profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each workbook's long ledger."""
    return profile.profile_by_file(_long_materialised(spark, tables_dir))


def profile_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each delivered workbook, the profile of all delivered so far."""
    root = f"{run_folder(spark, 'trend')}/profile"
    trend.extend_profile_trend(_long(spark, tables_dir), _tables(spark, tables_dir).workbook_files(), root)
    return trend.read_profile_trend(spark, root)


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: consolidated total and the other companies' total."""
    return reconcile.account_totals(_long(spark, tables_dir))


def consolidation_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose consolidated total differs from the subsidiaries' sum."""
    return reconcile.consolidation_mismatches(_long(spark, tables_dir))


def consolidation_check_by_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidation check per sheet, period, metric and account."""
    return reconcile.consolidation_check_by_sheet(_long(spark, tables_dir))


# New-batch comparisons ------------------------------------------------------

def actual_vs_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against budget per company, account and period."""
    return batch.actual_vs_budget(_long(spark, tables_dir))


def restated_balances_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each balance from the most recently delivered workbook."""
    t = _tables(spark, tables_dir)
    return batch.restated_balances_latest(_long(spark, tables_dir), t.workbook_files())


def file_overlap_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances delivered by several workbooks with different amounts."""
    return batch.file_overlap_conflicts(_long(spark, tables_dir))


def restatement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each balance, and when it was the latest."""
    t = _tables(spark, tables_dir)
    return restatements.restatement_history(_long(spark, tables_dir), t.workbook_files())


def mismatch_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What explains consolidated amounts that differ from their subsidiaries."""
    return causes.mismatch_causes(_tables(spark, tables_dir).group_balances())


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each workbook's period end to its arrival, and lateness."""
    t = _tables(spark, tables_dir)
    return batch.late_deliveries(t.workbook_files(), t.manifest(), t.cells())


# Accumulated ledger: quality and reports --------------------------------------

def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company labels differing only in case or surrounding space."""
    return history.company_name_variants(_tables(spark, tables_dir).ledger())


def recategorised_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts carrying several categories across loads."""
    return history.recategorised_accounts(_tables(spark, tables_dir).ledger())


def mapping_coverage_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each workbook's ledger rows without a category."""
    return history.mapping_coverage_by_file(_tables(spark, tables_dir).ledger())


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks appended several times in full."""
    return history.duplicate_loads(_tables(spark, tables_dir).ledger())


def ledger_dedup_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the ledger rows of fully repeated workbooks by one copy."""
    t = _tables(spark, tables_dir)
    path = _seed_ledger_table(spark, t, "dedup-reruns")
    stored = ledger_table.read_ledger_table(spark, path)
    reruns = staged_small(history.duplicate_loads(stored).select("file_name"), "rerun_files", history.FILES_BROADCAST_ROWS)
    cleaned = stage_table(stored.join(reruns, "file_name", "left_semi").dropDuplicates(), "reruns")
    ledger_table.replace_ledger_files(cleaned, path)
    return ledger_table.read_ledger_table(spark, path)


def ledger_replace_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the new batch into the ledger, replacing re-delivered workbooks."""
    t = _tables(spark, tables_dir)
    path = _seed_ledger_table(spark, t, "replace-by-file")
    ledger_table.replace_ledger_files(_enriched(spark, tables_dir), path)
    return ledger_table.read_ledger_table(spark, path)


def conformed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis-ready ledger, written as a table and read back."""
    t = _tables(spark, tables_dir)
    path = f"{run_folder(spark, 'conform')}/conformed_ledger"
    sinks.overwrite_table(conform.conformed_ledger(t.ledger(), t.chart()), path)
    return spark.read.parquet(path)


def income_statement_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category lines per company and month beside the year before."""
    t = _tables(spark, tables_dir)
    return conform.income_statement_yoy(conform.conformed_ledger(t.ledger(), t.chart()))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period labels that do not parse as MM/dd/yyyy, with row counts."""
    return history.date_parse_failures(_tables(spark, tables_dir).ledger())


def ledger_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the stored ledger."""
    return history.ledger_table_profile(_tables(spark, tables_dir).ledger())


def category_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact amounts per company, category, year and quarter."""
    return reports.category_quarter_totals(_tables(spark, tables_dir).ledger())


def company_period_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount, accounts and files per company and period."""
    return reports.company_period_net(_tables(spark, tables_dir).ledger())


def ytd_period_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date balances turned into period movements."""
    return reports.ytd_period_movement(_tables(spark, tables_dir).ledger())


def consolidating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's amount side by side per account and period."""
    return reports.consolidating_report(_tables(spark, tables_dir).ledger())


def category_company_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by category and company with subtotals and a grand total."""
    return reports.category_company_rollup(_tables(spark, tables_dir).ledger())


def top_accounts_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's five accounts with the largest absolute net amount."""
    return reports.top_accounts_by_company(_tables(spark, tables_dir).ledger())


def cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts far from their company and account's usual level."""
    return reports.cost_outliers(_tables(spark, tables_dir).ledger())


def approx_distinct_accounts_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per company."""
    return reports.approx_distinct_accounts_by_company(_tables(spark, tables_dir).ledger())


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category."""
    return reports.approx_cost_quantiles(_tables(spark, tables_dir).ledger())


# Star schema --------------------------------------------------------------

def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = f"{run_folder(spark, 'star')}/{label}"
    sinks.overwrite_table(df, path)
    return spark.read.parquet(path)


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account dimension, written and read back."""
    return _write_and_read(spark, star.dim_account(_tables(spark, tables_dir).ledger()), "dim_account")


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension, written and read back."""
    return _write_and_read(spark, star.dim_company(_tables(spark, tables_dir).ledger()), "dim_company")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension, written and read back."""
    return _write_and_read(spark, star.dim_date(_tables(spark, tables_dir).ledger()), "dim_date")


def fact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger fact, written and read back."""
    return _write_and_read(spark, star.fact_ledger(_tables(spark, tables_dir).ledger()), "fact_ledger")


def fact_ledger_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger fact with the ids of its dimension members."""
    return star.fact_ledger_with_keys(_tables(spark, tables_dir).ledger())


def dim_company_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's new companies into the stored company dimension:
    new members are appended after the largest stored id."""
    t = _tables(spark, tables_dir)
    stored_path = f"{run_folder(spark, 'star')}/dim_company"
    sinks.overwrite_table(star.dim_company(t.ledger()), stored_path)
    stored = spark.read.parquet(stored_path)
    added = stage_table(star.new_company_members(stored, _enriched(spark, tables_dir)), "new_companies")
    sinks.append_table(added, stored_path)
    return spark.read.parquet(stored_path)


def fact_ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch to the stored fact, continuing its ledger ids."""
    t = _tables(spark, tables_dir)
    path = f"{run_folder(spark, 'star')}/fact_ledger"
    stored_rows = sinks.overwrite_table(star.fact_ledger(t.ledger()), path)
    new_rows = star.fact_ledger_append(stored_rows, _enriched(spark, tables_dir))
    sinks.append_table(new_rows, path)
    stored = spark.read.parquet(path)
    return stored.where(stored["ledger_id"] > stored_rows)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four star-schema tables from the accumulated ledger."""
    t = _tables(spark, tables_dir)
    return ingest.build_star_schema(spark, t.ledger(), run_folder(spark, "star"))


# Ingest jobs ----------------------------------------------------------------

def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, export, enrich and append the whole manifest; status per row."""
    t = _tables(spark, tables_dir)
    folder = run_folder(spark, "ingest")
    return ingest.batch_ingest(spark, t.manifest(), t.workbook_files(), t.cells(), t.chart(),
                               f"{folder}/exports", f"{folder}/ledger")


def xlsx_folder_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the registered XLSX workbooks and load them into a ledger table:
    exports, enriched rows (returned) and a status for each registered sheet,
    kept as the table ``status`` beside the ledger."""
    t = _tables(spark, tables_dir)
    folder = run_folder(spark, "xlsx-ingest")
    status = ingest.ingest_workbook_files(spark, t.workbook_manifest(), t.workbooks(), t.chart(), f"{folder}/exports", f"{folder}/ledger")
    sinks.overwrite_table(status, f"{folder}/status")
    return ledger_table.read_ledger_table(spark, f"{folder}/ledger")


def ledger_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each sheet's long ledger as CSV; rows written per export."""
    t = _tables(spark, tables_dir)
    return ingest.export_ledgers(t.manifest(), t.cells(), f"{run_folder(spark, 'export')}/exports")


def star_schema_from_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the batch into the ledger, then rebuild the star schema over it."""
    t = _tables(spark, tables_dir)
    ledger_path = _seed_ledger_table(spark, t, "scheduled")
    folder = ledger_path.rsplit("/", 1)[0]
    ingest.batch_ingest(spark, t.manifest(), t.workbook_files(), t.cells(), t.chart(),
                        f"{folder}/exports", ledger_path)
    ledger = ledger_table.read_ledger_table(spark, ledger_path)
    return ingest.build_star_schema(spark, ledger, f"{folder}/star")


# Review aids ------------------------------------------------------------------

def gl_category_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every account of the entities' own charts that has none,
    learned from the names of those that have one."""
    accounts = _tables(spark, tables_dir).entity_accounts()
    return review.categories_by_name(accounts.where(accounts["GL_Category"].isNull()).drop("GL_Category"),
                                     *review.learn_name_categories(accounts))


def batch_category_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category suggestions for the batch's income and expense accounts that
    are missing from the chart, from charted account numbers and names."""
    t = _tables(spark, tables_dir)
    long = _long(spark, tables_dir)
    return review.category_suggestions_for_batch(chart.unmapped_accounts(long, t.chart()), t.chart())


def balance_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts of the new batch scored against each company and
    account's balance profile learned from the accumulated ledger."""
    t = _tables(spark, tables_dir)
    return review.balance_anomalies(review.balance_profile(t.ledger()), _long(spark, tables_dir))
