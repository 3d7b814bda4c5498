"""Checks and comparisons over a new batch of workbooks before it is loaded:
manifest validation, restatements, overlapping deliveries, actual versus
budget, and delivery lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_period
from ledgerflow.operators.layout import SHEET_CELLS_CTES, SHEET_HEADERS_BODY, sheet_headers
from ledgerflow.operators.parse import PARSE_CTES
from ledgerflow.operators.reconcile import exact_difference

BALANCE_KEY = ["Company_name", "Account_number", "Date", "Metric"]


def _keyed(long_ledger: DataFrame) -> DataFrame:
    return long_ledger.where(F.col("Account_number").isNotNull() & F.col("Company_name").isNotNull())


def actual_vs_budget(long_ledger: DataFrame) -> DataFrame:
    """Actual and budget sums per company, account and period, with the
    variance, for keys having both metrics. Metrics are matched trimmed and
    case-insensitively."""
    metric = F.lower(F.trim(F.col("Metric")))
    return (
        _keyed(long_ledger)
        .where(metric.isin("actual", "budget"))
        .groupBy("Company_name", "Account_number", "Date")
        .agg(F.sum(F.when(metric == "actual", F.col("Cost"))).alias("actual"),
             F.sum(F.when(metric == "budget", F.col("Cost"))).alias("budget"))
        .where(F.col("actual").isNotNull() & F.col("budget").isNotNull())
        .withColumn("variance", exact_difference("actual", "budget"))
    )


def _path_totals(long_ledger: DataFrame) -> DataFrame:
    return _keyed(long_ledger).groupBy(*BALANCE_KEY, "path").agg(F.sum("Cost").alias("path_total"))


def restated_balances_latest(long_ledger: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """For each balance key, the amount from the most recently delivered
    workbook (latest ``modified_at``, ties to the greatest path) and the number
    of workbooks that delivered it."""
    arrivals = workbook_files.select("path", "modified_at")
    return (
        _path_totals(long_ledger)
        .join(arrivals, "path", "left")
        .groupBy(*BALANCE_KEY)
        .agg(F.max(F.struct("modified_at", "path", "path_total")).alias("_win"),
             F.count(F.lit(1)).alias("deliveries"))
        .select(*BALANCE_KEY, F.col("_win.path").alias("path"),
                F.col("_win.path_total").alias("cost"), "deliveries")
    )


def file_overlap_conflicts(long_ledger: DataFrame) -> DataFrame:
    """Balance keys delivered by two or more workbooks with different totals."""
    return (
        _path_totals(long_ledger)
        .groupBy(*BALANCE_KEY)
        .agg(F.count(F.lit(1)).alias("n_paths"), F.min("path_total").alias("min_cost"),
             F.max("path_total").alias("max_cost"))
        .where((F.col("n_paths") >= 2) & (F.col("min_cost") != F.col("max_cost")))
    )


def late_deliveries(workbook_files: DataFrame, manifest: DataFrame, cells: DataFrame,
                    late_after_days: int = 90) -> DataFrame:
    """Days from each workbook's period end (its latest parsable date label) to
    its arrival (UTC date of ``modified_at``), and whether that exceeds
    ``late_after_days``."""
    period_end = (
        sheet_headers(manifest, cells)
        .groupBy("path")
        .agg(F.max(parse_period("Date")).alias("period_end"))
    )
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    lag = F.datediff(arrival_day, F.col("period_end"))
    return (
        workbook_files.select("path", "modified_at")
        .join(period_end, "path", "left")
        .select("path", "modified_at", "period_end", lag.cast("int").alias("lag_days"),
                (lag > late_after_days).alias("late"))
    )


def manifest_validation(manifest: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Registered sheets that cannot load cleanly, with the first reason of:
    missing_file, unreadable, missing_sheet, bad_layout, duplicate."""
    files = workbook_files.select("path", "sheet_names", F.lit(True).alias("_listed"))
    rows = [F.col(c) for c in ("company_names_row", "date_row", "metric_row", "data_start_row")]
    bad_layout = (
        F.exists(F.array(*rows), lambda r: r.isNull() | (r < 1))
        | (F.col("data_start_row") <= F.greatest(*rows[:3]))
    )
    registered = manifest.withColumn(
        "path", F.concat(F.col("file_path"), F.lit("/"), F.col("file_name")))
    priority = (
        F.when(F.col("sheet_name").isNull() | F.col("_listed").isNull(), 1)
        .when(F.col("sheet_names").isNull(), 2)
        .when(~F.coalesce(F.array_contains(F.col("sheet_names"), F.col("sheet_name")), F.lit(False)), 3)
        .when(bad_layout, 4)
    )
    reasons = F.array(*[F.lit(r) for r in
                        ("missing_file", "unreadable", "missing_sheet", "bad_layout", "duplicate")])
    return (
        registered.join(files, "path", "left")
        .groupBy("file_path", "file_name", "sheet_name")
        .agg(F.min(priority).alias("_first"), F.count(F.lit(1)).alias("_registrations"))
        .withColumn("_first", F.coalesce(F.col("_first"),
                                         F.when(F.col("_registrations") > 1, F.lit(5))))
        .where(F.col("_first").isNotNull())
        .select("file_path", "file_name", "sheet_name",
                F.element_at(reasons, F.col("_first")).alias("reason"))
    )


# Reference SQL (DuckDB); the bodies marked BODY are appended to
# ``WITH <parse CTEs>`` so that ``parsed`` holds the long ledger.
ACTUAL_VS_BUDGET_BODY = """SELECT Company_name, Account_number, Date, actual, budget,
       CAST(actual - budget AS DECIMAL(38,10)) AS variance FROM (
  SELECT Company_name, Account_number, Date,
         sum(Cost) FILTER (WHERE lower(trim(Metric)) = 'actual') AS actual,
         sum(Cost) FILTER (WHERE lower(trim(Metric)) = 'budget') AS budget
  FROM parsed WHERE Account_number IS NOT NULL AND Company_name IS NOT NULL
  GROUP BY Company_name, Account_number, Date) s
WHERE actual IS NOT NULL AND budget IS NOT NULL"""

_PATH_TOTALS = """SELECT Company_name, Account_number, Date, Metric, path, sum(Cost) AS path_total
  FROM parsed WHERE Account_number IS NOT NULL AND Company_name IS NOT NULL
  GROUP BY Company_name, Account_number, Date, Metric, path"""

RESTATED_BALANCES_LATEST_BODY = f"""SELECT Company_name, Account_number, Date, Metric, path, path_total AS cost,
       deliveries FROM (
  SELECT t.*, count(*) OVER g AS deliveries,
         row_number() OVER (PARTITION BY Company_name, Account_number, Date, Metric
                            ORDER BY f.modified_at DESC NULLS LAST, t.path DESC) AS rn
  FROM ({_PATH_TOTALS}) t LEFT JOIN workbook_files f ON f.path = t.path
  WINDOW g AS (PARTITION BY Company_name, Account_number, Date, Metric)) r
WHERE rn = 1"""

FILE_OVERLAP_CONFLICTS_BODY = f"""SELECT Company_name, Account_number, Date, Metric, count(*) AS n_paths,
       min(path_total) AS min_cost, max(path_total) AS max_cost
FROM ({_PATH_TOTALS}) t GROUP BY Company_name, Account_number, Date, Metric
HAVING count(*) >= 2 AND min(path_total) <> max(path_total)"""

MANIFEST_VALIDATION_SQL = """
WITH r AS (
  SELECT m.file_path, m.file_name, m.sheet_name,
         CASE WHEN m.sheet_name IS NULL OR f.path IS NULL THEN 1
              WHEN f.sheet_names IS NULL THEN 2
              WHEN NOT list_contains(f.sheet_names, m.sheet_name) THEN 3
              WHEN m.company_names_row IS NULL OR m.date_row IS NULL OR m.metric_row IS NULL
                   OR m.data_start_row IS NULL OR m.company_names_row < 1 OR m.date_row < 1
                   OR m.metric_row < 1 OR m.data_start_row < 1
                   OR m.data_start_row <= greatest(m.company_names_row, m.date_row, m.metric_row) THEN 4
         END AS p
  FROM tb_manifest m LEFT JOIN workbook_files f ON f.path = m.file_path || '/' || m.file_name),
g AS (SELECT file_path, file_name, sheet_name,
             coalesce(min(p), CASE WHEN count(*) > 1 THEN 5 END) AS p
      FROM r GROUP BY file_path, file_name, sheet_name)
SELECT file_path, file_name, sheet_name,
       ['missing_file', 'unreadable', 'missing_sheet', 'bad_layout', 'duplicate'][p] AS reason
FROM g WHERE p IS NOT NULL
"""

_LATE_DELIVERIES_TAIL = """
SELECT f.path, f.modified_at, e.period_end,
       CAST(CAST(timezone('UTC', f.modified_at) AS DATE) - e.period_end AS INTEGER) AS lag_days,
       CAST(timezone('UTC', f.modified_at) AS DATE) - e.period_end > 90 AS late
FROM workbook_files f LEFT JOIN (
  SELECT path, max(CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                        THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END) AS period_end
  FROM headers GROUP BY path) e ON e.path = f.path
"""

LATE_DELIVERIES_SQL = f"WITH {SHEET_CELLS_CTES},\nheaders AS ({SHEET_HEADERS_BODY})\n{_LATE_DELIVERIES_TAIL}"

ACTUAL_VS_BUDGET_SQL = f"WITH {PARSE_CTES}\n{ACTUAL_VS_BUDGET_BODY}"
RESTATED_BALANCES_LATEST_SQL = f"WITH {PARSE_CTES}\n{RESTATED_BALANCES_LATEST_BODY}"
FILE_OVERLAP_CONFLICTS_SQL = f"WITH {PARSE_CTES}\n{FILE_OVERLAP_CONFLICTS_BODY}"
