"""The account chart: deduplication, enrichment of the ledger, and chart checks.

The chart maps account numbers to reporting categories. Its key is not
unique, so each account keeps one row: the smallest category in binary order,
NULL first, then the smallest name. The choice is a grouped ``min`` over a
struct, which Spark aggregates map-side before shuffling, so even an account
repeated many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.parse import PARSE_CTES
from ledgerflow.schemas import ACCOUNT_HIGH, ACCOUNT_LOW, EDGE_SPACE_REGEX, LEDGER_COLUMNS
from ledgerflow.session import broadcast_if_at_most

# Largest deduplicated chart broadcast to the ledger side; a larger chart is
# joined with a shuffle instead.
CHART_BROADCAST_ROWS = 1_000_000


def normal_form(label: Column | str) -> Column:
    """A label with surrounding white space removed, then lower-cased."""
    c = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(c, EDGE_SPACE_REGEX, ""))


def mapping_dedup(chart: DataFrame) -> DataFrame:
    """One chart row per account number: the smallest ``GL_Category`` in binary
    order (NULL first), ties broken by the smallest ``GL_Name`` (NULL first).
    Values are returned exactly as stored."""
    return (
        chart.groupBy("Account_no")
        .agg(F.min(F.struct("GL_Category", "GL_Name")).alias("_kept"))
        .select("Account_no", F.col("_kept.GL_Name").alias("GL_Name"),
                F.col("_kept.GL_Category").alias("GL_Category"))
    )


def account_categories(chart: DataFrame) -> DataFrame:
    """``Account_number -> GL_Category`` from the deduplicated chart."""
    return mapping_dedup(chart).select(
        F.col("Account_no").alias("Account_number"), "GL_Category")


def income_expense(long_ledger: DataFrame, low: int = ACCOUNT_LOW,
                   high: int = ACCOUNT_HIGH) -> DataFrame:
    """Rows whose account lies in ``[low, high]``; NULL accounts are dropped."""
    return long_ledger.where(F.col("Account_number").between(low, high))


def enrich_ledger(long_ledger: DataFrame, chart: DataFrame, low: int = ACCOUNT_LOW,
                  high: int = ACCOUNT_HIGH, keep: list[str] | None = None) -> DataFrame:
    """Keep income and expense accounts, attach each account's category from
    the deduplicated chart (NULL when unmapped) and keep the workbook name.

    The chart side has one row per account, so the left join never multiplies
    rows. It is broadcast when its row count is checked to be at most
    ``CHART_BROADCAST_ROWS``, and shuffled otherwise. ``keep`` names extra
    input columns to carry along.
    """
    extra = [c for c in (keep or []) if c not in LEDGER_COLUMNS]
    categories = broadcast_if_at_most(account_categories(chart), CHART_BROADCAST_ROWS)
    return (
        income_expense(long_ledger, low, high)
        .join(categories, "Account_number", "left")
        .select(*LEDGER_COLUMNS, *extra)
    )


def net_by_company_category(enriched: DataFrame) -> DataFrame:
    """Net amount and row count per (company, category); NULL is a group value."""
    return enriched.groupBy("Company_name", "GL_Category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("Cost").alias("net_cost"))


def unmapped_accounts(long_ledger: DataFrame, chart: DataFrame, low: int = ACCOUNT_LOW,
                      high: int = ACCOUNT_HIGH) -> DataFrame:
    """Income and expense accounts of a batch that have no chart row at all."""
    charted = chart.select(F.col("Account_no").alias("Account_number")).distinct()
    return (
        income_expense(long_ledger, low, high)
        .join(charted, "Account_number", "left_anti")
        .groupBy("Account_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("path").alias("paths"),
            F.min("Account_name").alias("sample_name"),
        )
    )


def mapping_conflicts(chart: DataFrame) -> DataFrame:
    """Account numbers with two or more chart rows, their distinct categories,
    whether one is NULL, and the category the ingest keeps."""
    return (
        chart.groupBy("Account_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("GL_Category")).alias("categories"),
            F.bool_or(F.col("GL_Category").isNull()).alias("has_null"),
            F.min(F.struct("GL_Category", "GL_Name")).alias("_kept"),
        )
        .where(F.col("rows") >= 2)
        .select("Account_no", "rows", "categories", "has_null",
                F.col("_kept.GL_Category").alias("kept_category"))
    )


def category_case_variants(chart: DataFrame) -> DataFrame:
    """Chart categories that differ only in case or surrounding white space."""
    return (
        chart.where(F.col("GL_Category").isNotNull())
        .groupBy(normal_form("GL_Category").alias("normal_form"))
        .agg(
            F.array_sort(F.collect_set("GL_Category")).alias("variants"),
            F.count_distinct("Account_no").alias("accounts"),
        )
        .where(F.size("variants") >= 2)
    )


def category_drift(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Accounts whose stored rows carry a category other than the one the
    current chart assigns (NULL equal to NULL)."""
    current = broadcast_if_at_most(
        account_categories(chart).withColumnRenamed("GL_Category", "current_category"),
        CHART_BROADCAST_ROWS)
    stale = ~F.col("GL_Category").eqNullSafe(F.col("current_category"))
    return (
        ledger.select("Account_number", "GL_Category")
        .join(current, "Account_number", "left")
        .groupBy("Account_number")
        .agg(
            F.max("current_category").alias("current_category"),
            F.array_sort(F.collect_set(F.when(stale, F.col("GL_Category")))).alias("stale_categories"),
            F.count_if(stale).alias("stale_rows"),
        )
        .where(F.col("stale_rows") > 0)
    )


# Reference SQL (DuckDB) over the tables registered as views.
MAPPING_DEDUP_SQL = """
SELECT Account_no, GL_Name, GL_Category FROM (
  SELECT *, row_number() OVER (PARTITION BY Account_no
         ORDER BY GL_Category ASC NULLS FIRST, GL_Name ASC NULLS FIRST) AS rn
  FROM gl_accounts) t
WHERE rn = 1
"""

ENRICHED_CTE = f"""dedup AS ({MAPPING_DEDUP_SQL}),
enriched AS (
  SELECT p.Account_number, p.Company_name, d.GL_Category, p.Cost, p.Date, p.file_name
  FROM parsed p LEFT JOIN dedup d ON d.Account_no = p.Account_number
  WHERE p.Account_number BETWEEN 40000 AND 100000
)"""

MAPPING_CONFLICTS_SQL = """
SELECT Account_no, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT GL_Category) FILTER (WHERE GL_Category IS NOT NULL)), []) AS categories,
       bool_or(GL_Category IS NULL) AS has_null,
       CASE WHEN bool_or(GL_Category IS NULL) THEN NULL ELSE min(GL_Category) END AS kept_category
FROM gl_accounts GROUP BY Account_no HAVING count(*) >= 2
"""

CATEGORY_CASE_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(GL_Category, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT GL_Category)) AS variants,
       count(DISTINCT Account_no) AS accounts
FROM gl_accounts WHERE GL_Category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT GL_Category) >= 2
"""

CATEGORY_DRIFT_SQL = f"""
WITH dedup AS ({MAPPING_DEDUP_SQL})
SELECT l.Account_number, max(d.GL_Category) AS current_category,
       coalesce(list_sort(list(DISTINCT l.GL_Category) FILTER (
         WHERE l.GL_Category IS DISTINCT FROM d.GL_Category AND l.GL_Category IS NOT NULL)), [])
         AS stale_categories,
       count(*) FILTER (WHERE l.GL_Category IS DISTINCT FROM d.GL_Category) AS stale_rows
FROM ledger_history l LEFT JOIN dedup d ON d.Account_no = l.Account_number
GROUP BY l.Account_number
HAVING count(*) FILTER (WHERE l.GL_Category IS DISTINCT FROM d.GL_Category) > 0
"""

ENRICH_LEDGER_SQL = f"WITH {PARSE_CTES},\n{ENRICHED_CTE}\nSELECT * FROM enriched"

NET_BY_COMPANY_CATEGORY_SQL = f"""WITH {PARSE_CTES},
{ENRICHED_CTE}
SELECT Company_name, GL_Category, count(*) AS n_rows, sum(Cost) AS net_cost
FROM enriched GROUP BY Company_name, GL_Category
"""

UNMAPPED_ACCOUNTS_SQL = f"""WITH {PARSE_CTES}
SELECT Account_number, count(*) AS rows, count(DISTINCT path) AS paths, min(Account_name) AS sample_name
FROM parsed
WHERE Account_number BETWEEN 40000 AND 100000
  AND Account_number NOT IN (SELECT Account_no FROM gl_accounts WHERE Account_no IS NOT NULL)
GROUP BY Account_number
"""
