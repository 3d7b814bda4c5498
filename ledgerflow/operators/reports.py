"""Reports over the accumulated ledger.

All are grouped aggregates (pre-aggregated map-side) followed, where needed,
by a window over already-aggregated rows, whose partitions are therefore
bounded by the number of accounts or periods rather than by ledger size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_period
from ledgerflow.functions.money import to_cents
from ledgerflow.operators.reconcile import exact_difference
from ledgerflow.schemas import CONSOLIDATED_COMPANY


def category_quarter_totals(ledger: DataFrame) -> DataFrame:
    """Fact amounts (cents) per company, category, calendar year and quarter."""
    period = parse_period("Date")
    return (
        ledger.select("Company_name", "GL_Category",
                      F.year(period).cast("int").alias("year"),
                      F.quarter(period).cast("int").alias("quarter"),
                      to_cents("Cost").alias("cost"))
        .groupBy("Company_name", "GL_Category", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.sum("cost").cast("decimal(38,2)").alias("net_cost"))
    )


def company_period_net(ledger: DataFrame) -> DataFrame:
    """Net amount, distinct accounts and distinct files per company and period."""
    return (
        ledger.withColumn("period", parse_period("Date"))
        .groupBy("Company_name", "period")
        .agg(F.sum("Cost").alias("net_cost"),
             F.count_distinct("Account_number").alias("accounts"),
             F.count_distinct("file_name").alias("files"))
    )


def ytd_period_movement(ledger: DataFrame) -> DataFrame:
    """Year-to-date balances turned into movements: each period's balance
    minus the previous period's balance of the same company, account and year."""
    balances = (
        ledger.where(F.col("Company_name").isNotNull())
        .withColumn("period", parse_period("Date"))
        .where(F.col("period").isNotNull())
        .groupBy("Company_name", "Account_number", "period")
        .agg(F.sum("Cost").alias("balance"))
    )
    w = Window.partitionBy("Company_name", "Account_number", F.year("period")).orderBy("period")
    prev_balance = F.lag("balance").over(w)
    return balances.select(
        "Company_name", "Account_number", "period", "balance",
        F.lag("period").over(w).alias("prev_period"),
        F.when(prev_balance.isNull(), F.col("balance"))
        .otherwise(exact_difference(F.col("balance"), prev_balance)).alias("movement"),
    )


def consolidating_report(ledger: DataFrame, company: str = CONSOLIDATED_COMPANY) -> DataFrame:
    """Per account and period: every company's amount side by side (a map),
    the subsidiaries' sum and the consolidated amount."""
    per_company = (
        ledger.withColumn("period", parse_period("Date"))
        .where(F.col("period").isNotNull() & F.col("Company_name").isNotNull())
        .groupBy("Account_number", "period", "Company_name")
        .agg(F.sum("Cost").alias("amount"))
    )
    return per_company.groupBy("Account_number", "period").agg(
        F.map_from_entries(F.collect_list(F.struct("Company_name", "amount"))).alias("by_company"),
        F.sum(F.when(F.col("Company_name") != company, F.col("amount"))).cast("decimal(38,10)")
        .alias("subsidiaries"),
        F.sum(F.when(F.col("Company_name") == company, F.col("amount"))).cast("decimal(38,10)")
        .alias("consolidated"),
    )


def category_company_rollup(ledger: DataFrame) -> DataFrame:
    """Totals by category and company, category subtotals and a grand total.

    ``level`` tells a subtotal (1) or the grand total (0) apart from a group
    whose own category or company is NULL (2).
    """
    return (
        ledger.rollup("GL_Category", "Company_name")
        .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_rows"),
             F.sum("Cost").alias("net_cost"))
        .select(
            F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
            .cast("int").alias("level"),
            "GL_Category", "Company_name", "n_rows", "net_cost",
        )
    )


def top_accounts_by_company(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Each company's ``k`` accounts with the largest absolute net amount."""
    nets = (
        ledger.where(F.col("Company_name").isNotNull())
        .groupBy("Company_name", "Account_number")
        .agg(F.sum("Cost").alias("net_cost"))
    )
    w = Window.partitionBy("Company_name").orderBy(F.abs("net_cost").desc(), F.col("Account_number").asc())
    return (
        nets.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Company_name", F.col("rank").cast("int").alias("rank"), "Account_number", "net_cost")
    )


def cost_outliers(ledger: DataFrame, min_rows: int = 5, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` sample standard deviations from their
    (company, account) mean, for groups with at least ``min_rows`` rows.

    Group statistics are aggregated map-side, then joined back to the rows;
    adaptive execution splits the join when one group is very large.
    """
    keys = ["Company_name", "Account_number"]
    stats = (
        ledger.where(F.col("Company_name").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("Cost").cast("double").alias("_mean"),
             F.stddev_samp("Cost").alias("_sd"))
        .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
    )
    z = (F.col("Cost").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        ledger.join(stats, keys)
        .where(F.abs(F.col("Cost").cast("double") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
        .select("file_name", "Company_name", "Account_number", "Date", "Cost", z.alias("z"))
    )


def approx_distinct_accounts_by_company(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per company (NULL company
    included); relative standard deviation ``rsd``."""
    return ledger.groupBy("Company_name").agg(
        F.approx_count_distinct("Account_number", rsd).alias("accounts_estimate"))


def approx_cost_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category.

    Each value is an amount of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("Cost", [0.5, 0.9, 0.99], accuracy)
    return (
        ledger.groupBy("GL_Category").agg(q.alias("_q"))
        .select("GL_Category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


# Reference SQL (DuckDB) over the tables registered as views.
PERIOD_SQL = """CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
  THEN CAST(try_strptime({d}, '%m/%d/%Y') AS DATE) END"""
_P = PERIOD_SQL.format(d="Date")

CATEGORY_QUARTER_TOTALS_SQL = f"""
SELECT Company_name, GL_Category, CAST(year(p) AS INTEGER) AS year, CAST(quarter(p) AS INTEGER) AS quarter,
       count(*) AS n_rows, CAST(sum(CAST(Cost AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS net_cost
FROM (SELECT *, {_P} AS p FROM ledger_history) l
GROUP BY Company_name, GL_Category, year(p), quarter(p)
"""

COMPANY_PERIOD_NET_SQL = f"""
SELECT Company_name, {_P} AS period, sum(Cost) AS net_cost,
       count(DISTINCT Account_number) AS accounts, count(DISTINCT file_name) AS files
FROM ledger_history GROUP BY Company_name, period
"""

YTD_PERIOD_MOVEMENT_SQL = f"""
WITH b AS (
  SELECT Company_name, Account_number, {_P} AS period, sum(Cost) AS balance
  FROM ledger_history WHERE Company_name IS NOT NULL AND {_P} IS NOT NULL
  GROUP BY Company_name, Account_number, period)
SELECT Company_name, Account_number, period, balance,
       lag(period) OVER w AS prev_period,
       CAST(CASE WHEN lag(balance) OVER w IS NULL THEN balance ELSE balance - lag(balance) OVER w END
            AS DECIMAL(38,10)) AS movement
FROM b
WINDOW w AS (PARTITION BY Company_name, Account_number, year(period) ORDER BY period)
"""

CONSOLIDATING_REPORT_SQL = f"""
WITH pc AS (
  SELECT Account_number, {_P} AS period, Company_name, sum(Cost) AS amount
  FROM ledger_history WHERE {_P} IS NOT NULL AND Company_name IS NOT NULL
  GROUP BY Account_number, period, Company_name)
SELECT Account_number, period, map_from_entries(list(struct_pack(k := Company_name, v := amount))) AS by_company,
       CAST(sum(amount) FILTER (WHERE Company_name <> 'All Locations') AS DECIMAL(38,10)) AS subsidiaries,
       CAST(sum(amount) FILTER (WHERE Company_name = 'All Locations') AS DECIMAL(38,10)) AS consolidated
FROM pc GROUP BY Account_number, period
"""

CATEGORY_COMPANY_ROLLUP_SQL = """
SELECT CAST(CASE grouping(GL_Category, Company_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER)
         AS level,
       GL_Category, Company_name, count(*) AS n_rows, sum(Cost) AS net_cost
FROM ledger_history GROUP BY ROLLUP (GL_Category, Company_name)
"""

TOP_ACCOUNTS_BY_COMPANY_SQL = """
SELECT Company_name, CAST(rank AS INTEGER) AS rank, Account_number, net_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY Company_name ORDER BY abs(net_cost) DESC, Account_number ASC) AS rank
  FROM (SELECT Company_name, Account_number, sum(Cost) AS net_cost FROM ledger_history
        WHERE Company_name IS NOT NULL GROUP BY Company_name, Account_number) n) r
WHERE rank <= 5
"""

COST_OUTLIERS_SQL = """
WITH s AS (
  SELECT Company_name, Account_number, count(*) AS n, CAST(avg(Cost) AS DOUBLE) AS mean,
         stddev_samp(CAST(Cost AS DOUBLE)) AS sd
  FROM ledger_history WHERE Company_name IS NOT NULL GROUP BY Company_name, Account_number)
SELECT l.file_name, l.Company_name, l.Account_number, l.Date, l.Cost,
       (CAST(l.Cost AS DOUBLE) - s.mean) / s.sd AS z
FROM ledger_history l JOIN s ON s.Company_name = l.Company_name AND s.Account_number = l.Account_number
WHERE s.n >= 5 AND s.sd > 0 AND abs(CAST(l.Cost AS DOUBLE) - s.mean) > 3 * s.sd
"""
