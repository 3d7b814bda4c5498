"""Versions of every delivered balance, with the time in which each was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.parse import PARSE_CTES

BALANCE = ["Company_name", "Account_number", "Date", "Metric"]


def restatement_history(long_ledger: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """One row per version of a balance (company, account, date and metric).

    Each workbook that holds a balance delivers one amount, the sum of its rows.
    A version is an unbroken run of deliveries with equal amounts, in order of
    arrival (then of path): an amount that returns after another one is a new
    version. ``valid_to`` is when the next version arrived, NULL for the last.
    Rows without an account or company, and workbooks that the landing folder
    doesn't list, are left out.
    """
    delivered = (
        long_ledger.where(F.col("Account_number").isNotNull() & F.col("Company_name").isNotNull())
        .groupBy(*BALANCE, "path").agg(F.sum("Cost").alias("cost"))
        .join(workbook_files.select("path", "modified_at"), "path")
    )
    # Both windows and the aggregates below share one distribution: the rows of a balance.
    deliveries = Window.partitionBy(*BALANCE).orderBy("modified_at", "path")
    place = F.row_number().over(deliveries)
    changed = ~F.col("cost").eqNullSafe(F.lag("cost").over(deliveries)) | (place == 1)
    starts = delivered.select(
        "*", place.alias("_place"), changed.alias("_changed"),
        F.count(F.lit(1)).over(Window.partitionBy(*BALANCE)).alias("_all")).where("_changed")
    return starts.select(
        *BALANCE, F.row_number().over(deliveries).alias("version"), "cost", "path",
        F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(deliveries).alias("valid_to"),
        (F.coalesce(F.lead("_place").over(deliveries), F.col("_all") + 1) - F.col("_place")).cast("bigint").alias("deliveries"))


# Reference SQL (DuckDB) over the tables registered as views.
RESTATEMENT_HISTORY_SQL = f"""WITH {PARSE_CTES},
delivered AS (
  SELECT Company_name, Account_number, Date, Metric, p.path, modified_at, sum(Cost) AS cost
  FROM parsed p JOIN workbook_files f ON f.path = p.path
  WHERE Account_number IS NOT NULL AND Company_name IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY Company_name, Account_number, Date, Metric ORDER BY modified_at, path) AS version
  FROM (SELECT *, cost IS DISTINCT FROM lag(cost) OVER (
          PARTITION BY Company_name, Account_number, Date, Metric ORDER BY modified_at, path) AS changed FROM delivered) c),
versions AS (
  SELECT Company_name, Account_number, Date, Metric, CAST(version AS INTEGER) AS version, min(cost) AS cost,
         first(path ORDER BY modified_at, path) AS path, min(modified_at) AS valid_from, count(*) AS deliveries
  FROM runs GROUP BY Company_name, Account_number, Date, Metric, version)
SELECT Company_name, Account_number, Date, Metric, version, cost, path, valid_from,
       lead(valid_from) OVER (PARTITION BY Company_name, Account_number, Date, Metric ORDER BY version) AS valid_to, deliveries
FROM versions
"""
