"""Why a consolidated amount differs from the sum of its subsidiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import CONSOLIDATED_COMPANY

LINE = ["group_id", "Metric", "month", "Account_number"]
AMOUNT = "decimal(38,2)"


def mismatch_causes(balances: DataFrame) -> DataFrame:
    """Per group, metric, month and account whose consolidated amount differs
    from the others' sum: the ``difference`` and what explains it.

    An explanation says that the consolidated amount leaves out one or two
    companies (counts them 0 times), doubles them (2) or has their sign wrong
    (-1), and fits to the cent. One company is a better explanation than two.
    ``status`` is ``explained`` if one explanation remains, whose ``causes`` map
    the companies to those numbers; else ``ambiguous`` or ``unexplained``.

    Pairs are found by a join on the amount that the second company has to add,
    so the companies of a group never meet all with all.
    """
    amounts = balances.groupBy("group_id", "Metric", F.trunc("period", "month").alias("month"), "Account_number", "Company_name").agg(
        F.sum("Cost").cast(AMOUNT).alias("amount"))
    total = F.col("Company_name") == CONSOLIDATED_COMPANY
    lines = amounts.groupBy(*LINE).agg(
        F.sum(F.when(total, F.col("amount")).otherwise(-F.col("amount"))).cast(AMOUNT).alias("difference"),
        F.bool_or(total).alias("_total"), F.bool_or(~total).alias("_others"),
    ).where("_total and _others and difference != 0").select(*LINE, "difference")

    # What a company adds to the difference if it is counted 0, 2 or -1 times instead of once.
    amount = F.col("amount")
    ways = F.array(*[F.struct(F.lit(times).alias("times"), added.cast(AMOUNT).alias("adds"))
                     for times, added in ((0, -amount), (2, amount), (-1, -amount - amount))])
    causes = (
        amounts.where(~total & (amount != 0)).join(lines, LINE)
        .select(*LINE, "difference", "Company_name", F.explode(ways).alias("way"))
        .select(*LINE, "difference", "Company_name", F.struct("Company_name", "way.times").alias("cause"), F.col("way.adds").alias("adds"))
    )
    single = causes.where("adds = difference").select(*LINE, F.array("cause").alias("causes"))
    first = causes.select(*LINE, F.col("Company_name").alias("_first"), F.col("cause").alias("_cause"),
                          (F.col("difference") - F.col("adds")).cast(AMOUNT).alias("adds"))
    pairs = first.join(causes, [*LINE, "adds"]).where("_first < Company_name").select(*LINE, F.array("_cause", "cause").alias("causes"))

    alone = F.size("causes") == 1
    found = single.union(pairs).groupBy(*LINE).agg(
        F.count_if(alone).alias("_alone"), F.count_if(~alone).alias("_pairs"),
        F.min(F.when(alone, F.col("causes"))).alias("_cause"), F.min(F.when(~alone, F.col("causes"))).alias("_pair"))
    best = F.coalesce(F.when(F.col("_alone") > 0, F.col("_alone")), "_pairs", F.lit(0))
    return lines.join(found, LINE, "left").select(
        *LINE, "difference",
        F.when(best == 1, "explained").when(best > 1, "ambiguous").otherwise("unexplained").alias("status"),
        F.when(best == 1, F.map_from_entries(F.coalesce("_cause", "_pair"))).alias("causes"))


# Reference SQL (DuckDB) over the tables registered as views.
MISMATCH_CAUSES_SQL = """
WITH amounts AS (
  SELECT group_id, Metric, CAST(date_trunc('month', period) AS DATE) AS month, Account_number, Company_name, sum(Cost) AS amount
  FROM group_balances GROUP BY ALL),
lines AS (
  SELECT group_id, Metric, month, Account_number,
         sum(CASE WHEN Company_name = 'All Locations' THEN amount ELSE -amount END) AS difference
  FROM amounts GROUP BY ALL
  HAVING difference <> 0 AND bool_or(Company_name = 'All Locations') AND bool_or(Company_name <> 'All Locations')),
ways AS (
  SELECT l.*, Company_name AS company, t.times, (t.times - 1) * amount AS adds
  FROM lines l JOIN amounts a USING (group_id, Metric, month, Account_number), (VALUES (0), (2), (-1)) t(times)
  WHERE Company_name <> 'All Locations' AND amount <> 0),
explanations AS (
  SELECT group_id, Metric, month, Account_number, 1 AS size, MAP {company: times} AS causes FROM ways WHERE adds = difference
  UNION ALL
  SELECT group_id, Metric, month, Account_number, 2, MAP {a.company: a.times, b.company: b.times}
  FROM ways a JOIN ways b USING (group_id, Metric, month, Account_number)
  WHERE a.company < b.company AND a.adds + b.adds = a.difference),
best AS (
  SELECT group_id, Metric, month, Account_number, count(*) AS n, first(causes) AS causes FROM (
    SELECT *, min(size) OVER (PARTITION BY group_id, Metric, month, Account_number) AS least FROM explanations) e
  WHERE size = least GROUP BY ALL)
SELECT l.group_id, l.Metric, l.month, l.Account_number, CAST(l.difference AS DECIMAL(38,2)) AS difference,
       CASE WHEN b.n = 1 THEN 'explained' WHEN b.n > 1 THEN 'ambiguous' ELSE 'unexplained' END AS status,
       CASE WHEN b.n = 1 THEN b.causes END AS causes
FROM lines l LEFT JOIN best b USING (group_id, Metric, month, Account_number)
"""
