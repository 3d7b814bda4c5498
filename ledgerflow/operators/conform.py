"""The conformed ledger and the income statement drawn from it.

The accumulated ledger keeps what was delivered: reruns, several spellings of a
company, periods in many forms, and the categories of the day. Conforming gives
one row per delivered row, with one name per company, a date per period and the
current chart's categories, so that reports need no repairs of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import period_day
from ledgerflow.operators.chart import CHART_BROADCAST_ROWS, MAPPING_DEDUP_SQL, account_categories, normal_form
from ledgerflow.operators.history import LEDGER_DEDUP_RERUNS_SQL, ledger_dedup_reruns
from ledgerflow.schemas import EDGE_SPACE_REGEX
from ledgerflow.session import broadcast_if_at_most, stage_table, staged_small

TOTAL_TYPE = "decimal(38,10)"
# Most period labels that are broadcast to the ledger.
PERIODS_BROADCAST_ROWS = 1_000_000


def company_names(ledger: DataFrame) -> DataFrame:
    """``(label, name)``: for every company label as stored the one name of that
    company. Labels that differ only in case or surrounding white space are one
    company; it has its most frequent spelling, the first in binary order where
    several are equally frequent."""
    labels = stage_table(ledger.where(F.col("Company_name").isNotNull()).groupBy(F.col("Company_name").alias("label")).agg(
        F.count(F.lit(1)).alias("n")), "company_labels")
    spelled = labels.select("label", "n", normal_form("label").alias("form"), F.regexp_replace("label", EDGE_SPACE_REGEX, "").alias("spelling"))
    names = spelled.groupBy("form", "spelling").agg(F.sum("n").alias("n")).groupBy("form").agg(
        F.min(F.struct(-F.col("n"), "spelling")).alias("first")).select("form", F.col("first.spelling").alias("name"))
    return spelled.join(names, "form").select("label", "name")


def conformed_ledger(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """The ledger without full reruns, with one name per company, the day of
    each period (NULL if the label names none) and the category that the
    current chart gives the account (NULL if none)."""
    rows = stage_table(ledger_dedup_reruns(ledger), "without_reruns")
    names = broadcast_if_at_most(company_names(rows), CHART_BROADCAST_ROWS)
    categories = broadcast_if_at_most(account_categories(chart), CHART_BROADCAST_ROWS)
    # Reading a period takes long, and few different labels fill the ledger.
    labels = rows.select(F.col("Date").alias("_date")).where("_date is not null").distinct()
    periods = staged_small(labels.select("_date", period_day("_date").alias("period")), "periods", PERIODS_BROADCAST_ROWS)
    return (
        rows.drop("GL_Category")
        .join(names, rows["Company_name"] == names["label"], "left")
        .join(categories, "Account_number", "left")
        .join(periods, rows["Date"] == periods["_date"], "left")
        .select("Account_number", F.col("name").alias("Company_name"), "GL_Category", "Cost", "period", "file_name")
    )


def income_statement_yoy(conformed: DataFrame) -> DataFrame:
    """Each company's amount per category and month beside that of the same
    month a year earlier.

    A company reports a month if it has any row in it, and only such months have
    lines: one for each category with rows in the month or a year earlier. A
    category without rows counts 0; ``prior_amount`` and ``change`` are NULL if
    the company did not report the earlier month at all.
    """
    monthly = (
        conformed.where(F.col("Company_name").isNotNull() & F.col("period").isNotNull())
        .groupBy("Company_name", F.year("period").alias("year"), F.month("period").alias("month"), "GL_Category")
        .agg(F.sum("Cost").alias("cost"))
    )
    # Every sum counts in its own month and, as the earlier one, a year later.
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    line = monthly.select("*", sides).groupBy("Company_name", (F.col("year") + F.col("later")).alias("year"), "month", "GL_Category").agg(
        F.sum(F.when(F.col("later") == 0, F.col("cost"))).alias("amount"),
        F.sum(F.when(F.col("later") == 1, F.col("cost"))).alias("prior"),
        F.sum(F.when(F.col("later") == 0, F.col("cost")).otherwise(-F.col("cost"))).alias("change"),
    )
    month = Window.partitionBy("Company_name", "year", "month")
    reported = {c: F.max(F.col(c).isNotNull()).over(month) for c in ("amount", "prior")}
    zero = F.lit(0).cast(TOTAL_TYPE)
    return (
        line.withColumns({"_reported": reported["amount"], "_compared": reported["prior"]})
        .where("_reported")
        .select("Company_name", "year", "month", "GL_Category",
                F.coalesce("amount", zero).alias("amount"),
                F.when(F.col("_compared"), F.coalesce("prior", zero)).alias("prior_amount"),
                F.when(F.col("_compared"), F.col("change")).alias("change"))
    )


# Reference SQL (DuckDB) over the tables registered as views.
CONFORMED_LEDGER_SQL = rf"""
WITH rows AS ({LEDGER_DEDUP_RERUNS_SQL}),
chart AS ({MAPPING_DEDUP_SQL}),
labels AS (
  SELECT Company_name AS label, regexp_replace(Company_name, '{EDGE_SPACE_REGEX}', '', 'g') AS spelling, count(*) AS n
  FROM rows WHERE Company_name IS NOT NULL GROUP BY Company_name),
names AS (
  SELECT lower(spelling) AS form, spelling AS name FROM labels GROUP BY spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY sum(n) DESC, spelling) = 1),
dates AS (
  SELECT Date, upper(regexp_replace(Date, '{EDGE_SPACE_REGEX}', '', 'g')) AS t FROM rows WHERE Date IS NOT NULL GROUP BY Date),
periods AS (
  SELECT Date, CAST(CASE
    WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9:]+)?') THEN try_strptime(split_part(t, ' ', 1), '%m/%d/%Y')
    WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9:]+)?') THEN try_strptime(split_part(t, ' ', 1), '%Y-%m-%d')
    WHEN regexp_full_match(t, 'Q[1-4] [0-9]{{4}}')
      THEN last_day(make_date(CAST(t[4:] AS INTEGER), 3 * CAST(t[2:2] AS INTEGER), 1))
    WHEN regexp_full_match(t, '[A-Z]{{3}} [0-9]{{4}}') THEN last_day(CAST(try_strptime('1 ' || t, '%d %b %Y') AS DATE))
    END AS DATE) AS period FROM dates)
SELECT r.Account_number, n.name AS Company_name, c.GL_Category, r.Cost, p.period, r.file_name
FROM rows r
LEFT JOIN labels l ON l.label = r.Company_name
LEFT JOIN names n ON n.form = lower(l.spelling)
LEFT JOIN chart c ON c.Account_no = r.Account_number
LEFT JOIN periods p ON p.Date = r.Date
"""

INCOME_STATEMENT_YOY_SQL = f"""
WITH l AS (
  SELECT Company_name, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, GL_Category, sum(Cost) AS amount
  FROM ({CONFORMED_LEDGER_SQL}) WHERE Company_name IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
reported AS (SELECT DISTINCT Company_name, year, month FROM l),
lines AS (
  SELECT Company_name, year, month, GL_Category FROM l
  UNION SELECT l.Company_name, l.year + 1, l.month, GL_Category FROM l
        JOIN reported r ON r.Company_name = l.Company_name AND r.year = l.year + 1 AND r.month = l.month),
both_years AS (
  SELECT x.*, CAST(coalesce(a.amount, 0) AS DECIMAL(38,10)) AS amount,
         CASE WHEN r.year IS NOT NULL THEN CAST(coalesce(b.amount, 0) AS DECIMAL(38,10)) END AS prior_amount
  FROM lines x
  LEFT JOIN l a ON a.Company_name = x.Company_name AND a.year = x.year AND a.month = x.month
               AND a.GL_Category IS NOT DISTINCT FROM x.GL_Category
  LEFT JOIN l b ON b.Company_name = x.Company_name AND b.year = x.year - 1 AND b.month = x.month
               AND b.GL_Category IS NOT DISTINCT FROM x.GL_Category
  LEFT JOIN reported r ON r.Company_name = x.Company_name AND r.year = x.year - 1 AND r.month = x.month)
SELECT *, amount - prior_amount AS change FROM both_years
"""
