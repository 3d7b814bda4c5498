"""Quality checks over the accumulated enriched ledger.

The ledger is append-only and has no key: reruns append whole workbooks
again, labels drift in case and spacing, and accounts change category between
loads. These checks find such problems with grouped aggregates; grouping on
whole rows first collapses repeated copies map-side, so a block of copies
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_period
from ledgerflow.operators.chart import ENRICHED_CTE, normal_form
from ledgerflow.operators.parse import PARSE_CTES
from ledgerflow.schemas import LEDGER_COLUMNS
from ledgerflow.session import staged_small

# Most names of workbooks that are broadcast to the ledger.
FILES_BROADCAST_ROWS = 1_000_000


def company_name_variants(ledger: DataFrame) -> DataFrame:
    """Company labels that differ only in case or surrounding white space."""
    return (
        ledger.where(F.col("Company_name").isNotNull())
        .groupBy(normal_form("Company_name").alias("normal_form"))
        .agg(
            F.array_sort(F.collect_set("Company_name")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def recategorised_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts carrying two or more categories (NULL counted) across loads."""
    categories = F.array_sort(F.collect_set("GL_Category"))
    has_null = F.bool_or(F.col("GL_Category").isNull())
    return (
        ledger.groupBy("Account_number")
        .agg(categories.alias("categories"), has_null.alias("has_null"),
             F.count(F.lit(1)).alias("rows"))
        .where(F.size("categories") + F.col("has_null").cast("int") >= 2)
    )


def mapping_coverage_by_file(ledger: DataFrame) -> DataFrame:
    """Per loaded workbook: rows, rows without a category, and their share."""
    return (
        ledger.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("GL_Category").isNull()).alias("unmapped_rows"))
        .withColumn("unmapped_share", F.col("unmapped_rows") / F.col("rows"))
    )


def duplicate_loads(ledger: DataFrame) -> DataFrame:
    """Workbooks appended k >= 2 times in full: every distinct row of the file
    occurs exactly k times.

    Rows are only compared in workbooks whose row with the smallest hash occurs
    more than once. All others hold a row that occurs once, so they were not
    repeated in full, and none of their rows is shuffled."""
    same_file = F.col("file_name").eqNullSafe(F.col("_file"))
    hashed = ledger.select("file_name", F.xxhash64(*LEDGER_COLUMNS).alias("_hash"))
    least = staged_small(hashed.groupBy(F.col("file_name").alias("_file")).agg(F.min("_hash").alias("_least")),
                         "least_hashes", FILES_BROADCAST_ROWS)
    repeated = staged_small(
        hashed.join(least, same_file & (F.col("_hash") == F.col("_least")))
        .groupBy("_file").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("_file"),
        "repeated_files", FILES_BROADCAST_ROWS)
    candidates = ledger.join(repeated, same_file, "left_semi")
    per_row = candidates.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return (
        per_row.groupBy("file_name")
        .agg(F.min("k").alias("_kmin"), F.max("k").alias("copies"),
             F.count(F.lit(1)).alias("rows_per_copy"))
        .where((F.col("_kmin") == F.col("copies")) & (F.col("copies") >= 2))
        .select("file_name", "copies", "rows_per_copy")
    )


def ledger_dedup_reruns(ledger: DataFrame) -> DataFrame:
    """The ledger with one copy of each workbook that was appended several
    times in full; every other row, repeats included, stays as it is."""
    rerun = staged_small(duplicate_loads(ledger).select("file_name"), "reruns", FILES_BROADCAST_ROWS)
    untouched = ledger.join(rerun, "file_name", "left_anti")
    once = ledger.join(rerun, "file_name", "left_semi").dropDuplicates()
    return untouched.select(*LEDGER_COLUMNS).unionByName(once.select(*LEDGER_COLUMNS))


def merge_replace_by_file(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The ledger after a batch replaces, per workbook name, all earlier rows
    of every ``file_name`` it delivers; other workbooks keep their rows."""
    delivered = new_rows.select("file_name").distinct()
    kept = ledger.join(delivered, "file_name", "left_anti").select(*LEDGER_COLUMNS)
    return kept.unionByName(new_rows.select(*LEDGER_COLUMNS))


def date_parse_failures(ledger: DataFrame) -> DataFrame:
    """Raw period labels that do not parse as ``MM/dd/yyyy`` (NULL included),
    with the number of rows carrying each."""
    return (
        ledger.where(parse_period("Date").isNull())
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ledger_table_profile(ledger: DataFrame) -> DataFrame:
    """One-row profile of the stored ledger."""
    period = parse_period("Date")
    main = ledger.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("Company_name").isNull()).alias("null_company"),
        F.count_if(F.col("GL_Category").isNull()).alias("null_category"),
        F.count_if(period.isNull()).alias("bad_dates"),
        F.count_if(F.col("Cost") < 0).alias("negative_costs"),
        F.min(period).alias("min_period"),
        F.max(period).alias("max_period"),
        F.count_distinct("file_name").alias("files"),
    )
    distinct_rows = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_records"))
    stacked = main.unionByName(distinct_rows, allowMissingColumns=True)
    merged = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
    return merged.select("row_count", "null_company", "null_category", "bad_dates",
                         "duplicate_records", "negative_costs", "min_period", "max_period", "files")


# Reference SQL (DuckDB) over the tables registered as views.
PERIOD_SQL = """CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
  THEN CAST(try_strptime({d}, '%m/%d/%Y') AS DATE) END"""

COMPANY_NAME_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(Company_name, '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT Company_name)) AS variants, count(*) AS rows
FROM ledger_history WHERE Company_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Company_name) >= 2
"""

RECATEGORISED_ACCOUNTS_SQL = """
SELECT Account_number,
       coalesce(list_sort(list(DISTINCT GL_Category) FILTER (WHERE GL_Category IS NOT NULL)), []) AS categories,
       bool_or(GL_Category IS NULL) AS has_null, count(*) AS rows
FROM ledger_history GROUP BY Account_number
HAVING count(DISTINCT GL_Category) + CAST(bool_or(GL_Category IS NULL) AS INTEGER) >= 2
"""

MAPPING_COVERAGE_BY_FILE_SQL = """
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE GL_Category IS NULL) AS unmapped_rows,
       (count(*) FILTER (WHERE GL_Category IS NULL)) / count(*) AS unmapped_share
FROM ledger_history GROUP BY file_name
"""

DUPLICATE_LOADS_SQL = """
SELECT file_name, max(k) AS copies, count(*) AS rows_per_copy FROM (
  SELECT Account_number, Company_name, GL_Category, Cost, Date, file_name, count(*) AS k
  FROM ledger_history GROUP BY ALL) r
GROUP BY file_name HAVING min(k) = max(k) AND max(k) >= 2
"""

LEDGER_DEDUP_RERUNS_SQL = f"""
WITH reruns AS ({DUPLICATE_LOADS_SQL})
SELECT * FROM ledger_history WHERE file_name NOT IN (SELECT file_name FROM reruns)
UNION ALL
SELECT DISTINCT * FROM ledger_history WHERE file_name IN (SELECT file_name FROM reruns)
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT Date, count(*) AS rows FROM ledger_history
WHERE {PERIOD_SQL.format(d='Date')} IS NULL GROUP BY Date
"""

LEDGER_TABLE_PROFILE_SQL = f"""
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE Company_name IS NULL) AS null_company,
       count(*) FILTER (WHERE GL_Category IS NULL) AS null_category,
       count(*) FILTER (WHERE {PERIOD_SQL.format(d='Date')} IS NULL) AS bad_dates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_history)) AS duplicate_records,
       count(*) FILTER (WHERE Cost < 0) AS negative_costs,
       min({PERIOD_SQL.format(d='Date')}) AS min_period,
       max({PERIOD_SQL.format(d='Date')}) AS max_period,
       count(DISTINCT file_name) AS files
FROM ledger_history
"""

LEDGER_REPLACE_BY_FILE_SQL = f"""WITH {PARSE_CTES},
{ENRICHED_CTE}
SELECT * FROM ledger_history WHERE file_name NOT IN (SELECT file_name FROM enriched)
UNION ALL
SELECT * FROM enriched
"""
