"""The registry of sheets, worked out from the sheets themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cells import account_number_from_text
from ledgerflow.functions.dates import period_day
from ledgerflow.operators.layout import LAYOUT_COLUMNS
from ledgerflow.schemas import EDGE_SPACE_REGEX, MANIFEST_SCHEMA

SHEET = ["path", "sheet_name"]
METRICS = ("actual", "budget")


def sheet_registry(cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per sheet with the layout that its cells show, and whether the
    registry says the ``same``, something ``different``, or the sheet is ``new``.

    Accounts begin at the first row whose first column is a whole number; the
    caption row is the last one above with a cell from the third column on.
    Above that, the date row has the most dates, the metric row the most metrics
    and the company row, of those left, the most texts; the upper one where
    several have equally many. A row that no cell speaks for is NULL.

    The cells of a row are counted before they are shuffled, so a sheet reaches
    its task as one line per row.
    """
    col, value = F.col("col_idx"), F.col("value")
    text = (F.col("kind") == "text") & (col >= 3)
    label = F.lower(F.regexp_replace(value, EDGE_SPACE_REGEX, ""))
    rows = cells.groupBy(*SHEET, "row_idx").agg(
        F.coalesce(F.bool_or((col == 1) & account_number_from_text(value).isNotNull()), F.lit(False)).alias("_account"),
        F.count_if(col >= 3).alias("_cells"),
        F.count_if((F.col("kind") == "date") & (col >= 3) | text & period_day(value).isNotNull()).alias("_dates"),
        F.count_if(text & label.isin(*METRICS)).alias("_metrics"),
        F.count_if(text).alias("_texts"))
    sheet, row = Window.partitionBy(*SHEET), F.col("row_idx")

    def richest(count: str, where) -> F.Column:
        found = F.max(F.when(where & (F.col(count) > 0), F.struct(count, (-row).alias("up")))).over(sheet)
        return -found["up"]

    first = F.min(F.when(F.col("_account"), row)).over(sheet)
    header = row < F.col("data_start_row")
    left = header & ~row.eqNullSafe(F.col("date_row")) & ~row.eqNullSafe(F.col("metric_row"))
    found = (
        rows.withColumn("_first", first)
        .withColumn("data_start_row", F.max(F.when((row < F.col("_first")) & (F.col("_cells") > 0), row)).over(sheet))
        .withColumns({"date_row": richest("_dates", header), "metric_row": richest("_metrics", header)})
        .withColumn("company_names_row", richest("_texts", left))
        .groupBy(*SHEET).agg(*[F.max(c).alias(c) for c in LAYOUT_COLUMNS])
    )
    registered = manifest.select(F.concat("file_path", F.lit("/"), "file_name").alias("path"), "sheet_name",
                                 *[F.col(c).alias(f"_{c}") for c in LAYOUT_COLUMNS], F.lit(True).alias("_registered"))
    agrees = F.lit(True)
    for c in LAYOUT_COLUMNS:
        agrees = agrees & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return found.join(registered, SHEET, "left").groupBy(*SHEET, *LAYOUT_COLUMNS).agg(
        F.when(F.max("_registered").isNull(), "new").when(F.bool_and(agrees), "same").otherwise("different").alias("status"))


def new_registrations(registry: DataFrame) -> DataFrame:
    """Registry rows for the sheets of :func:`sheet_registry` that are new and
    whose layout was found, with the usual key names and without an export."""
    known = {
        "file_path": F.regexp_extract("path", r"^(.*)/[^/]*$", 1), "file_name": F.regexp_extract("path", r"([^/]*)$", 1),
        "first_col_name": F.lit("Account_number"), "second_col_name": F.lit("Account_name"), "output_csv": F.lit(None).cast("string"),
    }
    whole = registry.where(F.col("status") == "new").dropna(subset=LAYOUT_COLUMNS)
    return whole.select(*[known.get(f.name, F.col(f.name)).alias(f.name) for f in MANIFEST_SCHEMA])


# Reference SQL (DuckDB) over the tables registered as views.
SHEET_REGISTRY_SQL = rf"""
WITH c AS (
  SELECT *, upper(regexp_replace(value, '{EDGE_SPACE_REGEX}', '', 'g')) AS t FROM sheet_cells),
marked AS (
  SELECT *, col_idx = 1 AND regexp_full_match(value, '[0-9]+(\.0+)?') AS account,
         kind = 'date' OR kind = 'text' AND (
           regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(t, '%m/%d/%Y') IS NOT NULL
           OR regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?')
           OR regexp_full_match(t, 'Q[1-4] [0-9]{{4}}')
           OR regexp_full_match(t, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC) [0-9]{{4}}')) AS dated
  FROM c),
starts AS (
  SELECT path, sheet_name, (SELECT max(x.row_idx) FROM c x WHERE x.path = s.path AND x.sheet_name = s.sheet_name AND x.col_idx >= 3
                            AND x.row_idx < s.first) AS data_start_row
  FROM (SELECT path, sheet_name, min(row_idx) FILTER (WHERE account) AS first FROM marked GROUP BY ALL) s),
head AS (
  SELECT m.path, m.sheet_name, row_idx, count(*) FILTER (WHERE dated) AS dates,
         count(*) FILTER (WHERE kind = 'text' AND t IN ('ACTUAL', 'BUDGET')) AS metrics, count(*) FILTER (WHERE kind = 'text') AS texts
  FROM marked m JOIN starts s ON s.path = m.path AND s.sheet_name = m.sheet_name
  WHERE col_idx >= 3 AND row_idx < data_start_row GROUP BY ALL),
dates AS (SELECT path, sheet_name, row_idx FROM head WHERE dates > 0
          QUALIFY row_number() OVER (PARTITION BY path, sheet_name ORDER BY dates DESC, row_idx) = 1),
metrics AS (SELECT path, sheet_name, row_idx FROM head WHERE metrics > 0
            QUALIFY row_number() OVER (PARTITION BY path, sheet_name ORDER BY metrics DESC, row_idx) = 1),
companies AS (
  SELECT path, sheet_name, row_idx FROM head WHERE texts > 0
    AND (path, sheet_name, row_idx) NOT IN (SELECT (path, sheet_name, row_idx) FROM dates UNION ALL SELECT (path, sheet_name, row_idx) FROM metrics)
  QUALIFY row_number() OVER (PARTITION BY path, sheet_name ORDER BY texts DESC, row_idx) = 1),
found AS (
  SELECT s.path, s.sheet_name, c.row_idx AS company_names_row, d.row_idx AS date_row, m.row_idx AS metric_row, s.data_start_row
  FROM starts s
  LEFT JOIN companies c ON c.path = s.path AND c.sheet_name = s.sheet_name
  LEFT JOIN dates d ON d.path = s.path AND d.sheet_name = s.sheet_name
  LEFT JOIN metrics m ON m.path = s.path AND m.sheet_name = s.sheet_name)
SELECT f.*, CASE WHEN count(r.file_name) = 0 THEN 'new'
  WHEN bool_and(r.company_names_row IS NOT DISTINCT FROM f.company_names_row AND r.date_row IS NOT DISTINCT FROM f.date_row
    AND r.metric_row IS NOT DISTINCT FROM f.metric_row AND r.data_start_row IS NOT DISTINCT FROM f.data_start_row) THEN 'same'
  ELSE 'different' END AS status
FROM found f LEFT JOIN tb_manifest r ON r.file_path || '/' || r.file_name = f.path AND r.sheet_name = f.sheet_name
GROUP BY f.path, f.sheet_name, f.company_names_row, f.date_row, f.metric_row, f.data_start_row
"""
