"""Sheet layout: which cells of a registered sheet are labels, keys and amounts.

A registered sheet is a distinct manifest row resolved to its workbook path.
Its layout names three 1-based header rows (company, date, metric) and the
caption row ``data_start_row``; account rows start one row below it. Amount
columns run from column 3 to the last column holding a cell in the company
row. Everything here is a join or an aggregation over the cell table, so a
sheet of any width shares one schema and the work spreads over all cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cells import amount_cell_state, label_text

# Identity of one registered sheet layout inside the jobs: two 64-bit hashes
# of (path, sheet_name, file_name, layout), a 128-bit key whose collision
# odds are negligible even for billions of sheets. Cells carry this compact
# key through shuffles instead of four long strings; the names are joined
# back from the registry at the end.
SHEET_KEY = ["sheet_key", "sheet_key2"]
SHEET_NAMES = ["path", "sheet_name", "file_name", "layout"]
LAYOUT_COLUMNS = ["company_names_row", "date_row", "metric_row", "data_start_row"]


def sheet_key_columns() -> list[F.Column]:
    """The two key hashes, from columns ``path``, ``sheet_name``,
    ``file_name`` and ``layout``."""
    names = [F.col(c) for c in SHEET_NAMES]
    return [F.xxhash64(*names).alias("sheet_key"),
            F.xxhash64(F.lit("sheet"), *names).alias("sheet_key2")]


def layout_text() -> F.Column:
    """The four layout row numbers as text; NULL-safe when used as a key."""
    return F.format_string("%s,%s,%s,%s", *LAYOUT_COLUMNS)


def registered_sheets(manifest: DataFrame) -> DataFrame:
    """Distinct registered sheet layouts with the workbook path and sheet key.

    ``path`` is ``file_path + '/' + file_name`` and is NULL when either part
    is NULL, so such rows match no cells.
    """
    distinct = manifest.select(
        F.concat(F.col("file_path"), F.lit("/"), F.col("file_name")).alias("path"),
        "sheet_name",
        "file_name",
        layout_text().alias("layout"),
        *LAYOUT_COLUMNS,
    ).dropDuplicates()
    return distinct.select(*sheet_key_columns(), *distinct.columns)


def cells_of_registered_sheets(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells of every registered sheet, keyed by sheet and carrying its layout.

    The registry is far smaller than the cells; the planner broadcasts it
    when its measured size allows and shuffles both sides otherwise.
    """
    sheets = registered_sheets(manifest)
    return cells.join(sheets, ["path", "sheet_name"]).select(
        *SHEET_KEY, *LAYOUT_COLUMNS, "row_idx", "col_idx", "kind", "value")


def with_sheet_names(df: DataFrame, manifest: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Attach the registry's ``names`` (default path and sheet_name) to rows
    keyed by sheet; one registry row per key, so rows are never multiplied."""
    registry = registered_sheets(manifest).select(*SHEET_KEY, *(names or ["path", "sheet_name"]))
    return df.join(registry, SHEET_KEY)


def amount_bounds(sheet_cells: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per registered sheet, ``last_col``: the last column with a company-row
    cell. Only columns from 3 on matter (amount columns are 3..last_col), so
    the bound is taken from the per-column label aggregate, which is small."""
    labels = column_labels(sheet_cells) if labels is None else labels
    return (
        labels.where(F.col("has_company"))
        .groupBy(*SHEET_KEY)
        .agg(F.max("col_idx").alias("last_col"))
    )


def column_labels(sheet_cells: DataFrame) -> DataFrame:
    """Per column from 3 on of every registered sheet: its company, date and
    metric labels, whether each of the three header cells exists, and whether
    a body cell of the column holds an invalid amount (``has_invalid``).

    One aggregation over the cells serves labels, column bounds and sheet
    rejection alike, so those share a single pass over the cell table.
    """
    row = F.col("row_idx")
    in_header = row.isin(F.col("company_names_row"), F.col("date_row"), F.col("metric_row"))
    invalid = (row > F.col("data_start_row")) & (amount_cell_state("kind", "value") == "invalid")
    cells = sheet_cells.where((F.col("col_idx") >= 3) & (in_header | invalid)).select(
        *SHEET_KEY, "col_idx", "row_idx", "company_names_row", "date_row", "metric_row",
        label_text("kind", "value").alias("_label"), invalid.alias("_invalid"))

    def pick(row_col: str) -> F.Column:
        return F.max(F.when(row == F.col(row_col), F.col("_label")))

    def present(row_col: str) -> F.Column:
        return F.count_if(row == F.col(row_col)) > 0

    return cells.groupBy(*SHEET_KEY, "col_idx").agg(
        pick("company_names_row").alias("Company_name"),
        pick("date_row").alias("Date"),
        pick("metric_row").alias("Metric"),
        present("company_names_row").alias("has_company"),
        present("date_row").alias("has_date"),
        present("metric_row").alias("has_metric"),
        F.bool_or(F.col("_invalid")).alias("has_invalid"),
    )


def amount_columns(sheet_cells: DataFrame) -> DataFrame:
    """One row per amount column (3..last_col) of every registered sheet."""
    return (
        amount_bounds(sheet_cells)
        .where(F.col("last_col") >= 3)
        .select(*SHEET_KEY, F.explode(F.sequence(F.lit(3), F.col("last_col"))).alias("col_idx"))
    )


def sheet_headers(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Company, date and metric label of every amount column of every
    registered sheet; NULL where the header cell is absent.

    Blank labels are not filled from neighbours, and columns right of the
    last company label are not listed.
    """
    sc = cells_of_registered_sheets(manifest, cells)
    headers = amount_columns(sc).join(column_labels(sc), [*SHEET_KEY, "col_idx"], "left")
    return with_sheet_names(headers, manifest).select(
        "path", "sheet_name", "col_idx", "Company_name", "Date", "Metric")


def header_gaps(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Amount columns lacking a company, date or metric label, and columns
    right of the labelled range that hold body data the parser ignores."""
    sc = cells_of_registered_sheets(manifest, cells)
    labels = column_labels(sc)
    in_range = amount_columns(sc).join(labels, [*SHEET_KEY, "col_idx"], "left")
    issue = F.explode(F.array_compact(F.array(
        F.when(~F.coalesce(F.col("has_company"), F.lit(False)), F.lit("no_company")),
        F.when(~F.coalesce(F.col("has_date"), F.lit(False)), F.lit("no_date")),
        F.when(~F.coalesce(F.col("has_metric"), F.lit(False)), F.lit("no_metric")),
    )))
    gaps = in_range.select(*SHEET_KEY, "col_idx", issue.alias("issue"))

    bounds = amount_bounds(sc, labels)
    unlabelled = (
        sc.where(F.col("row_idx") > F.col("data_start_row"))
        .join(bounds, SHEET_KEY, "left")
        .where(F.col("col_idx") > F.greatest(F.coalesce(F.col("last_col"), F.lit(2)), F.lit(2)))
        .select(*SHEET_KEY, "col_idx", F.lit("unlabelled_column").alias("issue"))
        .distinct()
    )
    issues = gaps.unionByName(unlabelled)
    return with_sheet_names(issues, manifest).select(
        "path", "sheet_name", "col_idx", "issue").dropDuplicates()


# Reference SQL (DuckDB) over the tables registered as views. The fragments
# below are shared by the parsing queries.
SHEET_CELLS_CTES = r"""
sheets AS (
  SELECT DISTINCT file_path || '/' || file_name AS path, sheet_name, file_name,
         company_names_row, date_row, metric_row, data_start_row,
         file_path || '/' || file_name || '|' || sheet_name || '|' || file_name || '|'
           || coalesce(CAST(company_names_row AS VARCHAR), 'n') || ','
           || coalesce(CAST(date_row AS VARCHAR), 'n') || ','
           || coalesce(CAST(metric_row AS VARCHAR), 'n') || ','
           || coalesce(CAST(data_start_row AS VARCHAR), 'n') AS sid
  FROM tb_manifest
),
c AS (
  SELECT s.*, x.row_idx, x.col_idx, x.kind, x.value
  FROM sheet_cells x JOIN sheets s ON x.path = s.path AND x.sheet_name = s.sheet_name
),
bounds AS (
  SELECT sid, max(col_idx) AS last_col FROM c WHERE row_idx = company_names_row GROUP BY sid
),
labels AS (
  SELECT sid, col_idx,
         max(CASE WHEN row_idx = company_names_row THEN lbl END) AS Company_name,
         max(CASE WHEN row_idx = date_row THEN lbl END) AS Date,
         max(CASE WHEN row_idx = metric_row THEN lbl END) AS Metric,
         bool_or(row_idx = company_names_row) AS has_company,
         bool_or(row_idx = date_row) AS has_date,
         bool_or(row_idx = metric_row) AS has_metric
  FROM (SELECT *, CASE WHEN kind = 'date'
                       THEN strftime(try_strptime(value, '%Y-%m-%d'), '%m/%d/%Y')
                       ELSE value END AS lbl
        FROM c) h
  WHERE col_idx >= 3 AND row_idx IN (company_names_row, date_row, metric_row)
  GROUP BY sid, col_idx
),
amount_cols AS (
  SELECT DISTINCT s.sid, s.path, s.sheet_name, g.col_idx
  FROM sheets s JOIN bounds b ON s.sid = b.sid,
       LATERAL (SELECT unnest(range(3, b.last_col + 1)) AS col_idx) g
)"""

SHEET_HEADERS_BODY = """
SELECT a.path, a.sheet_name, CAST(a.col_idx AS INTEGER) AS col_idx, l.Company_name, l.Date, l.Metric
FROM amount_cols a LEFT JOIN labels l ON l.sid = a.sid AND l.col_idx = a.col_idx
"""

SHEET_HEADERS_SQL = f"WITH {SHEET_CELLS_CTES}\n{SHEET_HEADERS_BODY}"

HEADER_GAPS_SQL = f"""
WITH {SHEET_CELLS_CTES},
in_range AS (
  SELECT a.path, a.sheet_name, a.col_idx, coalesce(l.has_company, false) AS hc,
         coalesce(l.has_date, false) AS hd, coalesce(l.has_metric, false) AS hm
  FROM amount_cols a LEFT JOIN labels l ON l.sid = a.sid AND l.col_idx = a.col_idx
)
SELECT DISTINCT path, sheet_name, CAST(col_idx AS INTEGER) AS col_idx, issue FROM (
  SELECT path, sheet_name, col_idx, 'no_company' AS issue FROM in_range WHERE NOT hc
  UNION ALL SELECT path, sheet_name, col_idx, 'no_date' FROM in_range WHERE NOT hd
  UNION ALL SELECT path, sheet_name, col_idx, 'no_metric' FROM in_range WHERE NOT hm
  UNION ALL
  SELECT c.path, c.sheet_name, c.col_idx, 'unlabelled_column'
  FROM c LEFT JOIN bounds b ON b.sid = c.sid
  WHERE c.row_idx > c.data_start_row AND c.col_idx > greatest(coalesce(b.last_col, 2), 2)
) u
"""
