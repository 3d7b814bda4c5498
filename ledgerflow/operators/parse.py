"""Parsing registered sheets into the long ledger, and the checks around it.

The long ledger has one row per non-missing amount cell of a registered
sheet, carrying its account (columns 1 and 2 of its row) and the company,
date and metric labels of its column. The whole manifest is parsed in one
job: every step is a join or an aggregation over the cell table keyed by
sheet and row or column, so no sheet is ever gathered into a single task.
A sheet with a non-numeric amount that is not a missing-value spelling is
rejected as a whole, without stopping the other sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cells import (
    account_number_from_text,
    amount_cell_state,
    amount_from_text,
    label_text,
)
from ledgerflow.operators.layout import (
    SHEET_CELLS_CTES,
    SHEET_KEY,
    amount_bounds,
    cells_of_registered_sheets,
    registered_sheets,
    with_sheet_names,
)

# Rows of a sheet that are parsed in one place.
SLICE_ROWS = 256
# Cells that one task sorts at most, about, however large the cell table is.
CELLS_PER_TASK = 1_000_000


def amount_area(sheet_cells: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Body cells (below the caption row) of the amount columns, each with its
    ``state``: ``number``, ``missing`` or ``invalid``."""
    bounds = amount_bounds(sheet_cells) if bounds is None else bounds
    return (
        sheet_cells.where(
            (F.col("row_idx") > F.col("data_start_row")) & (F.col("col_idx") >= 3))
        .join(bounds, SHEET_KEY)
        .where(F.col("col_idx") <= F.col("last_col"))
        .withColumn("state", amount_cell_state("kind", "value"))
    )


def sheet_column_profile(sheet_cells: DataFrame) -> DataFrame:
    """Per sheet column from 3 on: its company, date and metric labels, its
    first and last body row, the sheet's last labelled column (``_last_col``)
    and whether the sheet holds an invalid amount (``_rejected``).

    Built from a single aggregation of the cells per sheet and column,
    followed by a window over each sheet's columns (a group bounded by the
    sheet's width), so the cell table is read once for all of it.
    """
    row, col = F.col("row_idx"), F.col("col_idx")
    in_header = row.isin(F.col("company_names_row"), F.col("date_row"), F.col("metric_row"))
    in_body = row > F.col("data_start_row")
    headers = ["company_names_row", "date_row", "metric_row"]
    # Picking labels takes a sort. Body cells have none: those of a column are
    # united before, by their hash.
    cells = sheet_cells.where((col >= 3) & (in_header | in_body)).select(
        *SHEET_KEY, "col_idx", *[F.coalesce(row == F.col(c), F.lit(False)).alias(c) for c in headers],
        F.when(in_header, label_text("kind", "value")).alias("_label"),
        (in_body & (amount_cell_state("kind", "value") == "invalid")).alias("_invalid"), F.when(in_body, row).alias("_row"))
    cells = cells.groupBy(*SHEET_KEY, "col_idx", *headers, "_label").agg(
        F.bool_or("_invalid").alias("_invalid"), F.min("_row").alias("_first_row"), F.max("_row").alias("_last_row"))

    def pick(header: str) -> F.Column:
        return F.max(F.when(F.col(header), F.col("_label")))

    per_column = cells.groupBy(*SHEET_KEY, "col_idx").agg(
        pick("company_names_row").alias("Company_name"),
        pick("date_row").alias("Date"),
        pick("metric_row").alias("Metric"),
        F.bool_or("company_names_row").alias("_has_company"),
        F.bool_or(F.col("_invalid")).alias("_has_invalid"),
        F.min("_first_row").alias("_first_row"),
        F.max("_last_row").alias("_last_row"),
    )
    sheet = Window.partitionBy(*SHEET_KEY)
    bounded = per_column.withColumn(
        "_last_col", F.max(F.when(F.col("_has_company"), col)).over(sheet))
    return bounded.withColumn(
        "_rejected",
        F.coalesce(F.max(F.col("_has_invalid") & (col <= F.col("_last_col"))).over(sheet),
                   F.lit(False)))


def rejected_sheet_keys(profile: DataFrame) -> DataFrame:
    """Sheet keys of sheets holding an invalid amount, from the column profile."""
    return profile.where(F.col("_rejected")).select(*SHEET_KEY).distinct()


def _slice(row: F.Column) -> F.Column:
    return F.floor(row / SLICE_ROWS).cast("int")


def column_directory(profile: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per slice of ``SLICE_ROWS`` rows of every sheet that parses: the
    sheet's path, sheet and file name, and ``labels``, from each amount column
    with data there to its labels. Columns right of the last company label and
    rejected sheets are left out."""
    names = sheets.select(*SHEET_KEY, "path", "sheet_name", "file_name")
    slices = F.explode(F.sequence(_slice(F.col("_first_row")), _slice(F.col("_last_row")))).alias("_slice")
    column = F.struct("col_idx", F.struct("Company_name", "Date", "Metric"))
    return (
        profile.where((F.col("col_idx") <= F.col("_last_col")) & ~F.col("_rejected") & F.col("_last_row").isNotNull())
        .select(*SHEET_KEY, column.alias("_column"), slices)
        .join(names, SHEET_KEY)
        .groupBy(*SHEET_KEY, "_slice")
        .agg(*[F.any_value(c).alias(c) for c in ("path", "sheet_name", "file_name")],
             F.map_from_entries(F.collect_list("_column")).alias("labels"))
    )


def parse_registered_cells(sheet_cells: DataFrame, sheets: DataFrame,
                           keep_key: bool = False, profile: DataFrame | None = None,
                           n_cells: int = 0) -> DataFrame:
    """Long ledger of cells already tagged with their sheet key and layout;
    ``sheets`` is the registry (:func:`registered_sheets`) giving each key its
    path, sheet and file name. ``keep_key`` also keeps the sheet key;
    ``profile`` reuses an already computed :func:`sheet_column_profile`. With
    ``n_cells``, the size of the cell table, a large one is dealt to as many
    tasks as it needs, so the memory of a task doesn't grow with the table.

    The cell table is read twice: once for the per-column directory (labels,
    column bounds, rejected sheets and names) and once for the body. Body cells
    are shuffled once, by slices of a sheet's rows. There each row's account
    and name reach its amount cells through a window over the row, and the
    directory's row for the slice gives the labels of all its columns.
    """
    profile = sheet_column_profile(sheet_cells) if profile is None else profile
    col = F.col("col_idx")
    body = sheet_cells.where(
        (F.col("row_idx") > F.col("data_start_row")) & ((col <= 2) | (F.col("kind") == "number")))
    # Cluster by slice explicitly: a join on the sheet key alone would otherwise
    # satisfy the window's distribution and keep a whole sheet in one task.
    part = [*SHEET_KEY, "_slice"]
    row = Window.partitionBy(*part, "row_idx")
    tasks = -(-n_cells // CELLS_PER_TASK)
    few = tasks <= int(sheet_cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amounts = (
        body.select(*SHEET_KEY, _slice(F.col("row_idx")).alias("_slice"), "row_idx", "col_idx", "value")
        .repartition(*([] if few else [tasks]), *part)
        .select("*", F.max(F.when(col == 1, F.col("value"))).over(row).alias("_account_text"),
                F.max(F.when(col == 2, F.col("value"))).over(row).alias("Account_name"))
        .where(col >= 3)
    )
    return (
        amounts.join(column_directory(profile, sheets), part)
        .withColumn("_labels", F.try_element_at("labels", "col_idx"))
        .where(F.col("_labels").isNotNull())
        .select(
            "path",
            "sheet_name",
            "row_idx",
            "col_idx",
            "file_name",
            account_number_from_text("_account_text").alias("Account_number"),
            "Account_name",
            "_labels.Company_name",
            "_labels.Date",
            "_labels.Metric",
            amount_from_text("value").alias("Cost"),
            *(SHEET_KEY if keep_key else []),
        )
    )


def parse_trial_balance(manifest: DataFrame, cells: DataFrame, n_cells: int = 0) -> DataFrame:
    """Parse every registered sheet into the long ledger. ``n_cells`` is the
    size of a large cell table (:func:`parse_registered_cells`).

    Columns: path, sheet_name, row_idx, col_idx, file_name, Account_number,
    Account_name, Company_name, Date, Metric, Cost. Zero amounts, NULL
    accounts and ``Total`` rows are kept; filtering is the enrichment's job.
    """
    return parse_registered_cells(cells_of_registered_sheets(manifest, cells),
                                  registered_sheets(manifest), n_cells=n_cells)


def rejected_sheets(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Registered sheets (path, sheet_name) holding an invalid amount cell."""
    amounts = amount_area(cells_of_registered_sheets(manifest, cells))
    rejected = amounts.where(F.col("state") == "invalid").select(*SHEET_KEY).distinct()
    return with_sheet_names(rejected, manifest).select("path", "sheet_name").distinct()


def bad_amount_cells(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Amount-area cells that are not numbers, with a verdict: ``missing``
    (read as no amount) or ``invalid`` (rejects the whole sheet)."""
    amounts = amount_area(cells_of_registered_sheets(manifest, cells))
    return (
        with_sheet_names(amounts.where(F.col("kind") != "number"), manifest)
        .select(
            "path", "sheet_name", "row_idx", "col_idx", "kind", "value",
            F.when(F.col("state") == "missing", F.lit("missing"))
            .otherwise(F.lit("invalid")).alias("verdict"),
        )
        .dropDuplicates()
    )


def skipped_body_rows(manifest: DataFrame, cells: DataFrame) -> DataFrame:
    """Body rows whose column-1 cell is absent or not a whole number, such as
    ``Total`` lines, with the number of non-missing amount cells they hold."""
    sc = cells_of_registered_sheets(manifest, cells)
    bounds = amount_bounds(sc)
    in_amounts = F.col("col_idx").between(F.lit(3), F.col("last_col"))
    not_missing = amount_cell_state("kind", "value") != "missing"
    rows = (
        sc.where(F.col("row_idx") > F.col("data_start_row"))
        .join(bounds, SHEET_KEY, "left")
        .groupBy(*SHEET_KEY, "row_idx")
        .agg(
            F.max(F.when(F.col("col_idx") == 1, F.col("value"))).alias("label"),
            F.count_if(F.coalesce(in_amounts & not_missing, F.lit(False))).alias("amount_cells"),
        )
    )
    return (
        with_sheet_names(rows.where(account_number_from_text("label").isNull()), manifest)
        .select("path", "sheet_name", "row_idx", "label", "amount_cells")
        .dropDuplicates()
    )


# Reference SQL (DuckDB) over the tables registered as views.
AMOUNT_STATE_SQL = """CASE WHEN kind = 'number' THEN 'number'
            WHEN kind = 'error' OR (kind = 'text' AND value IN
              ('', 'N/A', 'NA', 'n/a', '#N/A', 'NULL', 'null', 'nan', 'NaN', 'None', '<NA>'))
            THEN 'missing' ELSE 'invalid' END"""

ACCOUNT_FROM_TEXT_SQL = """CASE WHEN regexp_full_match({v}, '[0-9]+(\\.0+)?')
            THEN TRY_CAST(split_part({v}, '.', 1) AS BIGINT) END"""

PARSE_CTES = f"""{SHEET_CELLS_CTES},
amounts AS (
  SELECT c.*, {AMOUNT_STATE_SQL} AS state
  FROM c JOIN bounds b ON b.sid = c.sid
  WHERE c.row_idx > c.data_start_row AND c.col_idx >= 3 AND c.col_idx <= b.last_col
),
keys AS (
  SELECT sid, row_idx, max(CASE WHEN col_idx = 1 THEN value END) AS acct,
         max(CASE WHEN col_idx = 2 THEN value END) AS Account_name
  FROM c WHERE row_idx > data_start_row AND col_idx <= 2 GROUP BY sid, row_idx
),
parsed_sid AS (
  SELECT a.sid, a.path, a.sheet_name, a.row_idx, a.col_idx, a.file_name,
         {ACCOUNT_FROM_TEXT_SQL.format(v='k.acct')} AS Account_number,
         k.Account_name, l.Company_name, l.Date, l.Metric,
         TRY_CAST(a.value AS DECIMAL(28,10)) AS Cost
  FROM amounts a
  LEFT JOIN keys k ON k.sid = a.sid AND k.row_idx = a.row_idx
  LEFT JOIN labels l ON l.sid = a.sid AND l.col_idx = a.col_idx
  WHERE a.state = 'number'
    AND a.sid NOT IN (SELECT sid FROM amounts WHERE state = 'invalid')
),
parsed AS (SELECT * EXCLUDE (sid) FROM parsed_sid)"""

PARSE_TRIAL_BALANCE_SQL = f"WITH {PARSE_CTES}\nSELECT * FROM parsed"

BAD_AMOUNT_CELLS_SQL = f"""WITH {PARSE_CTES}
SELECT DISTINCT path, sheet_name, row_idx, col_idx, kind, value,
       CASE WHEN state = 'missing' THEN 'missing' ELSE 'invalid' END AS verdict
FROM amounts WHERE kind <> 'number'
"""

SKIPPED_BODY_ROWS_SQL = f"""WITH {PARSE_CTES}
SELECT DISTINCT path, sheet_name, row_idx, label, amount_cells FROM (
  SELECT c.path, c.sheet_name, c.row_idx,
         max(CASE WHEN c.col_idx = 1 THEN c.value END) AS label,
         CAST(count(*) FILTER (WHERE c.col_idx BETWEEN 3 AND b.last_col
                               AND {AMOUNT_STATE_SQL.replace('kind', 'c.kind').replace('value', 'c.value')} <> 'missing')
              AS BIGINT) AS amount_cells
  FROM c LEFT JOIN bounds b ON b.sid = c.sid
  WHERE c.row_idx > c.data_start_row
  GROUP BY c.sid, c.path, c.sheet_name, c.row_idx
) r
WHERE {ACCOUNT_FROM_TEXT_SQL.format(v='label')} IS NULL
"""

