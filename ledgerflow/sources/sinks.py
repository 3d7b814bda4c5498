"""Writers for the star schema, quarantine tables, catalog tables and CSV exports.

Tables are folders of Parquet (or another file format Spark writes) given by
path. The enriched ledger has a table of its own, in ``ledger_table``.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.layout import SHEET_KEY
from ledgerflow.sources.files import files_in_folders, move_into_place, remove_folder


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action on ``df``
    (such as its write), so counting costs no extra pass."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace a table's rows and schema; returns the rows written."""
    df, obs = counted(df, f"overwrite:{path}")
    df.write.format(fmt).mode("overwrite").save(path)
    return observed_rows(obs)


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> int:
    """Append rows (creating the table if needed); returns the rows written."""
    df, obs = counted(df, f"append:{path}")
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return observed_rows(obs)


# CSV settings that keep text exactly: quotes doubled inside quoted fields,
# no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_ledger_exports(long_ledger: DataFrame, exports: DataFrame, export_root: str) -> None:
    """Write the long ledger of each sheet in ``exports`` as one CSV file, at
    its ``output_csv`` below ``export_root``.

    ``exports`` has the sheet key, ``output_csv`` and the two key column names
    of every sheet to write; ``long_ledger`` carries the sheet key. Files are
    written in a folder of their own first and then renamed, so each replaces
    the earlier one as a whole.

    Header lines are rows of the same write, sorted before the amounts, so an
    export without amounts is a header alone and replaces earlier rows like
    any other. Sheets that share a destination go into one file, under the
    first of their pairs of key column names. A file is written by one task
    that streams sorted rows; its size is bounded by what a sheet can hold.
    """
    exports = exports.where(F.col("output_csv") != "")
    names = F.struct(F.coalesce("first_col_name", F.lit("_c0")), F.coalesce("second_col_name", F.lit("_c1")),
                     *[F.lit(c) for c in ("Company_name", "Date", "Metric", "Cost")])
    headers = exports.groupBy("output_csv").agg(F.min(names).alias("fields"))
    place = ["path", "sheet_name", "row_idx", "col_idx"]
    fields = F.struct("Account_number", "Account_name", "Company_name", "Date", "Metric", F.col("Cost").cast("string"))
    lines = (
        long_ledger.join(exports.select(*SHEET_KEY, "output_csv").distinct(), SHEET_KEY)
        .select("output_csv", *place, F.to_csv(fields, CSV_OPTIONS).alias("value"))
        .unionByName(headers.select("output_csv", F.to_csv("fields", CSV_OPTIONS).alias("value")),
                     allowMissingColumns=True)
    )
    spark, written = exports.sparkSession, f"{export_root.rstrip('/')}/_written-{uuid.uuid4().hex}"
    (lines.withColumn("output_csv", F.coalesce("output_csv", F.lit("")))  # never null: the writer keeps the order
     .repartition("output_csv")
     .sortWithinPartitions("output_csv", *[F.col(c).asc_nulls_first() for c in place])
     .select("output_csv", "value")
     .write.partitionBy("output_csv").text(written))
    move_into_place(spark, [(path, export_path(export_root, unquote(folder.removeprefix("output_csv="))))
                            for folder, path in files_in_folders(spark, written)])
    remove_folder(spark, written)


def export_path(export_root: str, output_csv: str) -> str:
    return f"{export_root.rstrip('/')}/{output_csv.lstrip('/')}"


def read_ledger_export(spark: SparkSession, export_root: str, output_csv: str) -> DataFrame:
    """Read back one export, with the column names of its header line."""
    path = re.sub(r"([\[\]{}*?,\\])", r"\\\1", export_path(export_root, output_csv))  # no pattern, but this very file
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True, multiLine=True)


def append_catalog_table(df: DataFrame, name: str, fmt: str | None = None) -> int:
    """Append rows to a catalog table, creating it when missing."""
    df, obs = counted(df, f"append:{name}")
    writer = df.write.mode("append")
    if fmt:
        writer = writer.format(fmt)
    writer.saveAsTable(name)
    return observed_rows(obs)


def overwrite_catalog_table(df: DataFrame, name: str, fmt: str | None = None) -> int:
    """Replace a catalog table's rows and schema."""
    df, obs = counted(df, f"overwrite:{name}")
    writer = df.write.mode("overwrite").option("overwriteSchema", "true")
    if fmt:
        writer = writer.format(fmt)
    writer.saveAsTable(name)
    return observed_rows(obs)
