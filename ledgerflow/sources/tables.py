"""Readers for the tables the jobs consume, each with a declared schema.

A *table folder* holds one Parquet data set per table, named
``<folder>/<table>.parquet``. Column pruning and filter pushdown reach the
Parquet scan because every reader is a plain ``spark.read`` with a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.schemas import (
    CELLS_SCHEMA,
    CHART_SCHEMA,
    ENTITY_ACCOUNTS_SCHEMA,
    GROUP_BALANCES_SCHEMA,
    LEDGER_SCHEMA,
    MANIFEST_SCHEMA,
    WORKBOOK_CONTENT_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet data set with a declared schema."""
    return spark.read.schema(schema).parquet(path)


class TableFolder:
    """The input tables of a deployment, stored as Parquet under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def manifest(self) -> DataFrame:
        """Registry of workbook sheets to load (``tb_manifest``)."""
        return read_parquet(self.spark, self.path("tb_manifest"), MANIFEST_SCHEMA)

    def chart(self) -> DataFrame:
        """Account chart, the account-to-category mapping (``gl_accounts``)."""
        return read_parquet(self.spark, self.path("gl_accounts"), CHART_SCHEMA)

    def workbook_files(self) -> DataFrame:
        """Listing of the landing folder (``workbook_files``)."""
        return read_parquet(self.spark, self.path("workbook_files"), WORKBOOK_FILES_SCHEMA)

    def cells(self) -> DataFrame:
        """Decoded non-empty cells of the landed workbooks (``sheet_cells``)."""
        return read_parquet(self.spark, self.path("sheet_cells"), CELLS_SCHEMA)

    def ledger(self) -> DataFrame:
        """The accumulated enriched ledger (``ledger_history``)."""
        return read_parquet(self.spark, self.path("ledger_history"), LEDGER_SCHEMA)

    def workbooks(self) -> DataFrame:
        """Whole workbook files (``xlsx_files``): path and content."""
        return read_parquet(self.spark, self.path("xlsx_files"), WORKBOOK_CONTENT_SCHEMA)

    def workbook_manifest(self) -> DataFrame:
        """Registry of the sheets of those files (``xlsx_manifest``)."""
        return read_parquet(self.spark, self.path("xlsx_manifest"), MANIFEST_SCHEMA)

    def entity_accounts(self) -> DataFrame:
        """Local account charts of many entities (``entity_accounts``)."""
        return read_parquet(self.spark, self.path("entity_accounts"), ENTITY_ACCOUNTS_SCHEMA)

    def group_balances(self) -> DataFrame:
        """Monthly balances of company groups (``group_balances``)."""
        return read_parquet(self.spark, self.path("group_balances"), GROUP_BALANCES_SCHEMA)


def read_catalog_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a catalog table (``catalog.schema.table``), projected to ``schema``'s
    columns when given, so a deployment that registers its tables in a catalog
    can feed the same operators."""
    df = spark.table(name)
    return df.select(*[f.name for f in schema.fields]) if schema else df


def read_chart_csv(spark: SparkSession, path: str, schema: StructType | None = CHART_SCHEMA) -> DataFrame:
    """Read the account chart from CSV with a header.

    Fields may be quoted and contain commas; a doubled quote inside a quoted
    field is a quote. Text is kept exactly (no trimming). With ``schema=None``
    the column types are inferred instead of declared.
    """
    reader = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
