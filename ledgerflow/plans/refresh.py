"""Ingest and star schema as one job on catalog tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.star import attach_dimension_keys, star_tables
from ledgerflow.plans.ingest import STAR_TABLES, ingest_workbook_files
from ledgerflow.schemas import LEDGER_SCHEMA, MANIFEST_SCHEMA
from ledgerflow.session import run_folder
from ledgerflow.sources.ledger_table import read_ledger_table
from ledgerflow.sources.sinks import append_catalog_table, overwrite_catalog_table
from ledgerflow.sources.tables import read_catalog_table, read_chart_csv

log = logging.getLogger(__name__)


def refresh_catalog(spark: SparkSession, database: str, files: DataFrame, chart_csv: str, export_root: str,
                    registry: str = "tb_manifest", ledger: str = "ledger") -> DataFrame:
    """Load new workbooks and rebuild the star schema, all in one database.

    Reads the table ``registry`` and the account chart from a CSV file, loads
    the registered workbooks among ``files`` (``path``, ``content``) and appends
    their rows to the table ``ledger``. Then replaces the three dimensions and
    the fact, rows and schemas, from the whole ledger. Returns the stored fact
    with the ids of its members in the stored dimensions.

    The first table that cannot be read or written ends the run with its error;
    tables written before it stay as they are then. New rows reach the ledger
    in one append, after all workbooks are decoded.
    """
    manifest = read_catalog_table(spark, f"{database}.{registry}", MANIFEST_SCHEMA)
    loaded = f"{run_folder(spark, 'refresh')}/ledger"
    status = ingest_workbook_files(spark, manifest, files, read_chart_csv(spark, chart_csv), export_root, loaded)
    log.info("sheets by status: %s", {r["status"]: r["count"] for r in status.groupBy("status").count().collect()})
    if not status.isEmpty():
        append_catalog_table(read_ledger_table(spark, loaded), f"{database}.{ledger}")

    tables = star_tables(read_catalog_table(spark, f"{database}.{ledger}", LEDGER_SCHEMA))
    for name in STAR_TABLES:
        log.info("wrote %s: %d rows", name, overwrite_catalog_table(tables[name], f"{database}.{name}"))
    accounts, companies, dates, fact = (spark.table(f"{database}.{name}") for name in STAR_TABLES)
    return attach_dimension_keys(fact, accounts, companies, dates)
