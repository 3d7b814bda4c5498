"""Structured Streaming over the landing folder and the ledger.

Arrivals come as a stream of landing-folder listing rows (``path``,
``modified_at``, ...). Each micro-batch parses only the sheets of the
workbooks that arrived in it. Progress lives in the query's checkpoint, and
what a micro-batch writes is named by its batch id, so a batch replayed after a
failure or restart adds nothing twice: each workbook lands exactly once.
Late workbooks (restating old periods) are processed like any other; nothing
is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.chart import enrich_ledger
from ledgerflow.operators.parse import parse_trial_balance
from ledgerflow.operators.reconcile import consolidation_check_by_sheet
from ledgerflow.schemas import LEDGER_SCHEMA, WORKBOOK_FILES_SCHEMA
from ledgerflow.sources.files import replace_text
from ledgerflow.sources.ledger_table import append_ledger

BATCH_COLUMN = "stream_batch"


def read_listing_stream(spark: SparkSession, listing_folder: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Listing rows appended to ``listing_folder`` as Parquet files, read as a
    stream in arrival order (oldest listing file first)."""
    reader = spark.readStream.schema(WORKBOOK_FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(listing_folder)


def read_ledger_stream(spark: SparkSession, ledger_folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Enriched ledger rows appended to ``ledger_folder``, read as a stream."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(ledger_folder)


def arrived_sheets(arrivals: DataFrame, manifest: DataFrame, cells: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Manifest rows and cells restricted to the workbooks in ``arrivals``."""
    paths = arrivals.select("path").distinct()
    registered = manifest.withColumn(
        "path", F.concat(F.col("file_path"), F.lit("/"), F.col("file_name")))
    return (registered.join(paths, "path", "left_semi").drop("path"),
            cells.join(paths, "path", "left_semi"))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def _trigger(writer, available_now: bool, interval: str):
    """Process what is available and stop, or keep running every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_incremental_ingest(listing: DataFrame, manifest: Callable[[], DataFrame],
                             cells: Callable[[], DataFrame], chart: DataFrame, ledger_path: str, checkpoint: str,
                             available_now: bool = True, interval: str = "1 minute", name: str = "stream") -> StreamingQuery:
    """Ingest workbooks as their listing rows arrive: parse and enrich each
    arrival's registered sheets and append the rows to the ledger table.

    Each micro-batch is one commit, known by the stream's ``name`` and the
    batch's number. Streams that append to one table need different names.

    ``manifest`` and ``cells`` open their tables. They are called for every
    micro-batch: a table opened once would never show what lands later."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        arrived_manifest, arrived_cells = arrived_sheets(batch, manifest().dropDuplicates(), cells())
        rows = enrich_ledger(parse_trial_balance(arrived_manifest, arrived_cells), chart)
        append_ledger(rows, ledger_path, f"{name}-{batch_id}")

    writer = listing.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_sheet_mismatch_alerts(listing: DataFrame, manifest: Callable[[], DataFrame],
                                cells: Callable[[], DataFrame], alerts_folder: str, checkpoint: str,
                                available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Check each arriving workbook's consolidation per sheet, date, metric and
    account, and append the failing lines to ``alerts_folder``. Both tables
    are opened anew for every micro-batch."""

    def check(batch: DataFrame, batch_id: int) -> None:
        arrived_manifest, arrived_cells = arrived_sheets(batch, manifest().dropDuplicates(), cells())
        alerts = consolidation_check_by_sheet(parse_trial_balance(arrived_manifest, arrived_cells))
        _write_batch(alerts, alerts_folder, batch_id)

    writer = listing.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_company_totals(ledger_rows: DataFrame, totals_folder: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running net amount and row count per company (NULL included) over an
    append-only stream of ledger rows; the state lives in the checkpoint and
    each micro-batch publishes the full per-company table. It is written beside
    the earlier one; then the name in ``latest`` is replaced, so readers
    (:func:`read_company_totals`) always find one that is whole."""
    totals = ledger_rows.groupBy("Company_name").agg(
        F.sum("Cost").alias("net_cost"), F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{totals_folder}/{BATCH_COLUMN}={batch_id}")
        replace_text(batch.sparkSession, f"{totals_folder}/latest", f"{BATCH_COLUMN}={batch_id}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Rows written by the micro-batches of a stream, without the batch column."""
    return spark.read.parquet(folder).select(*columns)


def read_company_totals(spark: SparkSession, totals_folder: str) -> DataFrame:
    """The totals as last published."""
    latest = spark.read.text(f"{totals_folder}/latest").first()["value"]
    return spark.read.parquet(f"{totals_folder}/{latest}")
