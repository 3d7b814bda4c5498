"""ledgerflow: trial-balance ingestion, star-schema modelling and ledger profiling on Spark.

Every job is expressed with the DataFrame API so Catalyst and adaptive query
execution choose the physical plan. Importing the package starts no session.

Subpackages:

* ``sources``   -- table readers with declared schemas, the XLSX cell decoder,
  CSV readers and the writers (append, overwrite, replace-by-file, CSV export).
* ``functions`` -- column expressions: strict period parsing, cell decoding,
  money rounding.
* ``operators`` -- DataFrame -> DataFrame transforms: sheet layout, parsing,
  enrichment, profiling, reconciliation, star schema, reports.
* ``plans``     -- end-to-end jobs that read a table folder and write results.
* ``streaming`` -- Structured Streaming jobs over the landing folder and ledger.
"""

__version__ = "0.1.0"
