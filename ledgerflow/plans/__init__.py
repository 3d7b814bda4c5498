"""End-to-end jobs: ingest, export, star-schema builds, and every job run
over a table folder."""
