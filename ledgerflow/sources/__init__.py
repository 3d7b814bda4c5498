"""Readers and writers: table folders, CSV, XLSX workbooks and the sinks."""
