"""Declared schemas and the business constants shared by every job.

Schemas are declared rather than inferred so that two inputs can never
disagree on a type and a scan never needs an inference pass.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Company label of the consolidated entity whose column should equal the sum
# of the other companies of a sheet.
CONSOLIDATED_COMPANY = "All Locations"

# Income and expense accounts: both bounds are inclusive.
ACCOUNT_LOW = 40000
ACCOUNT_HIGH = 100000

# Absolute difference above which a consolidated total counts as a mismatch.
MISMATCH_TOLERANCE = Decimal("0.000001")

# Period labels are parsed with this pattern only (two-digit month and day).
PERIOD_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Month names as period labels abbreviate them.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Leading and trailing white space, as removed before comparing labels.
EDGE_SPACE_REGEX = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"

# Text amount cells read as missing, as spreadsheet readers treat them by
# default: the empty string and these exact spellings.
MISSING_AMOUNT_TOKENS = (
    "", "N/A", "NA", "n/a", "#N/A", "NULL", "null", "nan", "NaN", "None", "<NA>",
)

# Amount type of the long and enriched ledger, and of the fact.
AMOUNT_TYPE = T.DecimalType(28, 10)
CENTS_TYPE = T.DecimalType(18, 2)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("company_names_row", T.IntegerType()),
    T.StructField("date_row", T.IntegerType()),
    T.StructField("metric_row", T.IntegerType()),
    T.StructField("data_start_row", T.IntegerType()),
    T.StructField("first_col_name", T.StringType()),
    T.StructField("second_col_name", T.StringType()),
    T.StructField("output_csv", T.StringType()),
])

CHART_SCHEMA = T.StructType([
    T.StructField("Account_no", T.LongType()),
    T.StructField("GL_Name", T.StringType()),
    T.StructField("GL_Category", T.StringType()),
])

WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
])

WORKBOOK_CONTENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

ENTITY_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    *CHART_SCHEMA.fields,
])

GROUP_BALANCES_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("Company_name", T.StringType()),
    T.StructField("Account_number", T.LongType()),
    T.StructField("period", T.DateType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("Cost", CENTS_TYPE),
])

CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("Account_number", T.LongType()),
    T.StructField("Company_name", T.StringType()),
    T.StructField("GL_Category", T.StringType()),
    T.StructField("Cost", AMOUNT_TYPE),
    T.StructField("Date", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

LONG_LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("Account_number", T.LongType()),
    T.StructField("Account_name", T.StringType()),
    T.StructField("Company_name", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Metric", T.StringType()),
    T.StructField("Cost", AMOUNT_TYPE),
])

# The six columns a long ledger is profiled on (positions and files excluded).
PROFILED_COLUMNS = ["Account_number", "Account_name", "Company_name", "Date", "Metric", "Cost"]

FACT_COLUMNS = ["ledger_id", "Account_number", "GL_Category", "Company_name", "Date", "cost"]
