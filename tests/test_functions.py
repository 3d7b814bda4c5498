"""Column functions on odd inputs: strict period parsing, whole-number
accounts, amount cell states, header labels and cent rounding."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions import (
    account_number_from_text,
    amount_cell_state,
    calendar_parts,
    label_text,
    parse_period,
)


def test_parse_period_is_strict(spark):
    labels = ["03/31/2024", "3/31/2024", "02/30/2024", "02/29/2024", "12/31/20245",
              "2023-06-30 00:00:00", "Q2 2023", "03/31/2024\n", " 03/31/2024", None]
    df = spark.createDataFrame([(x,) for x in labels], "d string")
    got = dict(df.select("d", parse_period("d").alias("p")).collect())
    assert got["03/31/2024"] == dt.date(2024, 3, 31) and got["02/29/2024"] == dt.date(2024, 2, 29)
    assert all(got[x] is None for x in labels if x not in ("03/31/2024", "02/29/2024"))

def test_periods_are_read_as_by_their_format(spark):
    labels = [f"{m:02}/{d:02}/{y}" for m in range(14) for d in range(33) for y in ("0000", "0001", "1582", "1900", "2023", "2024", "9999")]
    df = spark.createDataFrame([(x,) for x in labels], "d string").select("d", parse_period("d").alias("p"))
    assert df.where(~F.col("p").eqNullSafe(F.try_to_date("d", "MM/dd/yyyy"))).count() == 0
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString().lower()  # slow for each row


def test_calendar_parts(spark):
    row = spark.createDataFrame([(dt.date(2024, 8, 15),)], "d date").select(*calendar_parts("d")).first()
    assert tuple(row) == (2024, 3, 8, 15)


def test_account_numbers(spark):
    values = {"40123": 40123, "40123.0": 40123, "040123": 40123, "40123.5": None, " 40123": None,
              "Total": None, "": None, "-40123": None, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in values], "v string")
    got = dict(df.select("v", account_number_from_text("v").alias("a")).collect())
    assert got == values


def test_amount_states(spark):
    cases = [("number", "12.5", "number"), ("error", "#REF!", "missing"), ("text", "N/A", "missing"),
             ("text", "", "missing"), ("text", "<NA>", "missing"), ("text", "-", "invalid"),
             ("text", "tbd", "invalid"), ("text", "12.5", "invalid"), ("date", "2024-01-31", "invalid"),
             ("text", "nan", "missing"), ("text", "n/a ", "invalid")]
    df = spark.createDataFrame([c[:2] for c in cases], "kind string, value string")
    got = [r.s for r in df.select(amount_cell_state("kind", "value").alias("s")).collect()]
    assert got == [c[2] for c in cases]


def test_labels_render_dates_and_keep_text(spark):
    df = spark.createDataFrame([("date", "2024-03-31"), ("text", " North "), ("number", "2024")],
                               "kind string, value string")
    assert [r.l for r in df.select(label_text("kind", "value").alias("l")).collect()] == \
        ["03/31/2024", " North ", "2024"]
