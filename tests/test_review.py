"""Category suggestions reach a useful held-out accuracy on the chart, and
balance scores flag what is out of line."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.chart import mapping_dedup
from ledgerflow.operators.review import (balance_anomalies, balance_profile, categories_by_name, learn_name_categories, nearest_accounts,
                                         suggest_categories)
from ledgerflow.sources.tables import TableFolder

CHART = "Account_no long, GL_Name string, GL_Category string"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_held_out_accuracy(spark, request, folder):
    chart = TableFolder(spark, request.getfixturevalue(folder)).chart()
    truth = mapping_dedup(chart).where(F.col("GL_Category").isNotNull())
    held_out = F.pmod(F.xxhash64("Account_no"), F.lit(5)) == 0
    train_accounts = truth.where(~held_out).select("Account_no")
    train = chart.join(train_accounts, "Account_no", "left_semi")
    test = truth.where(held_out).select(F.col("Account_no").alias("Account_number"),
                                        F.col("GL_Category").alias("truth"), "GL_Name")
    got = suggest_categories(test, train, name_col="GL_Name").join(test, "Account_number")
    stats = got.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("suggested_category") == F.col("truth")).alias("hits")).first()
    majority = truth.where(~held_out).groupBy("GL_Category").count().agg(F.max("count")).first()[0]
    baseline = majority / truth.where(~held_out).count()
    accuracy = stats.hits / stats.n
    assert stats.n == test.count()
    # Income and expense categories interleave across number ranges, which
    # caps what number neighbours can tell; still far above the majority guess.
    assert accuracy > 0.35 and accuracy > 5 * baseline, (accuracy, baseline)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_names_of_entity_accounts_tell_the_category(spark, request, folder):
    accounts = TableFolder(spark, request.getfixturevalue(folder)).entity_accounts()
    known = accounts.where(F.col("GL_Category").isNotNull())
    held_out = F.pmod(F.xxhash64("row_id"), F.lit(5)) == 0
    test = known.where(held_out).withColumnRenamed("GL_Category", "truth")
    found = categories_by_name(test, *learn_name_categories(known.where(~held_out)))
    n, hits = found.agg(F.count(F.lit(1)), F.count_if(F.col("suggested_category") == F.col("truth"))).first()
    assert n == test.count() and hits > 0.8 * n, hits / n


def test_names_with_typing_errors_and_without_any_word(spark):
    # Made-up accounts.
    accounts = [("Office rent", "Premises"), ("RENT 12", "Premises"), ("Payroll tax", "Staff"), ("Payroll", "Staff"), ("Bonus", "Staff")]
    known = spark.createDataFrame(accounts, "GL_Name string, GL_Category string")
    asked = spark.createDataFrame([("offce rnt",), ("Payrol ",), ("4711",), ("",), (None,), (None,), ("xyz",)], "GL_Name string")
    found = categories_by_name(asked, *learn_name_categories(known)).collect()
    assert len(found) == 7 and {r.GL_Name: r.suggested_category for r in found} == {
        "offce rnt": "Premises", "Payrol ": "Staff", "4711": "Staff", "": "Staff", None: "Staff", "xyz": "Staff"}


def test_every_account_gets_the_nearest_category(spark):
    chart = spark.createDataFrame([(40000, "Sales", "Revenue"), (52000, "Rent", "Premises")], CHART)
    far = spark.createDataFrame([(99999,), (40500,), (1,), (None,)], "Account_number long")
    got = {r.Account_number: (r.suggested_category, r.nearest_distance)
           for r in suggest_categories(far, chart, neighbours=1).collect()}
    assert got == {99999: ("Premises", 47999), 40500: ("Revenue", 500), 1: ("Revenue", 39999)}
    assert suggest_categories(far, chart.limit(0)).where("suggested_category is not null").count() == 0


def test_nearest_accounts_equal_a_full_search(spark):
    numbers = sorted({(7919 * k * k) % 60000 + 40000 for k in range(300)})
    charted = spark.createDataFrame([(n, "x") for n in numbers[::2]], "Account_no long, GL_Category string")
    wanted = spark.createDataFrame([(n,) for n in numbers], "Account_number long")
    got = {}
    for r in nearest_accounts(wanted, charted, 3).collect():
        got.setdefault(r.Account_number, []).append(r.distance)
    want = {n: sorted(abs(n - m) for m in numbers[::2] if m != n)[:3] for n in numbers}
    assert {n: sorted(d) for n, d in got.items()} == want


def test_telling_names_outweigh_distant_numbers(spark):
    # Made-up chart: names tell the category, numbers don't.
    chart = spark.createDataFrame(
        [(50000 + 10 * k, f"{('Rent', 'Payroll')[k % 2]} {site}", ("Premises", "Staff")[k % 2])
         for k, site in enumerate(["North", "South", "East", "West", "Main", "Hill"])], CHART)
    new = spark.createDataFrame([(51000, "Rent of warehouse"), (51010, "PAYROLL, night shift"), (51020, None)],
                                "Account_number long, name string")
    got = {r.Account_number: r.suggested_category for r in suggest_categories(new, chart, name_col="name").collect()}
    assert got[51000] == "Premises" and got[51010] == "Staff" and got[51020]


def test_only_the_unusual_amount_is_flagged(spark):
    # Made-up balances of six periods, one of them restated by a second workbook.
    history = [(40000, "North", "Revenue", Decimal(1000 + 10 * m), f"0{m}/28/2024", f"{m}.xlsx") for m in range(1, 7)]
    history.append((40000, "North", "Revenue", Decimal(1035), "03/28/2024", "3b.xlsx"))
    profile = balance_profile(spark.createDataFrame(history, "Account_number long, Company_name string, GL_Category string, "
        "Cost decimal(28,10), Date string, file_name string"))
    rows = [("a", 40000, "North", "Actual", 1040), ("b", 40000, "North", "Actual", 1045), ("b", 40000, "North", "Budget", 1050),
            ("c", 40000, "North", "Actual", 9000), ("c", 41000, "North", "Actual", 5), ("c", 40000, None, "Actual", 5)]
    batch = spark.createDataFrame(
        [(p, "S", 6, 3, a, c, m, "07/28/2024", Decimal(v)) for p, a, c, m, v in rows],
        "path string, sheet_name string, row_idx int, col_idx int, Account_number long, Company_name string, "
        "Metric string, Date string, Cost decimal(28,10)")
    got = [(r.path, r.Metric, int(r.amount), r.unusual) for r in balance_anomalies(profile, batch).collect()]
    assert sorted(got, key=str) == sorted([
        ("a", "Actual", 1040, False), ("b", "Actual", 1045, False), ("b", "Budget", 1050, False),
        ("c", "Actual", 9000, True), ("c", "Actual", 5, None), ("c", "Actual", 5, None)], key=str)
