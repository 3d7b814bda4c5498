"""Review aids: category suggestions for uncharted accounts, and a per-company
account balance profile that scores new deliveries.

All are plain DataFrame joins and aggregates. Where entities name their accounts
tellingly, a category follows from the name alone (:func:`categories_by_name`).
For numbered charts whose names tell little, the category suggester looks
for the nearest charted account numbers (charts number accounts in ranges per
category) and for words that charted names of one category share. The balance
profile learns mean and spread of period balances per (company, account) from
the accumulated ledger with reruns removed, and scores the amounts of a new
batch against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_period
from ledgerflow.operators.chart import income_expense, mapping_dedup
from ledgerflow.operators.history import DUPLICATE_LOADS_SQL, ledger_dedup_reruns
from ledgerflow.operators.parse import PARSE_CTES
from ledgerflow.session import broadcast_if_at_most


def nearest_accounts(wanted: DataFrame, charted: DataFrame, neighbours: int) -> DataFrame:
    """For each ``Account_number`` of ``wanted``, the nearest other accounts of
    ``charted`` with their ``GL_Category`` and ``distance``, whatever the
    distance is.

    Numbers are halved again and again: two of them part at one halving, where
    they lie in sibling bands. So a number's neighbours are those at the near
    end of its sibling band at some halving, and every band only has to offer
    the few accounts at that end. Work grows with the sum of both sides.
    """
    halvings = F.explode(F.sequence(F.lit(0), F.lit(62))).alias("halving")

    def band(number: str) -> F.Column:
        return F.expr(f"shiftright({number}, halving)")

    ends = charted.select("Account_no", "GL_Category", halvings).withColumn("band", band("Account_no"))
    from_end = F.when(F.col("band") % 2 == 0, -F.col("Account_no")).otherwise(F.col("Account_no"))
    at_end = Window.partitionBy("halving", "band").orderBy(from_end)
    ends = ends.withColumn("_rank", F.row_number().over(at_end)).where(F.col("_rank") <= neighbours)
    probes = wanted.select("Account_number", halvings).withColumn("band", band("Account_number").bitwiseXOR(F.lit(1)))
    distance = F.abs(F.col("Account_no") - F.col("Account_number"))
    nearest = Window.partitionBy("Account_number").orderBy("distance", "Account_no")
    return (
        probes.join(ends.drop("_rank"), ["halving", "band"])
        .withColumn("distance", distance)
        .withColumn("_rank", F.row_number().over(nearest))
        .where(F.col("_rank") <= neighbours)
        .select("Account_number", "GL_Category", "distance")
    )


def _name_words(name: str) -> F.Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"(\p{L}{2,})")))).alias("word")


def name_votes(named: DataFrame, charted: DataFrame) -> DataFrame:
    """``(Account_number, GL_Category, weight)`` from the words of the names.

    A word votes for a category by the squared share of it among the charted
    accounts with that word, so that words of one category count and words
    found in all hardly do. An account's votes are averaged over its charted
    words.
    """
    words = charted.select("GL_Category", _name_words("GL_Name")).groupBy("word", "GL_Category").agg(
        F.count(F.lit(1)).alias("n"))
    share = F.col("n") / (F.sum("n").over(Window.partitionBy("word")) + 1)
    words = words.select("word", "GL_Category", (share * share).alias("vote"))
    own = named.select("Account_number", _name_words("name")).join(words, "word")
    known = F.size(F.collect_set("word").over(Window.partitionBy("Account_number")))
    return own.withColumn("vote", F.col("vote") / known).groupBy("Account_number", "GL_Category").agg(
        F.sum("vote").alias("weight"))


def suggest_categories(accounts: DataFrame, chart: DataFrame, neighbours: int = 3,
                       name_col: str | None = None) -> DataFrame:
    """Suggest a category for each ``Account_number`` in ``accounts``.

    The nearest ``neighbours`` charted accounts (deduplicated chart, non-NULL
    category) share one vote, each by 1 / (1 + distance); with ``name_col``,
    the words of the accounts' names add theirs (:func:`name_votes`). The
    category with the largest weight wins (ties to the nearest).
    ``confidence`` is the winner's share of the vote. Every account gets a
    suggestion if the chart has another account with a category.
    """
    charted = mapping_dedup(chart).where(F.col("GL_Category").isNotNull() & F.col("Account_no").isNotNull())
    known = accounts.where(F.col("Account_number").isNotNull())
    wanted = known.select("Account_number").distinct()
    near = nearest_accounts(wanted, charted, neighbours)
    account = Window.partitionBy("Account_number")
    votes = (
        near.groupBy("Account_number", "GL_Category")
        .agg(F.sum(1.0 / (1.0 + F.col("distance"))).alias("weight"), F.min("distance").alias("closest"))
        .withColumn("weight", F.col("weight") / F.sum("weight").over(account))
    )
    if name_col:
        named = known.groupBy("Account_number").agg(F.min(name_col).alias("name"))
        votes = (
            votes.unionByName(name_votes(named, charted), allowMissingColumns=True)
            .groupBy("Account_number", "GL_Category")
            .agg(F.sum("weight").alias("weight"), F.min("closest").alias("closest"))
        )
    best = account.orderBy(F.col("weight").desc(), F.col("closest").asc_nulls_last(), F.col("GL_Category").asc())
    winners = (
        votes.withColumn("_share", F.col("weight") / F.sum("weight").over(account))
        .withColumn("_nearest", F.min("closest").over(account))
        .withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("Account_number", F.col("GL_Category").alias("suggested_category"),
                F.col("_share").alias("confidence"), F.col("_nearest").alias("nearest_distance"))
    )
    return wanted.join(winners, "Account_number", "left")


def category_suggestions_for_batch(unmapped: DataFrame, chart: DataFrame) -> DataFrame:
    """Suggestions for the uncharted accounts of a batch (see
    ``chart.unmapped_accounts``), with the account's sample name."""
    return unmapped.select("Account_number", "sample_name", "rows").join(
        suggest_categories(unmapped, chart, name_col="sample_name"), "Account_number")


# How many accounts a category's share in all of them weighs as much as, where
# few names hold a feature.
PRIOR_ACCOUNTS = 1.0
MODEL_BROADCAST_ROWS = 1_000_000


def name_features(name: F.Column | str) -> F.Column:
    """The words of a name and all runs of three characters in it, so that a
    typing error changes only some of them. Case, digits and marks don't count."""
    clean = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}]+", " "))
    padded = F.concat(F.lit(" "), clean, F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda k: F.substr(padded, k, F.lit(3)))
    return F.when(clean != "", F.array_distinct(F.concat(runs, F.split(clean, " "))))


def learn_name_categories(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the names of accounts with a category tell: for each feature and
    category how much likelier it makes the category (``gain``), and each
    category's log share in all accounts (``prior``)."""
    known = accounts.where(F.col("GL_Category").isNotNull())
    shares = known.groupBy("GL_Category").agg((F.count(F.lit(1)) / F.lit(max(known.count(), 1))).alias("share"))
    seen = known.select("GL_Category", F.explode(name_features("GL_Name")).alias("feature")).groupBy("feature", "GL_Category").agg(
        F.count(F.lit(1)).alias("n"))
    gains = seen.join(shares, "GL_Category").select(
        "feature", "GL_Category", F.log1p(F.col("n") / (PRIOR_ACCOUNTS * F.col("share"))).alias("gain"))
    return gains, shares.select("GL_Category", F.log("share").alias("prior"))


def categories_by_name(accounts: DataFrame, gains: DataFrame, priors: DataFrame) -> DataFrame:
    """``accounts`` with the ``suggested_category`` that fits each name best, by
    naive Bayes. A name that tells nothing gets the most common category.

    Entities use the same names again and again, so each distinct name is judged
    once. Only categories that share a feature with it, and the most common one,
    can win."""
    gains = broadcast_if_at_most(gains.join(priors, "GL_Category"), MODEL_BROADCAST_ROWS)
    names = accounts.select("GL_Name").distinct()
    scores = names.select("GL_Name", F.explode(name_features("GL_Name")).alias("feature")).join(gains, "feature").groupBy(
        "GL_Name", "GL_Category").agg((F.sum("gain") + F.first("prior")).alias("score"))
    best = F.max(F.struct(F.round("score", 9).alias("score"), "GL_Category")).alias("best")  # sums may differ in their last digits
    common = priors.agg(F.max(F.struct("prior", "GL_Category"))["GL_Category"]).first()[0]
    fits = scores.groupBy("GL_Name").agg(best).select(F.col("GL_Name").alias("_name"), F.col("best.GL_Category").alias("_fits"))
    return accounts.join(fits, F.col("GL_Name") == F.col("_name"), "left").select(
        *accounts.columns, F.coalesce("_fits", F.lit(common)).alias("suggested_category"))


def balance_profile(ledger: DataFrame) -> DataFrame:
    """Per (company, account): number of periods, mean and sample standard
    deviation of the period balances of the accumulated ledger, after
    removing workbooks appended several times in full.

    A period's balance is the mean of the amounts delivered for it, so that a
    period restated by several workbooks weighs as much as any other. Rounding
    hides the order of summation, so that reruns agree."""
    balances = (
        ledger_dedup_reruns(ledger)
        .where(F.col("Company_name").isNotNull())
        .withColumn("period", parse_period("Date"))
        .where(F.col("period").isNotNull())
        .groupBy("Company_name", "Account_number", "period")
        .agg(F.avg(F.col("Cost").cast("double")).alias("balance"))
    )
    return balances.groupBy("Company_name", "Account_number").agg(
        F.count(F.lit(1)).alias("periods"),
        F.round(F.avg("balance"), 9).alias("mean"),
        F.round(F.stddev_samp("balance"), 6).alias("std_dev"),
    )


def balance_anomalies(profile: DataFrame, long_batch: DataFrame, min_periods: int = 4,
                      threshold: float = 3.0) -> DataFrame:
    """Score each income or expense amount of a new batch against the learned
    profile; ``unusual`` when |z| exceeds ``threshold``.

    Every workbook, sheet and metric is scored by itself: a restatement is
    compared like the first delivery, not added to it. Amounts with fewer than
    ``min_periods`` known periods or no spread are returned with NULL ``z``
    and ``unusual``.
    """
    scored = (F.col("periods") >= min_periods) & (F.col("std_dev") > 0)
    z = F.when(scored, (F.col("Cost").cast("double") - F.col("mean")) / F.col("std_dev"))
    return (
        income_expense(long_batch).join(profile, ["Company_name", "Account_number"], "left")
        .select("path", "sheet_name", "row_idx", "col_idx", "Company_name", "Account_number", "Metric",
                parse_period("Date").alias("period"), F.col("Cost").alias("amount"), "periods", "mean", "std_dev",
                z.alias("z"), (F.abs(z) > threshold).alias("unusual"))
    )


# Reference SQL (DuckDB) over the tables registered as views.
PERIOD_SQL = """CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
  THEN CAST(try_strptime({d}, '%m/%d/%Y') AS DATE) END"""

BALANCE_ANOMALY_MODEL_SQL = f"""WITH {PARSE_CTES},
reruns AS ({DUPLICATE_LOADS_SQL}),
clean AS (
  SELECT * FROM ledger_history WHERE file_name NOT IN (SELECT file_name FROM reruns)
  UNION ALL
  SELECT DISTINCT * FROM ledger_history WHERE file_name IN (SELECT file_name FROM reruns)),
hist AS (
  SELECT Company_name, Account_number, {PERIOD_SQL.format(d='Date')} AS period, avg(CAST(Cost AS DOUBLE)) AS balance
  FROM clean WHERE Company_name IS NOT NULL AND {PERIOD_SQL.format(d='Date')} IS NOT NULL
  GROUP BY ALL),
prof AS (
  SELECT Company_name, Account_number, count(*) AS periods,
         round(avg(balance), 9) AS mean, round(stddev_samp(balance), 6) AS std_dev
  FROM hist GROUP BY Company_name, Account_number),
scored AS (
  SELECT n.*, {PERIOD_SQL.format(d='n.Date')} AS period, p.periods, p.mean, p.std_dev,
         CASE WHEN p.periods >= 4 AND p.std_dev > 0
              THEN (CAST(n.Cost AS DOUBLE) - p.mean) / p.std_dev END AS z
  FROM parsed n LEFT JOIN prof p ON p.Company_name = n.Company_name AND p.Account_number = n.Account_number
  WHERE n.Account_number BETWEEN 40000 AND 100000)
SELECT path, sheet_name, row_idx, col_idx, Company_name, Account_number, Metric, period, Cost AS amount,
       periods, mean, std_dev, z, abs(z) > 3 AS unusual
FROM scored
"""
