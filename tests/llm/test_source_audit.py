"""Divergence of sources, against a plain count of all terms, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import source_audit
from ledgerflow.llm.source_audit import SCALE, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int"


def expected(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, its_docs in docs.items():
        kept = [t for t, n in its_docs.items() if n >= 3]

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (count[t] + 1) // total for t in kept}

        its = {s: c for (of, s), c in counts.items() if of == lang}
        q = share(sum(its.values(), Counter()))
        shares = {s: share(c) for s, c in its.items()}
        for s, p in shares.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode()) for o, r in shares.items() if o != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if its[s][t] and p[t] > q[t]]
            out += [(lang, s, part, item.decode(), -value, k + 1) for part, found, limit in (("pair", pairs, None), ("term", terms, source_audit.TOP_TERMS))
                    for k, (value, item) in enumerate(sorted(found)[:limit])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "the", "the,", "(the", "a-b", "Straße", "STRASSE", "x1y2", "don't", "42", "--", "é", "naïve word", "日本", "@[`{"]
    words += ["".join(rng.choices("abcdeABC", k=3)) for _ in range(60)]
    rows = [(k, rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["web", "books", "é", None, ""]), 0) for k in range(120)]
    rows += [(200, None, "en", "silent", 0), (201, "once only", "fr", "web", 0), (202, "", "fr", "books", 0), (None, "rare rare! rare?", "it", "a", 0),
             (203, "rare", "it", "b", 0), (204, "rare; odd.", "it", "b", 0), (204, "rare; odd.", "it", "b", 0)]
    return rows + [(300, "word! " * 30_000 + "the " * 9, "en", "long", 0)]


@pytest.mark.parametrize("bucket, top", [(1 << 24, 200), (9000, 4)])
def test_divergence_equals_plain_counts(spark, monkeypatch, bucket, top):
    monkeypatch.setattr(source_audit, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(source_audit, "TOP_TERMS", top)
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_documents_and_no_terms(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "en", "b", 0), (2, "12 34", "en", "a", 0)]
    assert sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_shares_of_huge_counts_are_exact():
    n, total = [0, 7, 10**13, 3 * 10**14], 3 * 10**14 + 12345
    assert source_audit.shares(np.array(n), total).tolist() == [1 + SCALE * (k + 1) // total for k in n]
