"""Every step of every order equals applying the filters one after another."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ordercraft.llm import filter_audit, jobs


def by_hand(rows, labels, fails):
    """``(part, order, step): counts`` from the documents that each step leaves."""
    out = {}
    names = [*fails]
    for part in {lang or "" for _, _, lang in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        failed = {f: {i for i, r in enumerate(own) if fails[f](r)} for f in names}
        removed = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = set(range(len(own)))
            for step, f in enumerate(order, 1):
                gone = left & failed[f]
                left -= gone
                removed[f] += len(gone)
                others = set().union(*(failed[g] for g in names if g != f))
                marks = [labels.get(own[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = [len(left), len(gone), len(failed[f]) - len(gone),
                                                   len(failed[f] - others), sum(g == 1 for g, _ in marks),
                                                   sum(t == 1 for _, t in marks)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed[order[step - 1]])
    return out


def test_all_orders(spark):
    seeded = random.Random(7)
    texts = ["a b c", "a a a", "x# y", "#", "", None, "B B", "b#b b#b"]
    rows = [(i, seeded.choice(texts), seeded.choice(["en", "de", None, ""])) for i in range(300)]
    rows += [rows[5], rows[6], (None, "a b c", "en"), (None, "only here", "en"), (None, "only here", "en")]
    labels = {i: (seeded.choice([0, 1, None]), seeded.choice([0, 1])) for i in range(0, 300, 3)}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = {"S": lambda r: "#" in (r[1] or ""), "R": lambda r: (r[1] or "")[:1] == (r[1] or "")[-1:],
             "E": lambda r: (r[1] or "") in first and (r[0] is None or r[0] > first[r[1] or ""])}
    text = F.coalesce("text", F.lit(""))
    out = filter_audit.audit_filters(
        spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, mask int"),
        spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"),
        {"S": text.contains("#"), "R": F.left(text, F.lit(1)) == F.right(text, F.lit(1))}, "E").collect()
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in out} == by_hand(rows, labels, fails)


@pytest.mark.parametrize("text, failed", [
    (None, "A"), (" ".join(f"w{i}" for i in range(100)), ""), ("a " * 100, "B"), ("w\x0bw\xa0w", "A"), ("AB c", "AC"), ("a|b", "AD")])
def test_word_filters(spark, text, failed):
    row = spark.createDataFrame([(text,)], "text string").select(*[c.alias(n) for n, c in jobs.word_filters(F.col("text")).items()]).first()
    assert "".join(n for n in "ABCD" if row[n]) == failed


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels, {"S": F.col("text") == ""}, "E").count() == 0
