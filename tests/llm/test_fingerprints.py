"""Fingerprints of equal texts are equal, and likeness follows shared terms."""

import random

from pyspark.sql import functions as F

from ordercraft.llm import fingerprints


def test_likeness_follows_shared_terms(spark):
    seeded = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(120):
        own = seeded.choices(vocabulary, k=seeded.choice([8, 60, 900]))
        changed = own[:len(own) * 3 // 4] + seeded.choices(vocabulary, k=len(own) // 4)
        other = seeded.choices(vocabulary, k=len(own))
        rows.append((i, " ".join(own), ", ".join(own).upper(), " ".join(changed), " ".join(other)))
    rows += [(200, None, "", " ", ""), (201, "x " * 30_000, "x", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, changed string, other string")
    bits = fingerprints.lexicon(docs)
    out = docs
    for name in ("text", "same", "changed", "other"):
        out = fingerprints.add_fingerprint(out, name, f"_{name}", bits)
    near = out.select("doc_id", *[fingerprints.likeness(F.col("_text"), F.col(f"_{n}")).alias(n)
                                  for n in ("same", "changed", "other")],
                      fingerprints.as_text(F.col("_text")).alias("shown")).collect()
    assert all(r["same"] == 1 and len(r["shown"]) == 3 * 16 * 13 for r in near)
    near = [r for r in near if r["doc_id"] < 200]
    assert sum(r["changed"] for r in near) / len(near) > 0.4 > 0.1 > sum(r["other"] for r in near) / len(near)
    assert len(fingerprints.lexicon(docs.limit(0))) == 4096
