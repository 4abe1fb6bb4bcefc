"""Columns of the caller survive whatever their names."""

import pytest
from pyspark.sql import functions as F

from ordercraft.llm import language, lines, passages, quality, simhash

NAMES = ["_id", "_hits", "_kept", "_key", "_key_", "_spans", "_cut", "_row", "_found"]


@pytest.mark.parametrize("job", [lines.remove_boilerplate, passages.remove_repeats, simhash.keep_one, quality.keep_good,
                                 lambda docs: language.identify(docs, F.lit(True))])
def test_own_columns_stay(spark, job):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "en", "a", *range(len(NAMES)))],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} long" for n in NAMES))
    row = job(docs).select(docs.columns).first()
    assert tuple(row) == (1, text, "en", "a", *range(len(NAMES)))
