"""Quality rules: repetition and length limits, and perplexity bands per language.

A modified Kneser-Ney character model per language gives each text a perplexity.
Very high values mean noise, very low ones text that repeats itself; the bounds of a
language lie a fixed number of spreads from its centre, on a log scale. Centre and
spread are those of the shortest range that holds half of its distinct texts, which
copies do not move and junk hardly widens while it is the smaller part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm import kneser_ney
from ordercraft.llm.names import set_aside
from ordercraft.session import work_root

ORDER = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
# Spreads from the centre to a bound. Of labelled texts that pass the base rules, 5 rejects
# 55% of the junk and keeps 97.3% of the clean ones; 4 gives 68% and 95.0%, 6 gives 41% and 98.4%.
WIDTH = 5.0
# The spread of a language with few texts is drawn towards a usual one, which weighs as many texts.
USUAL_SPREAD, USUAL_WEIGHT = 0.2, 20
STEPS = 200        # quantiles that the shortest range is chosen from
NO_LANGUAGE = "none"


def single_spaced(text: str) -> str:
    return " ".join(text.split())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.encode().split()  # of bytes, so only ASCII spaces part words
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        twice = np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:shift + len(windows)] |= twice
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judge(docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row of counts and verdicts for each row of ``docs``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or too many in repeated windows.
    ``kept``: the base rules pass and the perplexity lies within the language's bounds,
    which are set by the documents that pass the base rules. Null texts count as
    empty; a null language is a language of its own. Rows may repeat.
    """
    work_root(docs.sparkSession)
    group = F.coalesce(F.col(lang), F.lit(NO_LANGUAGE))
    model = kneser_ney.train(docs, group, F.col(text), ORDER, single_spaced, modified=True)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        column = {name: i for i, name in enumerate(model.groups)}
        for texts, groups in batches:
            counts = np.array([text_counts(x.as_py() or "") for x in texts], np.int64).reshape(-1, 5)
            at = np.array([column.get(g.as_py(), 0) for g in groups], int)
            total, length = model.score((single_spaced(x.as_py() or "") for x in texts), len(texts), at)
            logs = -total / np.maximum(length, 1)
            yield pa.StructArray.from_arrays(
                [*[pa.array(counts[:, i]) for i in range(5)], pa.array(logs, mask=length == 0)],
                [*fields, "log_perplexity"])

    udf = F.arrow_udf(measure, ", ".join(f"{c} bigint" for c in fields) + ", log_perplexity double")
    out = docs.select(F.col(id_col), group.alias("_group"), F.xxhash64(text).alias("_text"), udf(F.col(text), group).alias("_m"))
    out = (out.select(id_col, "_group", "_text", "_m.*")
           .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).checkpoint())
    texts = out.where("not base_failed").groupBy("_group", "_text").agg(F.min("log_perplexity").alias("log"))
    half = F.transform(F.sequence(F.lit(0), F.lit(STEPS // 2)), lambda i: F.struct(
        (F.get("q", i + STEPS // 2) - F.get("q", i)).alias("size"), F.get("q", i).alias("start")))
    spread = (F.col("n") * F.col("half.size") / 2 + USUAL_WEIGHT * USUAL_SPREAD) / (F.col("n") + USUAL_WEIGHT)
    reach = WIDTH * spread
    centre = F.col("half.start") + F.col("half.size") / 2
    bounds = (texts.groupBy(F.col("_group").alias("_g"))
              .agg(F.percentile_approx("log", [i / STEPS for i in range(STEPS + 1)], 10_000).alias("q"),
                   F.count("*").alias("n"))
              .select("_g", "n", F.array_min(half).alias("half"))
              .select("_g", (centre - reach).alias("_low"), (centre + reach).alias("_high")))
    kept = ~F.col("base_failed") & F.col("log_perplexity").between(F.col("_low"), F.col("_high"))
    # One row for each language of the model, which every task holds already.
    return (out.join(F.broadcast(bounds), F.col("_group") == F.col("_g"), "left")
            .withColumn("kept", F.coalesce(kept, F.lit(False)))
            .withColumn("perplexity", F.exp("log_perplexity"))
            .select(id_col, *fields, "base_failed", "kept", "perplexity"))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    docs, restore = set_aside(docs, "_row")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "lang", "text"))
    verdict = judge(keyed, id_col="_row").where("kept").select("_row").distinct()
    return restore(keyed.join(verdict, "_row", "left_semi").drop("_row"))
