"""Language identification with one Kneser-Ney character model per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm import kneser_ney
from ordercraft.llm.names import set_aside
from ordercraft.session import work_root

ORDER = 4
UNKNOWN = "und"
SURE_CHARS = 100  # a text's evidence counts as that of so many characters at most
_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> str:
    """Lower-case words with one space around each; empty if there is no letter."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return f" {words} " if words else ""


def identify(docs: DataFrame, training: Column, lang: str = "lang", text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``cross_entropy`` (bits per character).

    Rows where ``training`` is true and ``lang`` is not null teach the models, all rows
    get a prediction from their text alone: the language with the lowest cross-entropy
    per character. ``score`` is its share of the likelihood. Texts without a letter, null
    ones included, are ``und`` with score 0, as all are if nothing can be learned.
    Columns with these names are replaced.
    """
    work_root(docs.sparkSession)
    model = kneser_ney.train(docs.where(training), F.col(lang), F.col(text), ORDER, letters, modified=False)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.groups, UNKNOWN], object)
        for batch in batches:
            total, length = model.score((letters(x.as_py() or "") for x in batch), len(batch))
            known = (length > 0) & bool(model.groups)
            best, score, entropy = np.full(len(batch), -1), np.zeros(len(batch)), np.full(len(batch), np.nan)
            if known.any():
                mean = total[known] / length[known, None]
                best[known] = mean.argmax(axis=1)
                top = mean.max(axis=1)
                weight = np.minimum(length[known], SURE_CHARS)[:, None]
                score[known] = 1 / np.exp((mean - top[:, None]) * weight).sum(axis=1)
                entropy[known] = -top / np.log(2)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy, from_pandas=True)],
                ["lang_pred", "score", "cross_entropy"])

    udf = F.arrow_udf(predict, "lang_pred string, score double, cross_entropy double")
    new = ["lang_pred", "score", "cross_entropy"]
    docs, restore = set_aside(docs, "_found")
    out = docs.drop(*new).withColumn("_found", udf(F.col(text)))
    return restore(out.select("*", *[F.col("_found")[c].alias(c) for c in new]).drop("_found"))


def reject(predicted: DataFrame, training: Column, reject_share: float = 0.001) -> DataFrame:
    """Add ``rejected``: whether a text fits its predicted language worse than all but
    ``reject_share`` of the training texts predicted so. Texts without a prediction are rejected."""
    limits = predicted.where(training).groupBy(F.col("lang_pred").alias("_l")).agg(
        F.percentile_approx("cross_entropy", 1 - reject_share, 10_000).alias("_limit"))
    # One row for each language of the models, which every task held for the prediction.
    return (predicted.join(F.broadcast(limits), F.col("lang_pred") == F.col("_l"), "left")
            .withColumn("rejected", F.coalesce(F.col("cross_entropy") > F.col("_limit"), F.lit(True)))
            .drop("_l", "_limit"))
