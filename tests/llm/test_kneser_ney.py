"""Models are complete distributions, and their figures equal a plain computation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordercraft.llm import kneser_ney, language, quality

TEXTS = [(1, "a", "abracadabra abracadabra"), (2, "a", "cadabra bar"), (3, "b", "xyz xyz zyx"), (4, None, "abc"),
         (5, "a", None), (6, "b", ""), (7, "a", "ü🙂ü🙂 abra" * 30)]


def plain(texts, order):
    """Interpolated Kneser-Ney with one discount, straight from its definition."""
    pads = [kneser_ney.PAD * (order - 1) + t for t in texts]
    counts = {order: Counter(p[i - order + 1:i + 1] for p in pads for i in range(order - 1, len(p)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def p(gram):
        if not gram:
            return kneser_ney.UNIFORM
        own = counts[len(gram)]
        n = Counter(own.values())
        d = max(0.1, n[1] / (n[1] + 2 * n[2]) if n[1] + 2 * n[2] else 0.5)
        after = [c for g, c in own.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        return (max(0, own[gram] - d) + d * len(after) * p(gram[1:])) / sum(after)
    return p


def test_log_likelihoods(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SCORE_BLOCK", 7)
    docs = spark.createDataFrame(TEXTS, "doc_id long, lang string, text string")
    model = kneser_ney.train(docs, F.col("lang"), F.col("text"), 3, str, modified=False)
    new = ["abra xyz", "", "🙂 bar bar", "q"]
    total, length = model.score(new, len(new))
    assert model.groups == ["a", "b"] and length.tolist() == [len(t) for t in new]
    for column, lang in enumerate(model.groups):
        p = plain([t for _, g, t in TEXTS if g == lang and t], 3)
        for row, text in enumerate(new):
            padded = kneser_ney.PAD * 2 + text
            expected = sum(math.log(p(padded[i - 2:i + 1])) for i in range(2, len(padded)))
            assert total[row, column] == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("part", [3, 1 << 20])
def test_rare_ngrams_stay_in_a_large_corpus(spark, monkeypatch, part):
    monkeypatch.setattr(kneser_ney, "PART", part)
    texts = ["ab" * (20_000 + i) for i in range(30)] + ["a rare word"]
    docs = spark.createDataFrame([*(("a", t) for t in texts + texts[-3:] * 3), ("b", "bad")], "lang string, text string")
    model = kneser_ney.train(docs, F.col("lang"), F.col("text"), 4, str, modified=False)
    assert (len(model.parts) > 1) == (part == 3)
    p, padded = plain(texts, 4), kneser_ney.PAD * 3 + texts[-1]
    expected = sum(math.log(p(padded[i - 3:i + 1])) for i in range(3, len(padded)))
    score = F.arrow_udf(lambda t: pa.array(model.score(t.to_pylist(), len(t))[0][:, 0]), "double")
    found = docs.where(F.col("text") == texts[-1]).select(score("text")).first()[0]
    assert found == pytest.approx(expected, rel=1e-4)


def test_modified_model_is_complete(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, lang string, text string")
    model = kneser_ney.train(docs, F.col("lang"), F.col("text"), 3, str, modified=True)
    chars = sorted({c for _, _, t in TEXTS for c in t or ""} | {kneser_ney.PAD})
    base = model.score(["ab"], 1)[0][0]
    mass = sum(np.exp(model.score(["ab" + c], 1)[0][0] - base) for c in chars)
    unseen = (0x110000 - len(chars)) * np.exp(model.score(["abq"], 1)[0][0] - base)
    assert mass + unseen == pytest.approx([1, 1], rel=1e-3)


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and to in that was for with his", "de": "der die und das nicht mit sich auf ist den"}
    rows = []
    for i in range(80):
        lang = ["en", "de"][i % 2]
        own = words[lang].split()
        rows.append((i, " ".join(own[(i * 7 + j * j) % 10] for j in range(20)), lang if i < 60 else None, "clash"))
    rows += [(100, None, "en", ""), (101, "12 !?", "de", ""), (102, "", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    out = {r["doc_id"]: r for r in language.reject(
        language.identify(docs, F.col("doc_id") % 4 != 2), F.col("doc_id") % 4 != 2).collect()}
    assert all(out[i]["lang_pred"] == ["en", "de"][i % 2] and out[i]["score"] > 0.5 for i in range(80))
    assert all(out[i]["lang_pred"] == "und" and out[i]["score"] == 0 for i in (100, 101, 102))
    assert language.identify(docs.limit(0), F.lit(True)).count() == 0


def test_text_counts():
    line = "a b c d"
    assert quality.text_counts("") == (0, 0, 0, 0, 0)
    assert quality.text_counts(f"{line}\n\n{line}\n {line}\nx\xa0y #<é") == (14, 18, 2, 1, 12)
    assert quality.text_counts("a a a a") == (4, 4, 0, 0, 4)


def prose(i):
    return " ".join(f"w{(i * 31 + j * j * 7) % 97}" for j in range(60 + i % 5))


def test_quality_verdicts(spark):
    rows = [(i, prose(i), "en", "clash") for i in range(60)]
    rows += [(100, "too short", "en", ""), (101, "same words again " * 40, "en", ""), (102, None, "en", ""),
             (103, " ".join(chr(0x4E00 + 7 * i) for i in range(300)), "en", ""), (None, prose(3), "en", ""), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    out = quality.judge(docs).collect()
    assert len(out) == len(rows)
    assert {r["doc_id"] for r in out if r["base_failed"]} == {100, 101, 102}
    assert {r["doc_id"] for r in out if not r["kept"]} == {100, 101, 102, 103}
    assert quality.keep_good(docs).count() == 62 and quality.judge(docs.limit(0)).count() == 0


def test_junk_does_not_widen_the_bounds(spark):
    random = np.random.default_rng(5)
    # Made-up noise: over a third of the texts, some of them copied many times.
    noise = [" ".join("".join(map(chr, random.integers(33, 33 + 20 + 3 * i, 5))) for _ in range(80)) for i in range(25)]
    rows = [(i, prose(i), "en") for i in range(60)] + [(100 + i, noise[i % 25], "en") for i in range(45)]
    out = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r["base_failed"] for r in out)
    assert sum(r["kept"] for r in out if r["doc_id"] < 100) >= 57
    assert not any(r["kept"] for r in out if r["doc_id"] >= 100)


@pytest.mark.parametrize("alphabet", [3, 200, 20_000])
def test_distinct_ngrams_in_alphabets_of_any_size(alphabet):
    codes = np.random.default_rng(1).integers(0x10000, 0x10000 + alphabet, 30_000).astype(np.uint32)
    text = codes.tobytes().decode("utf-32-le")
    grams, n = kneser_ney.distinct_ngrams(codes, np.arange(4, len(codes)), 5)
    counted = Counter()
    for gram, times in zip(grams, n.tolist()):
        counted[gram] += times
    assert counted == Counter(text[i:i + 5] for i in range(len(text) - 4))


def test_tables_without_words_and_small_languages(spark):
    schema = "doc_id long, text string, lang string"
    out = quality.judge(spark.createDataFrame([(1, None, "en"), (2, " ", None)], schema)).collect()
    assert [(r["n_words"], r["kept"], r["perplexity"]) for r in out] == [(0, False, None)] * 2
    rows = [(i, prose(i), "en" if i < 60 else "fr") for i in range(63)]
    assert quality.keep_good(spark.createDataFrame(rows, schema)).where("lang = 'fr'").count() == 3


@pytest.mark.parametrize("text, words", [("½ ² Ⅷ 12_!", ""), ("Ab\u0301c-D 3x", " ab c d x "), ("日本", " 日本 ")])
def test_only_letters_count(text, words):
    assert language.letters(text) == words
