"""I-Match document fingerprints over graded random subsets of the lexicon.

The lexicon is the terms whose inverse document frequency lies in a band. It is
divided at random into subsets: each level holds half the terms of the one before, in
``CELLS`` subsets. A document's fingerprint has one hash per subset, that of its
sorted distinct terms in it. Small changes leave most small subsets alone, so two
fingerprints agree in more subsets the more terms their documents share. Levels whose
subsets would hold several terms each say little about that and are left blank, so
the levels used follow the length of the text. Everything is a DataFrame expression.

Document frequencies are kept for ``2 ** CLASS_BITS`` classes of terms, by hash. The
table of classes in the band is a bit set of fixed size, whatever the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = 13
CELLS = 16
CLASS_BITS = 18
CROWDED = 12  # a level that would hold more of a document's terms than this is left blank
BLANK = 4096
_LEVEL_BITS, _CELL_BITS = LEVELS - 1, 4


def _terms(text: Column) -> Column:
    """Distinct terms of a text as 64-bit hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _class(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - CLASS_BITS)


def lexicon(docs: DataFrame, text: str = "text", min_idf: float = 2.0, max_idf: float = 16.0) -> list[int]:
    """The bit set of term classes whose inverse document frequency (natural log) is in the band."""
    classes = F.array_distinct(F.transform(_terms(F.col(text)), _class))
    counts = docs.select(F.explode(classes).alias("c")).groupBy("c").count()
    rows = docs.count()
    low, high = rows * math.exp(-max_idf), rows * math.exp(-min_idf)
    # Tiny corpora have no room for a band: a term of one document always counts.
    inside = counts.where(F.col("count").between(low, max(1.0, high)))
    words = inside.groupBy(F.shiftright("c", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(c & 63 as int))")).alias("bits"))
    bits = [0] * (1 << CLASS_BITS - 6)
    for row in words.collect():
        bits[row["word"]] = row["bits"]
    return bits


def add_fingerprint(docs: DataFrame, text: str, name: str, bits: list[int]) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` in ``name``: one number per lexicon subset, level by
    level, and 0 where the text has none of its terms. Null texts count as empty."""
    table = F.lit(bits).cast("array<bigint>")

    def known(term: Column) -> Column:
        c = _class(term)
        word = F.get(table, F.shiftright(c, 6).cast("int"))
        return F.getbit(word, c.bitwiseAND(F.lit(63)).cast("int")) == 1

    def level(term: Column) -> Column:
        low = term.bitwiseAND(F.lit((1 << _LEVEL_BITS) - 1)).bitwiseOR(F.lit(1 << _LEVEL_BITS))
        return F.bit_count(low.bitwiseXOR(low - 1)) - 1  # trailing zeros

    def cell(term: Column) -> Column:
        return F.shiftright(term, _LEVEL_BITS).bitwiseAND(F.lit(CELLS - 1))

    def hashed(terms: Column) -> Column:
        return F.when(F.size(terms) > 0, 1 + F.pmod(F.xxhash64(terms), F.lit(4095))).otherwise(0).cast("int")

    def by_subset(terms: Column) -> Column:
        # Level i holds one term in 2 ** (i + 1).
        first = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(terms), F.lit(1)) / CROWDED)) - 1)
        first = F.least(first, F.lit(LEVELS - 1)).cast("int")
        low = F.pow(F.lit(2), first).cast("bigint") - 1
        fine = F.filter(terms, lambda t: t.bitwiseAND(low) == 0)
        return F.transform(F.array(F.struct(first.alias("first"), F.array_sort(fine).alias("terms"))), spread)[0]

    def spread(own: Column) -> Column:
        levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda i: F.when(
            i >= own["first"], F.filter(own["terms"], lambda t: level(t) == i)))
        return F.flatten(F.transform(levels, lambda terms: F.when(
            terms.isNull(), F.array_repeat(F.lit(BLANK), CELLS)).when(
            F.size(terms) == 0, F.array_repeat(F.lit(0), CELLS)).otherwise(F.transform(
                F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: hashed(F.filter(terms, lambda t: cell(t) == i))))))

    # As the one element of an array, the terms are worked out once and not in each use.
    terms = F.array(F.filter(_terms(F.col(text)), known))
    return docs.withColumn(name, F.transform(terms, by_subset)[0])


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: three hex digits per subset, ``---`` in blank levels."""
    return F.array_join(F.transform(hashes, lambda h: F.when(h == BLANK, "---").otherwise(
        F.lpad(F.lower(F.hex(h)), 3, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of subsets with equal hashes, from 0 to 1, among those that either document fills.

    Levels that are blank in one of the two are left out. Equal fingerprints have
    likeness 1, also those of texts without terms.
    """
    # 0: not compared or empty in both, 1: different, 2: equal
    pairs = F.zip_with(a, b, lambda x, y: F.when((x == BLANK) | (y == BLANK) | (x + y == 0), 0)
                       .when(x == y, 2).otherwise(1))
    counts = F.transform(F.array(F.array_remove(pairs, 0)), lambda p: F.try_divide(
        F.size(F.array_remove(p, 1)), F.size(p)))[0]
    return F.when(a == b, 1.0).otherwise(F.coalesce(counts, F.lit(0.0)))
