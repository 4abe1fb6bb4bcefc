"""Mixing sources to target weights over a domain, language and source tree.

A token budget flows down the tree. At each node the children share it by weight; a
child that has too few tokens gives the rest back to its siblings, and only if all of
them are used up does the shortage reach the parent's siblings. Each leaf
then takes whole passes over its documents and, for the remainder, the first tokens
of one more pass in that pass's own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.positions import bucket_of, hash_key
from ordercraft.session import work_root

LEVELS = ("domain", "lang", "source")
BROADCAST_LEAVES = 50_000  # a plan with so many leaves, a few megabytes, is sent to every task


def by_length(text: str = "text") -> Column:
    """A document's domain by its length: notes, articles or books."""
    n = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(n < 1_000, "notes").when(n < 20_000, "articles").otherwise("books")


def _share_out(nodes: DataFrame, parents: Sequence[str], name: str) -> DataFrame:
    """Give each node ``quota``: its weighted share of the parent's ``budget``, at most its ``capacity``.

    Ordered by capacity per weight, a node is used up if the water level computed
    without the nodes before it covers it; the highest such level holds for all.
    """
    siblings = Window.partitionBy(*[F.col(p) for p in parents])
    before = (siblings.orderBy(F.col("capacity") / F.col("weight"), F.col(name))
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    weight = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (nodes.withColumn("level", left / F.greatest(weight, F.col("weight")))
            .withColumn("quota", F.least("capacity", F.max("level").over(siblings) * F.col("weight"))))


def leaf_quotas(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float,
                epochs: int) -> DataFrame:
    """Token quota of each leaf ``(domain, lang, source, tokens)``.

    ``weights`` maps a level to the weights of its names; names it lacks weigh 1.
    """
    total = leaves.agg((F.sum("tokens") * share).alias("budget"))
    done = None
    for depth, name in enumerate(LEVELS, 1):
        own, parents = LEVELS[:depth], LEVELS[:depth - 1]
        nodes = leaves.groupBy(*own).agg((F.sum("tokens") * F.lit(float(epochs))).alias("capacity"))
        weight = F.lit(1.0)
        for key, value in weights.get(name, {}).items():
            if value <= 0:
                raise ValueError("weights are positive; filter out what is not wanted")
            weight = F.when(F.col(name).eqNullSafe(F.lit(key)), float(value)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        if done is None:
            nodes = nodes.join(F.broadcast(total))  # one row
        else:
            up = done.select(*[F.col(p).alias(f"_{p}") for p in parents], F.col("quota").alias("budget"))
            on = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parents]
            nodes = nodes.join(up, on).drop(*[f"_{p}" for p in parents])
        done = _share_out(nodes, parents, name)
    return done.select(*LEVELS, "quota")


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
                epochs: int = 2, seed: int = 0, domain: Column | None = None, id_col: str = "doc_id",
                text: str = "text", epoch: str = "epoch") -> DataFrame:
    """``docs`` mixed to ``weights``, with ``epoch`` (from 1) for each copy of a row.

    The result holds ``share`` times the words of ``docs``, as far as ``epochs``
    passes over the leaves allow. ``domain`` is an expression, by default the length
    class. A leaf's last pass ends with the document that reaches its quota; repeated
    rows have one place in the order and are taken together. Texts without words,
    null ones included, weigh nothing and come with each pass. Null languages and
    sources are leaves like any other. A column named like ``epoch`` is replaced.
    """
    work_root(docs.sparkSession)
    domain = by_length(text) if domain is None else domain
    row = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text))
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    keyed = docs.select(domain.alias("domain"), "lang", "source", row.alias("row"), words.alias("tokens"))
    keyed = keyed.checkpoint()
    leaves = keyed.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    leaves = leaves.checkpoint()
    quotas = leaf_quotas(leaves, weights, share, epochs)
    plan = _null_safe(leaves, quotas)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens") + 1e-9)).otherwise(1)
    plan = (plan.withColumn("passes", whole.cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("passes") * F.col("tokens")))
            .select(*LEVELS, "passes", "rest").checkpoint())
    plan = _null_safe(plan, _last_keys(keyed, plan), "left").checkpoint()

    out = docs.drop(epoch)
    names = {c: f"_mix_{c}" for c in (*LEVELS, "passes", "last")}
    small = plan.count() <= BROADCAST_LEAVES
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    plan = F.broadcast(plan) if small else plan
    on = (domain.eqNullSafe(F.col("_mix_domain")) & out["lang"].eqNullSafe(F.col("_mix_lang"))
          & out["source"].eqNullSafe(F.col("_mix_source")))
    partial = F.coalesce(hash_key(row, "_mix_passes") <= F.col("_mix_last"), F.lit(False))
    copies = F.col("_mix_passes") + partial.cast("int")
    return (out.join(plan, on).withColumn("_mix_copies", copies).where("_mix_copies > 0")
            .withColumn(epoch, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
            .drop(*names.values(), "_mix_copies"))


def _null_safe(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables of leaves on the leaf."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in LEVELS else c) for c in right.columns])
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]
    return left.join(right, on, how).drop(*[f"_{c}" for c in LEVELS])


def _last_keys(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """The key at which each leaf's partial pass reaches its quota.

    Sums per slice of the key show in which slice that is; only its rows are sorted.
    """
    rows = keyed.count()
    # A pass has its own order: the number of passes before it is part of the key.
    parts = _null_safe(keyed, plan.where("rest > 0")).withColumn("key", hash_key("row", "passes"))
    parts = parts.withColumn("slice", bucket_of("key", rows))
    before = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (parts.groupBy(*LEVELS, "slice", "rest").agg(F.sum("tokens").alias("held"))
            .withColumn("sofar", F.coalesce(F.sum("held").over(before), F.lit(0)))
            .where((F.col("sofar") < F.col("rest")) & (F.col("sofar") + F.col("held") >= F.col("rest")))
            .select(*LEVELS, F.col("slice").alias("at"), "sofar"))
    last = _null_safe(parts, sums).where("slice = at")
    upto = Window.partitionBy(*LEVELS).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (last.withColumn("sofar", F.col("sofar") + F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
            .where("sofar < rest").groupBy(*LEVELS).agg(F.max("key").alias("last")))
