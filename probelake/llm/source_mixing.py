"""Mixing sources to target weights with SQL functions only.

Every source gets a target number of words by weight, stopped at a multiple
of what it holds.  Sainte-Laguë apportionment turns the targets into whole
numbers of equal blocks, first per source, then per shard of a source.  Each
shard puts its documents into a seeded order and takes its quota of blocks
from the start of it, going round again where the quota is larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.tables import saved

# Words of a block: the unit of the quotas.
BLOCK_WORDS = 8
# Words of a shard, which one task puts in order.
SHARD_WORDS = 10_000_000
WEIGHTS = (5, 2, 1)


def words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str]) -> DataFrame:
    """Add ``quota``: each group's ``seats`` shared out by the highest quotients votes / 1, 3, 5, ...

    Columns ``party``, ``votes`` and ``seats`` and those of ``within`` are
    used; ties go to the lower party.  A divisor that is a little too large
    gives each party most of its seats at once, so only a few quotients per
    party have to be ranked, however many seats there are.
    """
    group = Window.partitionBy(*within)
    known = parties.withColumns({"_all": F.sum("votes").over(group), "_n": F.count("*").over(group)})
    share = F.coalesce(F.try_divide("votes", "_all"), F.lit(0.0))
    known = known.withColumns({"_share": share, "_sure": F.floor(
        share * F.greatest(F.col("seats") - F.col("_n"), F.lit(0)) + 0.5)})
    known = known.withColumn("_left", F.col("seats") - F.sum("_sure").over(group))
    more = known.where("votes > 0").withColumn(
        "_next", F.explode(F.sequence(F.lit(1), (F.ceil(F.col("_share") * 2 * F.col("_n")) + 1).cast("int"))))
    order = Window.partitionBy(*within).orderBy(
        (F.col("votes") / (2 * (F.col("_sure") + F.col("_next")) - 1)).desc(), "party")
    won = (more.withColumn("_place", F.row_number().over(order)).where("_place <= _left")
           .groupBy(*(F.col(c).alias(f"_{c}") for c in [*within, "party"])).agg(F.count("*").alias("_won")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*within, "party"]]
    quota = (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long").alias("quota")
    return known.join(won, same, "left").select(*parties.columns, quota)


def targets(sources: DataFrame, weights: Sequence[float], epochs: float, repeat: float) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of ``epochs`` times all words by weight.

    Weights are dealt to the sources in order of name, null last.  A target
    stops at ``repeat`` times its source; what is over goes to the others by
    weight.  With sources in order of how soon they fill up, the common level
    is the highest that any prefix of full sources leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    full = F.col("source_size") * F.lit(float(repeat))
    known = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    soonest = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), "source")
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(float(epochs))
              - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return (known.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: float = 1.5, repeat: float = 2.0,
        seed: int = 17, block: int = BLOCK_WORDS, shard: int = SHARD_WORDS) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken`` per row of (doc_id, text, source).

    ``taken`` counts the words that the mix takes of a document, repeats
    included, at most ``repeat`` (a whole number) times its size.  Rows with a
    null or empty text have size 0 and are not taken; null is a source of its
    own.  The same rows and seed give the same mix.
    """
    sizes = saved(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "document-sizes")
    sources = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs, repeat)
    sources = apportion(sources.select("*", F.col("source").alias("party"), F.col("target").alias("votes"), F.round(
        F.sum("target").over(Window.partitionBy()) / block).cast("long").alias("seats")), [])
    sources = saved(sources.select(F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("seats"),
                                   F.greatest(F.ceil(F.col("source_size") / shard), F.lit(1)).alias("shards")), "source-targets")
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))
    quotas = apportion(rows.groupBy("of", "seats", "shard").agg(F.sum("size").alias("votes"))
                       .withColumnRenamed("shard", "party"), ["of", "seats"])
    quotas = saved(quotas.select(F.col("of").alias("its"), F.col("party").alias("part"), F.col("votes").alias("shard_size"),
                                 F.least(F.col("quota") * block, F.col("votes") * int(repeat)).alias("take")), "shard-quotas")
    order = Window.partitionBy("of", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", F.lit("order")), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rest = F.least(F.greatest(F.expr("take % shard_size") - (F.col("end") - F.col("size")), F.lit(0)), F.col("size"))
    taken = F.expr("take div shard_size") * F.col("size") + rest
    columns = ["doc_id", "size", "source", "source_size", "target"]
    # Shards bound words, not rows, so rows without words stay out of their order.
    filled = (rows.where("size > 0").withColumn("end", end)
              .join(quotas, F.col("of").eqNullSafe(F.col("its")) & (F.col("shard") == F.col("part")))
              .select(*columns, taken.cast("long").alias("taken")))
    return filled.unionByName(rows.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``words_taken``; ids name one row each."""
    taken = mix(docs, **how).where("taken > 0").groupBy(F.col("doc_id").alias("its")).agg(F.max("taken").alias("words_taken"))
    rows = docs.drop("words_taken")
    return rows.join(taken, rows["doc_id"].eqNullSafe(taken["its"])).drop(taken["its"])
