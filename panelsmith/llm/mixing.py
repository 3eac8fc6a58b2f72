"""Mixing sources to target weights.

The words of a source form one stream, packed into blocks of fixed length.
Output shards draw a source for each slot; the slots of a source walk through
its blocks in a pseudorandom order, once per pass over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.llm.tables import WORD, store, table

#: Words in a block and blocks in an output shard.
BLOCK = 128
SHARD = 8192
#: Weights given to the sources in code-point order, repeating; NULL comes last.
WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
MOST = 3
#: Documents whose sizes are summed in one ordered run.
RUN = 10_000
#: Rounds of the block permutation.
ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(source, n_docs, source_size, target): the words each source gives.

    All sources together give as many words as there are.  Each gives its share
    by weight, but at most ``most`` times its size; the excess is shared among
    the others again, by weight.  With sources ordered by size over weight, the
    first ones are those at their limit.  There is one row per source.
    """
    per = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * most
    weighed = per.withColumn("weight", weight).withColumn("limit", limit.cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = weighed.withColumn("level", (total - before) / left)
    # Taking out a source at its limit raises the others' level, taking out any other lowers it.
    fixed = level.withColumn("level", F.max("level").over(Window.partitionBy()))
    share = F.least(F.col("limit"), F.col("level") * F.col("weight"))
    return fixed.select("source", "n_docs", "source_size", share.alias("target"))


def _offsets(sizes: DataFrame, per_source: DataFrame) -> DataFrame:
    """Adds ``start``: the words before a document in its source's stream.

    Documents are dealt into runs of about ``RUN``, summed first by run and then
    within the run, so that a large source is never ordered in one task.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    runs = F.ceil(F.col("n_docs") / RUN)
    dealt = sizes.withColumn("key", key).join(
        F.broadcast(per_source.select(key.alias("key"), runs.alias("runs"))), "key"
    )
    dealt = dealt.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.col("runs")))
    by_run = dealt.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
    ahead = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    by_run = by_run.select("key", "run", F.coalesce(F.sum("run_size").over(ahead), F.lit(0)).alias("run_start"))
    within = Window.partitionBy("key", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(by_run, ["key", "run"]).select(
        "doc_id", "key", "size", (F.col("run_start") + F.col("inside")).alias("start")
    )


def permuted(index: Column, n: Column, salt: Column, rounds: int = ROUNDS) -> Column:
    """A pseudorandom permutation of 0..n-1 for each ``salt``: the swap-or-not
    shuffle (Hoang, Morris and Rogaway 2012), which needs no table."""

    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(salt, i), n) - x, n)
        return F.when(F.xxhash64(salt, i, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def _unit(*parts: Column) -> Column:
    """A pseudorandom number from 0 to below 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def drawn_slots(quotas: DataFrame, seed: int = 0) -> DataFrame:
    """``quotas`` (a row per source: key, quota and more) with shard and slot: every
    output slot with its source's running number.

    Each slot of a shard draws its source with the sources' shares as chances, so
    a shard's counts are multinomial.  Over all shards a source gets exactly its
    quota: draws beyond it are left out and missing ones are added to shards
    drawn at random.
    """
    spark = quotas.sparkSession
    slots = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    upto = F.sum("quota").over(Window.orderBy("key"))
    edges = quotas.filter("quota > 0").select(F.struct(upto.alias("upto"), "key").alias("edge"))
    edges = edges.agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    draw = F.floor(_unit(F.lit(seed), F.col("id")) * slots)
    pick = F.filter("edges", lambda e: e["upto"] > draw)[0]["key"]
    drawn = (
        spark.range(slots)
        .join(F.broadcast(edges))
        .select((F.col("id") / SHARD).cast("long").alias("shard"), pick.alias("key"))
        .groupBy("shard", "key")
        .agg(F.count("*").alias("n"))
    )
    ahead = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = store(drawn.withColumn("first", F.coalesce(F.sum("n").over(ahead), F.lit(0))), "mix-draws")
    held = F.broadcast(quotas)
    taken = drawn.join(held, "key").withColumn("last", F.least(F.col("first") + F.col("n"), F.col("quota")) - 1)
    got = drawn.groupBy("key").agg(F.sum("n").alias("got"))
    short = held.join(got, "key", "left").withColumn("first", F.coalesce("got", F.lit(0)))
    short = short.withColumn("last", F.col("quota") - 1).withColumn("shard", F.lit(-1))
    spread = F.floor(_unit(F.lit(seed + 1), F.col("key"), F.col("slot")) * (max(0, slots - 1) // SHARD + 1))

    def unroll(ranges: DataFrame, shard: Column) -> DataFrame:
        # A few rows unroll into all slots: deal them out first.
        dealt = ranges.filter("last >= first").repartition(slots // 50_000 + 1, "shard", "key")
        each = dealt.withColumn("slot", F.explode(F.sequence("first", "last")))
        return each.select(shard.cast("long").alias("shard"), *quotas.columns, "slot")

    return unroll(taken, F.col("shard")).unionByName(unroll(short, spread))


def mixed_spans(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, text, source); returns (spans, sizes, targets).

    ``spans`` is the mix: (shard, slot, block, doc_id, first_word, n_words), the
    runs of words that fill each slot of each output shard.  ``sizes`` has every
    document's size in words, ``targets`` every source's size and target.  A
    source's last slot takes only the part of its block that is still due, so its
    words differ from its target by less than a block, and by less than a word
    where the source has one block only.  NULL texts
    have no words; NULL is a source of its own; an empty table gives an empty mix.
    """
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = store(docs.select("doc_id", "source", words.alias("size")), "mix-sizes")
    targets = store(source_targets(sizes), "mix-targets")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    n_blocks = F.ceil(F.col("source_size") / BLOCK)
    # Rounded, as a rest of 1e-9 blocks is none.
    due = F.round(F.col("target") * n_blocks / F.greatest("source_size", F.lit(1)), 6)
    quotas = targets.select(
        key.alias("key"), n_blocks.alias("n_blocks"), "source_size", due.alias("due"), F.ceil(due).alias("quota")
    )

    slots = drawn_slots(quotas, seed)
    turn = F.xxhash64(F.lit(seed), "key", F.floor(F.col("slot") / F.col("n_blocks")))
    slots = slots.withColumn("block", permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), turn))
    length = F.least(F.lit(BLOCK), F.col("source_size") - F.col("block") * BLOCK)
    due = F.ceil(F.least(F.lit(1.0), F.col("due") - F.col("slot")) * length)
    slots = slots.select("shard", "slot", "key", "block", due.alias("due"))

    placed = _offsets(sizes.filter("size > 0"), targets)
    end = F.col("start") + F.col("size")
    first, last = (F.floor(x / BLOCK) for x in (F.col("start"), end - 1))
    begin = F.greatest("start", F.col("block") * BLOCK)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last))).select(
        "key", "block", "doc_id", (begin - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * BLOCK) - begin).alias("n_words"),
        (begin - F.col("block") * BLOCK).alias("ahead"),
    )
    # Slots grow with the corpus but are unrolled from a few rows, which would pass for a small side.
    spans = slots.hint("merge").join(pieces, ["key", "block"])
    spans = spans.withColumn("n_words", F.least("n_words", F.col("due") - F.col("ahead"))).filter("n_words > 0")
    return spans.select("shard", "slot", "key", "block", "doc_id", "first_word", "n_words"), sizes, targets


def mix_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, the
    words that the mix takes from it, repeats counted."""
    spans, sizes, targets = mixed_spans(docs)
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    per = F.broadcast(targets.select(F.col("source").alias("of"), "source_size", "target"))
    return (
        sizes.join(per, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix to target weights takes from every document."""
    return mix_documents(table(spark, data_dir, "documents"))
