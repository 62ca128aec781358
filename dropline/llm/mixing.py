"""Mixing sources to target weights, by a schedule that spreads the turns of every source evenly.

The documents of a source, in a shuffled order, lie on a line of words that is cut into equal blocks.
Golden-ratio points, mapped through the sources' cumulative shares, say whose turn it is; the turns of
a source, in order, take its blocks from the start of its line, starting over at the end.  The last turn
of a source takes only what is left of its target, so sources of any size meet theirs to the word.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.running import running_total
from dropline.llm.storage import written

#: Documents of a source that are put in order together.
PART = 2000
#: Words that a source gives in one turn.
BLOCK = 4096
#: Turns that are made or ranked together.
TURNS = 1 << 16


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    bare = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, " +"))).cast("long")


def source_targets(sizes: DataFrame, weights: Column | None = None, most: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    The targets share the total by weight, but none exceeds ``most`` times its source's size; what
    is cut off is shared again by weight.  ``weights`` is an expression over ``place``, the source's
    place by code point with null last, from 0; by default 1, 2, 3, repeating.  With caps in order
    of cap per weight, the capped sources come first, so one running sum finds the level.
    """
    everything = Window.partitionBy(F.lit(0))
    weights = F.col("place") % 3 + 1 if weights is None else weights
    rows = (sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weights.cast("double"))
            .withColumn("cap", F.col("source_size").cast("double") * most)
            .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    order = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # The level rises while sources are capped and falls after; where it turns, it holds for all the rest.
    rows = rows.withColumn("level", F.when(F.col("cap") / F.col("weight") >= level, level))
    rows = rows.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(source, turn, block, words)``: which source gives which of its blocks in which turn, and how much of it.

    ``sources`` holds ``source, source_size, target``, one row each.  Turns count from 0 without gaps.  The point
    of a turn is its number times the golden ratio, to the nearest fraction that gives every turn a point of its
    own; so each source gets exactly the turns it needs, and close to its share of them in every stretch.
    """
    size, words = F.col("source_size"), F.round("target").cast("long")
    rows = (sources.where((size > 0) & (words > 0))
            .withColumn("_blocks", F.ceil(size / block)).withColumn("_rounds", F.floor(words / size))
            .withColumn("_rest", words % size)
            .withColumn("_turns", F.col("_rounds") * F.col("_blocks") + F.ceil(F.col("_rest") / block)))
    total = rows.agg(F.coalesce(F.sum("_turns"), F.lit(0))).first()[0]
    step = max(1, round(total * (5 ** 0.5 - 1) / 2))
    while gcd(step, total) > 1:
        step += 1
    back = pow(step, -1, total) if total > 1 else 0

    earlier = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_point", F.coalesce(F.sum("_turns").over(earlier), F.lit(0)))
    # A large source has more turns than one array or one task should hold.
    rows = rows.withColumn("_chunk", F.explode(F.expr(f"sequence(0, (_turns - 1) div {TURNS})"))).repartition("source", "_chunk")
    rows = rows.withColumn("_n", F.explode(F.expr(f"sequence(_chunk * {TURNS}, least(_turns, (_chunk + 1) * {TURNS}) - 1)")))
    point = (F.col("_point") + F.col("_n")).cast("decimal(19,0)")
    rows = rows.withColumn("turn", (point * F.lit(back).cast("decimal(19,0)") % F.lit(max(total, 1)).cast("decimal(19,0)")).cast("long"))
    ranked = running_total(rows, "source", F.floor(F.col("turn") / TURNS), [F.col("turn")], F.lit(1), "_rank")
    end = F.when(F.floor(F.col("_rank") / F.col("_blocks")) < F.col("_rounds"), size).otherwise(F.col("_rest"))
    return (ranked.withColumn("block", F.col("_rank") % F.col("_blocks"))
            .select("source", "turn", "block", F.least(F.lit(block), end - F.col("block") * block).alias("words")))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        most: int = 3, seed: int = 0, keep: dict[str, Column] | None = None, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, taken, turns, copies``.

    ``taken`` is how many of its words the mix takes, repeats counted; ``turns`` are the turns of the
    schedule that take the word in its middle, and ``copies`` is their number: how often, and when, the
    mix takes the document when documents aren't cut.  No document is taken more than ``most`` times.
    Null texts have no words; documents without words are taken 0 words and 0 times.  A null source is
    a source.  Repeated rows count as documents of their own, and the result depends on the rows only,
    not on their order.  An empty table gives an empty result.  ``keep`` adds columns by name, computed
    from ``docs``.
    """
    keep = keep or {}
    rows = written(docs.select(*[c.alias(name) for name, c in keep.items()], F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               word_count(text).alias("size")), "sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    largest = sums.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    parts = max(1, largest // PART)
    targets = written(source_targets(sums.select("source", "source_size"), most=most), "targets")
    # A block is taken at most once more than ``most`` times, so its turns are few.
    turns = (schedule(targets, block).groupBy(F.col("source").alias("_source"), F.col("block").alias("_turn_block"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "words"))).alias("_turns")))

    lined = running_total(rows.where("size > 0").withColumn("_key", F.xxhash64("doc_id", F.lit(seed))), "source",
                          F.pmod("_key", F.lit(parts)), [F.col(c) for c in ("_key", "doc_id", "size", *keep)], F.col("size"))
    # The part of a document that lies in a block runs from _from to _to, counted from the start of the block.
    pieces = (lined.withColumn("_block", F.explode(F.expr(f"sequence(before div {block}, (before + size - 1) div {block})")))
              .withColumn("_from", F.greatest(F.col("before") - F.col("_block") * block, F.lit(0)))
              .withColumn("_to", F.least(F.col("before") + F.col("size") - F.col("_block") * block, F.lit(block)))
              .withColumn("_middle", F.col("before") + F.floor(F.col("size") / 2) - F.col("_block") * block)
              .join(turns, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_turn_block")), "left"))
    given = F.aggregate("_turns", F.lit(0).cast("long"), lambda sum, t: sum + F.greatest(
        F.least(t["words"], F.col("_to")) - F.col("_from"), F.lit(0)))
    whole = F.when(F.col("_middle").between(0, block - 1), F.transform(
        F.filter("_turns", lambda t: t["words"] > F.col("_middle")), lambda t: t["turn"]))
    columns = ["doc_id", "size", "source", *keep]
    # Documents with words start at places of their own.
    taken = pieces.groupBy(*columns, "before").agg(F.sum(given).alias("taken"), F.max(whole).alias("turns"))
    wordless = rows.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("array<long>").alias("turns"))
    every = taken.drop("before").unionByName(wordless).join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    turns = F.coalesce("turns", F.array().cast("array<long>"))
    return every.select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                        turns.alias("turns"), F.size(turns).cast("long").alias("copies"), *keep)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, each as often as the mix takes it.

    Documents are found again by a hash of id, source and text, so they may lack an id or share one;
    rows that are equal in all three are taken equally often.
    """
    row = F.xxhash64(*[F.col(options.get(c, c)) for c in ("doc_id", "source", "text")])
    copies = (mix(docs, **options, keep={"_row": row}).where("copies > 0")
              .groupBy("_row").agg(F.max("copies").alias("_copies")))
    return (docs.withColumn("_row", row).join(copies, "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(docs.columns))
