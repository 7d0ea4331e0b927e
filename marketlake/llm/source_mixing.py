"""Mixing sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import (
    BUCKETS,
    WORD,
    bucket_totals,
    checkpointed,
    columns_of,
    running_total,
    source_key,
    text_of,
    without_names,
)

#: The schedule has 2 ** SLOT_BITS slots, each worth the same number of words.
SLOT_BITS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Targets of each source: (_source, source_size, target), from (_source, source_size).

    Sources take the weights in turn, in order of ``_source``, and share the
    total of all sizes by weight.  No source gets more than ``most`` times its
    size; what is above goes to the others by weight.  That is the level L with
    ``target = min(most * size, L * weight)``: the largest of the levels that
    result when the sources that fill up first are capped one after another."""
    turn = F.row_number().over(Window.orderBy("_source")) - 1
    weighted = sizes.select("_source", "source_size", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).alias("_weight"))
    limit = F.col("source_size") * most
    fills = Window.orderBy(limit / F.col("_weight"), "_source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("_weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    return weighted.withColumn("_level", level).select(
        "_source", "source_size", F.least(limit, F.max("_level").over(everything) * F.col("_weight")).alias("target")
    )


def schedule(targets: DataFrame, bits: int = SLOT_BITS) -> DataFrame:
    """The slots of the mix: (_source, rank, slot, begin, end), evenly interleaved.

    Slot t stands at the van der Corput point of t: its binary digits
    reversed, after the point.  A source has as many points as its target fills,
    the last one perhaps in part, from where its stretch of the cumulative
    targets begins; ``rank`` counts its slots.  Sources whose stretches meet
    within a slot share it, so that each source with a target has one.

    A slot plays the block from word ``begin`` to word ``end`` of its source's
    stream.  Blocks are equally long, but for the source's last one, which ends
    at its target, rounded to whole words."""
    n = 1 << bits
    before = F.coalesce(F.sum("target").over(Window.orderBy("_source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("target").over(Window.partitionBy())
    begin, filled = (F.try_divide(words, total) * n for words in (before, F.col("target")))
    stretches = targets.withColumns({"_from": F.least(F.floor(begin), F.lit(n - 1)), "_filled": F.ceil(filled)})
    stretches = stretches.withColumn("_to", F.least(F.col("_from") + F.col("_filled"), F.lit(n)))
    stretches = stretches.withColumn("_block", total / n).where("_from < _to")
    points = stretches.select("*", F.explode(F.sequence("_from", F.col("_to") - 1)).alias("_point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("_point"), bits, "0")), 2, 10).cast("long")
    ranked = points.withColumn("slot", slot).withColumn(
        "rank", (F.row_number().over(Window.partitionBy("_source").orderBy("slot")) - 1).cast("long")
    )
    last = F.col("rank") == F.col("_to") - F.col("_from") - 1
    end = F.when(last, F.round("target")).otherwise(F.floor((F.col("rank") + 1) * F.col("_block")))
    return ranked.select("_source", "rank", "slot", F.floor(F.col("rank") * F.col("_block")).alias("begin"), end.cast("long").alias("end"))


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: float = 3.0,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Decide how much of every document a mix of the sources takes.

    Each source's documents, shuffled by a hash of their ids, form a stream of
    words that repeats without end.  The source's slots in the schedule play the
    stream block by block (see ``schedule``), and the mix takes what they play.

    Adds to ``docs``: size (words), source_size, target (words the source
    should give), taken (words of the document that the mix takes, repeats
    counted, at most ``most`` times its size) and slots (the slot in which each
    reading of the document starts).  A null source is a source of its own;
    documents without words are taken with no words and no slot.  Columns of
    ``docs`` named like these, or beginning with an underscore, are left out."""
    docs = without_names(docs, "size", "source_size", "target", "taken", "slots")
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("mix"))
    sized = docs.withColumns(
        {
            "size": F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long"),
            "_source": source_key(source_col),
            "_order": order,
            "_bucket": F.pmod(order, F.lit(BUCKETS)),
        }
    )
    totals = checkpointed(bucket_totals(sized, ["_source"], "_bucket", "size"))
    sizes = totals.groupBy("_source").agg(F.sum("total").alias("source_size"))
    targets = checkpointed(source_targets(sizes, weights, most))
    # At most 2 ** slot_bits slots and one more for each source, however large the corpus is.
    slots = schedule(targets, slot_bits).groupBy("_source").agg(
        F.sort_array(F.collect_list(F.struct("rank", "slot"))).slot.alias("_slots"), F.sum(F.col("end") - F.col("begin")).alias("_played")
    )
    words = F.sum("target").over(Window.partitionBy()) / (1 << slot_bits)
    taken = F.least(F.coalesce("_played", F.lit(0)), F.floor(F.col("source_size") * most))
    sources = targets.withColumn("_words", words).join(slots, "_source", "left").withColumn("_taken", taken.cast("long"))

    placed = running_total(sized, ["_source"], "_bucket", ["_order", id_col, "size"], "size", "_start", totals)
    placed = placed.join(sources, "_source")
    # The stream is read in full so many times, then up to a last word.
    length = F.greatest("source_size", F.lit(1))
    full, last = F.floor(F.col("_taken") / length), F.col("_taken") % length
    part = F.greatest(F.lit(0), F.least("size", last - F.col("_start")))
    readings = F.when(F.col("size") > 0, full + (part > 0).cast("long")).otherwise(0)
    starts = F.transform(
        F.slice(F.array(*map(F.lit, range(int(most) + 1))), F.lit(1), readings.cast("int")),
        lambda reading: F.get(
            "_slots",
            F.least(F.floor((reading * length + F.col("_start")) / F.col("_words")), F.size("_slots") - 1).cast("int"),
        ),
    )
    return placed.select(
        *columns_of(docs),
        "size",
        "source_size",
        "target",
        (full * F.col("size") + part).cast("long").alias("taken"),
        starts.alias("slots"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per reading, in the order of the schedule.

    A reading that the mix cuts short has its text cut after the last word
    taken; documents that the mix does not take are left out, but those without
    words stay once.  Options as in ``plan_mix``."""
    docs = without_names(docs, "size", "source_size", "target", "taken", "slots")
    plan = plan_mix(docs, id_col, text_col, **options)
    readings = plan.where("taken > 0 or size = 0").select("*", F.posexplode_outer("slots").alias("_reading", "_slot"))
    left = F.col("taken") - F.col("_reading") * F.col("size")
    words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), left.cast("string"), F.lit("}+"))
    text = F.when(left < F.col("size"), F.regexp_substr(text_col, words)).otherwise(F.col(text_col))
    # The second key spreads a slot that many readings start in, alike in a repeated run.
    spread = F.xxhash64(F.col(id_col).cast("string"), text_col, "_reading")
    ordered = readings.withColumn(text_col, text).repartitionByRange(F.col("_slot"), spread).sortWithinPartitions("_slot")
    return ordered.select(*columns_of(docs))
