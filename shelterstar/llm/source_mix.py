"""Mix sources to target weights, as a schedule of equal blocks of words.

The documents of each source are shuffled and laid end to end, and the stream is cut into blocks
of equal length.  A target fixes how many blocks a source gives, starting over at its end.  The
slots of the mix follow a van der Corput sequence: slot k reads k's bits backwards, which visits
all slots evenly, and the result mapped through the sources' cumulative block counts names the
source.  So every stretch of the mix has all sources in proportion, and the counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelterstar.llm.common import SPACE, SPACE_CHARS, stored, table

BLOCK_WORDS = 512
#: Weights by turn of the sources in code-point order, the size of the mix and the most repeats, against the documents.
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
#: Slots or cumulated blocks that are ranked or looked up in one group.
GROUP = 1 << 16


def n_words(text: Column) -> Column:
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, SPACE))).cast("long")


def _reversed_bits(k: Column) -> Column:
    """The 64 bits of k from last to first."""
    for width, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        m = F.lit(mask)
        k = F.shiftleft(k.bitwiseAND(m), width).bitwiseOR(F.shiftrightunsigned(k, width).bitwiseAND(m))
    return F.shiftleft(k, 32).bitwiseOR(F.shiftrightunsigned(k, 32))


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """For each source (source, source_size) its number, its target in words and its blocks.

    The mix is shared by weight.  A source stops at MAX_REPEATS times its size and the others
    share the rest by weight: all get the same level times their weight, or their limit.
    The windows run over one row per source.
    """
    order, turns = Window.orderBy(F.col("source").asc_nulls_last()), F.array(*map(F.lit, weights))
    rows = sizes.withColumn("source_no", F.row_number().over(order)).withColumn("weight", F.get(turns, (F.col("source_no") - 1) % len(weights)))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("limit", MAX_REPEATS * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    rest = MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    rows = rows.withColumn("level", rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.min_by(F.when(F.col("full_at") > F.col("level"), F.col("level")), F.when(F.col("full_at") > F.col("level"), F.col("full_at"))).over(everything)
    rows = rows.withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")))
    words, size = F.round("target").cast("long"), F.col("source_size")
    rows = rows.select("source", "source_no", "source_size", "target", F.ceil(size / BLOCK_WORDS).alias("blocks"), words.alias("words"))
    rows = rows.withColumn("rounds", F.when(size > 0, F.floor(F.col("words") / size)).otherwise(0)).withColumn("rest", F.col("words") - F.col("rounds") * size)
    rows = rows.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS))
    return rows.withColumn("first_slot", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))


def schedule(sources: DataFrame) -> DataFrame:
    """Rows (slot, source_no, round, block, upto): the mix in order, as blocks of the sources' streams.

    upto is the word of the stream where the last block of a source ends early, to meet its target.
    """
    n = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(int(n) - 1, 1).bit_length()
    slots = sources.sparkSession.range(1 << bits if n else 0).select(F.col("id").alias("slot"), F.shiftrightunsigned(_reversed_bits(F.col("id")), 64 - bits).alias("at"))
    slots = slots.where(F.col("at") < n).withColumn("part", F.floor(F.col("at") / GROUP))
    spans = sources.where("slots > 0").withColumn("end", F.col("first_slot") + F.col("slots"))
    spans = spans.withColumn("part", F.explode(F.sequence(F.floor(F.col("first_slot") / GROUP), F.floor((F.col("end") - 1) / GROUP))))
    named = slots.join(spans, "part").where("at >= first_slot and at < end").withColumn("stretch", F.floor(F.col("slot") / GROUP))
    counts = named.groupBy("source_no", "stretch").count()
    earlier = F.sum("count").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("count")
    counts = counts.select("source_no", "stretch", earlier.alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    ranked = named.withColumn("rank", rank).join(counts, ["source_no", "stretch"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    ranked = ranked.withColumn("round", F.floor(F.col("rank") / F.col("blocks")))
    return ranked.select("slot", "source_no", "round", (F.col("rank") % F.col("blocks")).alias("block"), F.when(F.col("round") < F.col("rounds"), F.col("source_size")).otherwise(F.col("rest")).alias("upto"))


def shuffled_streams(docs: DataFrame) -> DataFrame:
    """docs (row_no, source_no, size, shuffle) with the word of their source's stream at which they start.

    Shuffle keys are dealt into groups; the groups' sums give their offsets, so no task holds a source.
    """
    docs = docs.withColumn("part", F.shiftrightunsigned("shuffle", 52))
    sums = docs.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    sums = sums.select("source_no", "part", (F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words")).alias("offset"))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("shuffle", "row_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return docs.withColumn("within", within).join(sums, ["source_no", "part"]).withColumn("start", F.col("offset") + F.col("within"))


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of docs (doc_id, text, source), and the documents with their sizes and targets.

    The mix has a row (slot, source, doc_id, row_no, from_word, to_word) for each piece of a
    document in a slot; ordered by slot it is the training order.  Null and empty texts have no
    words and no piece; repeated rows are documents of their own; a null source is a source.  The
    shuffle follows doc_id and text, so reruns agree.  No rows give no rows.
    """
    shuffle = F.xxhash64(F.lit("shuffle"), "doc_id", "text")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size"), shuffle.alias("shuffle")), "source_mix")
    sources = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "source_mix")
    named = rows.join(F.broadcast(sources) if sources.count() < GROUP else sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    placed = shuffled_streams(named.where("size > 0").select("row_no", "doc_id", "source", "source_no", "size", "shuffle"))
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    joined = schedule(sources).join(pieces, ["source_no", "block"])
    begin = F.greatest(F.col("block") * BLOCK_WORDS, "start") - F.col("start")
    end = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size"), "upto") - F.col("start")
    mixed = joined.select("slot", "source", "doc_id", "row_no", begin.alias("from_word"), end.alias("to_word")).where("from_word < to_word")
    return mixed, named.select("row_no", "doc_id", "source", "size", "source_size", "target")


def words_taken(docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    mixed, sized = mix(docs)
    taken = mixed.groupBy("row_no").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sized.join(taken, "row_no", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes, with sources weighted 3, 1, 2."""
    return words_taken(table(spark, folder, "documents"))
