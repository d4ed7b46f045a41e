"""Quality rules: repetition within a document, and lines that too many documents of a host share.

Lines are normalised and hashed, and for each host the distinct documents with a line are counted.
Lines over the limit are removed; a document with little left is rejected.  Copies of one document
should not make its own lines common, so documents with the same set of lines count as one; of many
versions of an article, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import SPACE, SPACE_CHARS, stored, table

#: A line in more distinct documents of its host is common.  One of fewer words, which may stand
#: in many texts by chance, must also be in more than this percentage of them.
MAX_DOCUMENTS = 30
MIN_LINE_WORDS = 5
SHORT_LINE_PERCENT = 10
#: What must be left of a document once its common lines are gone: words, and percent of its words.
MIN_WORDS = 10
MIN_LEFT_PERCENT = 20
#: Common lines are prose, and not menus or notices, from so many words on, and so many a line.
MIN_PROSE_WORDS, PROSE_LINE_WORDS = 50, 8
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def _normalised(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE_CHARS))), SPACE, " "), "[0-9]+", "0")


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in any WINDOW-word run of the column words that occurs twice or more."""
    last = F.size("words") - WINDOW
    run = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    df = df.withColumn("runs", F.when(last > 0, F.transform(F.sequence(F.lit(0), last), run)))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    df = df.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = lambda x, i: (x.h == F.get("ordered", i - 1).h) | (x.h == F.get("ordered", i + 1).h)
    starts = F.sort_array(F.transform(F.filter("ordered", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x.i))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("runs", "ordered")


def profiles(docs: DataFrame, host: str = "source") -> DataFrame:
    """Figures and line hashes of every document, stored with a row number (row_no).

    lines holds a hash h and the number of words n for each line that is not blank.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    rows = _with_repeat_words(rows.withColumn("words", words_of(F.col("text"))))
    rows = rows.withColumn("parts", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != ""))
    lines = F.transform("parts", lambda line: F.struct(F.xxhash64(_normalised(line)).alias("h"), F.size(words_of(line)).alias("n")))
    n_words = F.size("words").cast("long")
    return stored(
        rows.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "host",
            F.xxhash64("text").alias("text_hash"),
            n_words.alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("parts") - F.size(F.array_distinct("parts"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            ((n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)).alias("base_failed"),
            lines.alias("lines"),
        ),
        "quality_rules",
    )


def common_lines(profiled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Rows (host, h, n, documents) of the lines that are common among the distinct documents of a host."""
    lines = F.array_sort(F.array_distinct("lines"))
    distinct = profiled.select("host", lines.alias("lines")).groupBy("host", F.xxhash64("lines")).agg(F.first("lines").alias("lines"))
    every = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(0).alias("n")))  # a line of every document, to count them
    counted = distinct.select("host", F.inline(F.concat("lines", every))).groupBy("host", "h").agg(F.max("n").alias("n"), F.count("*").alias("documents"))
    counted = stored(counted.where(F.col("documents") > max_documents), "quality_rules")
    hosts = counted.where("h is null").select("host", F.col("documents").alias("of"))
    frequent = (F.col("n") >= MIN_LINE_WORDS) | (100 * F.col("documents") > SHORT_LINE_PERCENT * F.col("of"))
    return counted.where("h is not null").join(hosts, "host").where(frequent).drop("of")


def _one_of_each(depleted: DataFrame) -> DataFrame:
    """Of the depleted documents that lost the same lines of prose, the first by id (host, doc_id, text_hash)."""
    prose = (F.col("lost_words") >= MIN_PROSE_WORDS) & (F.col("lost_words") >= PROSE_LINE_WORDS * F.size("gone"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    firsts = depleted.where(prose).groupBy("host", F.xxhash64("gone")).agg(first)
    return firsts.select(F.struct("host", "first.doc_id", "first.text_hash").alias("spared")).distinct()


def judged(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The profile of every document with the common lines it loses (gone) and whether it is kept.

    A document is rejected if it repeats itself or is short (base_failed), or if the loss of common
    lines leaves fewer than MIN_WORDS words or MIN_LEFT_PERCENT percent of them.  Many versions of one
    article make its own lines common: of documents that would be rejected for the same lines of prose,
    one is kept and loses nothing.  Null texts have no words and fail.  A null host counts as an empty
    one.  Repeated rows are judged one by one and alike.  Columns other than doc_id, text and host are
    not read; no rows give no rows.
    """
    profiled = profiles(docs, host)
    lines = profiled.select("row_no", "host", F.inline("lines"))
    lost = lines.join(common_lines(profiled, max_documents).select("host", "h"), ["host", "h"])
    lost = lost.groupBy("row_no").agg(F.sum("n").alias("lost_words"), F.sort_array(F.collect_set("h")).alias("gone"))
    left = F.col("n_words") - F.col("lost_words")
    depleted = (left < MIN_WORDS) | (100 * left < MIN_LEFT_PERCENT * F.col("n_words"))
    rows = profiled.drop("lines").join(lost, "row_no", "left").withColumn("depleted", F.coalesce(depleted, F.lit(False)))
    rows = stored(rows, "quality_rules")
    same = (F.col("spared.host") == rows["host"]) & F.col("spared.doc_id").eqNullSafe(rows["doc_id"]) & (F.col("spared.text_hash") == rows["text_hash"])
    rows = rows.join(_one_of_each(rows.where("depleted and not base_failed")), same, "left")
    spared = F.col("spared").isNotNull()
    rows = rows.withColumns({"lost_words": F.when(~spared, F.col("lost_words")), "gone": F.when(~spared, F.col("gone"))})
    return rows.withColumn("kept", ~F.col("base_failed") & (~F.col("depleted") | spared)).drop("spared", "depleted")


def clean_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """docs without the rejected documents and without the common lines of the others; same columns.

    Documents that lose no line pass unchanged.  Lines without a letter or digit, such as the braces
    of code, count as lost but stay in kept texts.  n_chars, if there is one, follows the text.
    """
    changed = judged(docs, host, max_documents).where("not kept or gone is not null")
    changed = changed.groupBy("doc_id", "host", "text_hash").agg(F.first("gone").alias("gone"), F.min("kept").alias("kept"))
    changed = changed.select(F.struct("doc_id", "host", "text_hash", "gone", "kept").alias("change"))
    text, change = F.coalesce(docs["text"], F.lit("")), F.col("change")
    same = change.doc_id.eqNullSafe(docs["doc_id"]) & (change.host == F.coalesce(docs[host].cast("string"), F.lit(""))) & (change.text_hash == F.xxhash64(text))
    joined = docs.join(changed, same, "left").where(F.coalesce(change.kept, F.lit(True)))
    common = lambda line: F.rlike(line, F.lit(r"[\p{L}\p{N}]")) & F.array_contains(change.gone, F.xxhash64(_normalised(line)))
    cleaned = F.when(change.gone.isNull(), docs["text"]).otherwise(F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line: ~common(line)), "\n"))
    out = joined.select(*(cleaned.alias(c) if c == "text" else docs[c] for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition figures and whether the quality rules keep it."""
    return judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.coalesce("lost_words", F.lit(0)).alias("common_line_words")
    )
