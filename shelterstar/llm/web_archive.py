"""Web archives: write pages as WARC records, read archives back, merge their capture histories.

Every archive is written in the order of its URL keys, so it is a sorted run.  Its index entries are
merged range by range with a loser tree over the runs, which gives the captures of every URL in
order across all archives.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import stored, table
from shelterstar.session import new_run_dir

CRLF = "\r\n"
#: How every record begins, whatever its minor version.
MARK = "WARC/1."
#: Payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 0
#: About so many index entries are merged by one task.
RANGE_ENTRIES = 100_000


def _digest(payload: Column) -> Column:
    """SHA-1 in base32, upper case, as WARC digests have it: five bytes are eight letters."""
    letters = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """The host's parts from last to first without www, then path and query: a site's pages sort together."""
    plain = F.lower(F.coalesce(url, F.lit("")))
    part = lambda group: F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)(?::[0-9]+)?([^#]*)", group)
    return F.when(plain == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(part(1), r"\.")), ","), F.lit(")"), part(2)))


def _utc_text(at: Column) -> Column:
    """An instant as WARC dates have it, whatever the session's time zone."""
    clock = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=F.unix_seconds(at).cast("decimal(18,6)"))
    return F.concat(F.translate(clock.cast("string"), " ", "T"), F.lit("Z"))


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write a WARC record for each page (page_id, url, html) under path, in archives led by a warcinfo record.

    The payload is the html in UTF-8; null is empty.  Of pages with equal payloads the one with the
    smallest page_id has the response record, the others revisit it.  Pages without an id revisit
    one that has an id.  Word-for-word repeats of the smallest page are responses like it.
    captured_at is a timestamp column; by default all pages have the time of writing.
    """
    run, payload = str(uuid.uuid4()), F.coalesce(F.col("html"), F.lit("")).cast("binary")
    narrow = pages.select("page_id", _digest(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= MIN_REVISIT_BYTES)
    narrow = stored(narrow, "web_archive")
    several = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
    revisits = narrow.join(several, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
    revisits = stored(revisits.select("page_id", "digest", "first_id").distinct(), "web_archive").select(F.struct("*").alias("revisit"))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), (captured_at if captured_at is not None else F.current_timestamp()).alias("at"))
    rows = rows.withColumn("digest", _digest(F.col("html").cast("binary"))).withColumn("key", url_key(F.col("url")))
    rows = rows.join(revisits, F.col("revisit.page_id").eqNullSafe(F.col("page_id")) & (F.col("revisit.digest") == F.col("digest")), "left")
    again = F.col("revisit").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    name = lambda page: F.concat(F.lit(f"<urn:page:{run}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", _utc_text(F.col("at"))),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(again, name(F.col("revisit.first_id")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    about = f"software: shelterstar{CRLF}format: WARC File Format 1.1{CRLF}"
    archive = F.concat(F.lit(f"<urn:archive:{run}:"), F.spark_partition_id().cast("string"), F.lit(">"))
    lead = [
        ("WARC-Type", F.lit("warcinfo")),
        ("WARC-Record-ID", archive),
        ("WARC-Date", _utc_text(F.current_timestamp())),
        ("Content-Type", F.lit("application/warc-fields")),
        ("Content-Length", F.lit(str(len(about)))),
    ]
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its partition, hence of its archive
    record = F.concat(F.when(first, F.concat(_record(lead, F.lit(about)), F.lit(CRLF * 2))).otherwise(""), _record(fields, block))
    rows.sortWithinPartitions("key", "at", "page_id").select(record.alias("value")).write.option("lineSep", CRLF * 2).text(path)


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record of these header fields, without those that are null."""
    head = (F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in fields)
    return F.concat(F.lit(f"{MARK}1{CRLF}"), *head, F.lit(CRLF), block)


def _field(name: str) -> Column:
    """A field of the column head, null if missing or empty."""
    return F.nullif(F.btrim(F.regexp_extract("head", rf"(?i)(?:^|\n){name}:([^\r\n]*)", 1)), F.lit(""))


def rejoined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from the pieces (archive, value) between marks, in the order of each archive.

    A record goes on over marks in its head or block until it has the length that it states.  One
    that its archive cuts short is given back as far as it goes.
    """
    end, mark = CRLF.encode() * 2, MARK.encode()
    current, held, size, wanted, ready = None, [], 0, None, 0
    out: list[tuple[str, bytes]] = []

    def pack() -> pa.RecordBatch:
        names, values = zip(*out)
        out.clear()
        return pa.record_batch([pa.array(names, pa.string()), pa.array(values, pa.binary())], ["archive", "value"])

    for batch in batches:
        for archive, piece in zip(batch["archive"].to_pylist(), batch["value"].to_pylist()):
            if held and archive != current:
                out.append((current, b"".join(held)))
                held = []
            current = archive
            if held:
                piece = mark + piece
            elif not piece.strip():
                continue
            else:
                size, wanted = 0, None
            held.append(piece)
            size += len(piece)
            if wanted is None and end in piece:
                head = b"".join(held).partition(end)[0]
                length = re.search(rb"(?i)\ncontent-length:[ \t]*([0-9]+)", head)
                wanted = len(head) + len(end) + (int(length[1]) if length else 0)
            if wanted is not None and size >= wanted:
                out.append((archive, b"".join(held)))
                held, ready = [], ready + size
            if ready > 4 << 20:
                yield pack()
                ready = 0
    if held:
        out.append((current, b"".join(held)))
    if out:
        yield pack()


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records under path as rows (archive, value), value without the mark.

    Large archives are split at marks and read by many tasks.  If every piece of an archive has just
    the length that its head states, the pieces are its records.  In other archives some record
    contains a mark; one task goes through each of these from start to end.
    """
    text = spark.read.option("lineSep", MARK).text(path)
    pieces = text.select(F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"), "value")
    blank = F.btrim("value", F.lit(" \t\r\n")) == ""
    heads = pieces.where(~blank).withColumn("head", F.substring_index("value", CRLF * 2, 1))
    stated = F.octet_length("head") + _field("Content-Length").try_cast("long") + 8  # an empty line ends the head, two end the record
    uneven = stored(heads.where(~stated.eqNullSafe(F.octet_length("value").cast("long"))).select("archive").distinct(), "web_archive")
    even = pieces.where(~blank).join(uneven, "archive", "left_anti").select("archive", F.col("value").cast("binary").alias("value"))
    ordered = pieces.join(uneven, "archive", "left_semi").repartition("archive").sortWithinPartitions("archive", "start", "n")
    return even.union(ordered.select("archive", F.col("value").cast("binary").alias("value")).mapInArrow(rejoined, "archive string, value binary"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives under path, plain or gzipped, one row each.

    payload is the body of an HTTP message as it was sent, the whole block of other records, and null
    for revisits, whose size and digest come from their headers.  page_id and refers_to are null in
    archives that write_archives did not write; record_id and refers_to_id hold for all.
    """
    rows = _records(spark, path).withColumn("head", F.substring_index(F.col("value").cast("string"), CRLF * 2, 1))
    page = lambda name: F.regexp_extract(_field(name), r"^<urn:page:[^:]*:(-?[0-9]+)>$", 1).try_cast("long")
    block = F.substring(F.col("value"), F.octet_length("head") + 5, F.coalesce(_field("Content-Length").try_cast("int"), F.lit(0)))
    rows = rows.select("archive", "head", block.alias("block"))
    is_http = F.coalesce(F.startswith(F.lower(_field("Content-Type")), F.lit("application/http")), F.lit(False))
    rows = rows.withColumn("http", F.when(is_http, F.substring_index(F.col("block").cast("string"), CRLF * 2, 1)))
    body = F.when(is_http, F.substring(F.col("block"), F.octet_length("http") + 5, F.octet_length("block"))).otherwise(F.col("block"))
    rows = rows.select(
        "archive",
        url_key(_field("WARC-Target-URI")).alias("url_key"),
        F.try_to_timestamp(_field("WARC-Date")).alias("captured_at"),
        page("WARC-Record-ID").alias("page_id"),
        F.lower(_field("WARC-Type")).alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Refers-To").alias("refers_to_id"),
        F.regexp_extract("http", r"(?i)\ncontent-length:[ \t]*([0-9]+)", 1).try_cast("long").alias("stated_bytes"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        F.when(~F.lower(_field("WARC-Type")).eqNullSafe("revisit"), body).alias("payload"),
    )
    size, digest = F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes"), F.coalesce(_digest(F.col("payload")), "stated_digest")
    return rows.withColumn("payload_bytes", size).withColumn("payload_digest", digest).drop("stated_bytes", "stated_digest")


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The entries of sorted runs in one order, by a loser tree.

    Every inner node keeps the run that lost there; the winner's next entry only plays against the
    losers on its way up.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    heads = [(0, next(it)) if run else (1,) for it, run in zip(iterators, runs)]  # (1,) is behind every entry
    losers, winner = [-1] * max(k, 1), -1
    for leaf in range(k):
        winner, node = leaf, (leaf + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while k and heads[winner] != (1,):
        yield heads[winner][1]
        entry = next(iterators[winner], None)
        heads[winner] = (1,) if entry is None else (0, entry)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_histories(index: DataFrame) -> DataFrame:
    """The index entries of all archives in order of URL key, time and page; same columns.

    Ranges of the order are dealt to tasks, also within a URL with very many captures, and each
    task merges the runs of its range.  There are so many ranges that each has about RANGE_ENTRIES
    at most, however large the index.  It is read twice, so it should be a stored table.  Nulls come first.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        entries = pa.Table.from_batches(own)
        runs: dict[str, list[tuple]] = {}
        columns = (entries.column(c).to_pylist() for c in ("archive", "url_key", "order_at", "page_id"))
        for row, (archive, key, at, page) in enumerate(zip(*columns)):
            runs.setdefault(archive, []).append((key or "", at or 0, page is not None, page or 0, row))
        for run in runs.values():
            run.sort()  # linear: pieces of a run arrive sorted
        yield from entries.take([entry[-1] for entry in merged(list(runs.values()))]).drop_columns(["order_at"]).to_batches()

    ranges = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(index.count() / RANGE_ENTRIES))
    ordered = index.withColumn("order_at", F.unix_micros("captured_at")).repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive")
    return ordered.mapInArrow(merge, index.schema)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return their records as ordered capture histories.

    An empty table gives no rows; columns other than page_id, url and html are not read.
    """
    path = new_run_dir(spark, "web_archive")
    write_archives(table(spark, folder, "pages"), path)
    captures = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    index = stored(captures.drop("payload", "record_id", "refers_to_id"), "web_archive")
    return capture_histories(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
