"""Near-copies by SimHash: fingerprints, links of a few differing bits, groups of linked documents.

Candidates meet in buckets of equal bit pieces.  Within a bucket a table of Hamming distances to
fixed reference fingerprints (pivots) discards pairs: two fingerprints that differ in k bits have
distances to any pivot that differ by k at most.  Bit counts verify the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelterstar.llm.common import stored, table, text_bytes
from shelterstar.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Reference fingerprints of the distance table, and members of a bucket compared in one piece.
PIVOTS = 8
TILE = 4096
#: Found pairs held before they are reduced to a forest.
HELD_PAIRS = 2_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes (seed 42) of the word shingles.

    Upper-case A-Z count as lower case.  A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, text_hash, fp): the fingerprint of every document as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(b, shingle_words) for b in text_bytes(texts)), pa.int64())

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of_text("text").alias("fp"))


def bucket_masks(max_bits: int) -> list[int]:
    """Masks of which at least one covers only equal bits, for any two numbers with max_bits differing.

    The 64 bits are cut into twice as many pieces as bits may differ; each mask keeps half of them.
    """
    cuts = np.linspace(0, 64, 2 * max(max_bits, 1) + 1).astype(int)
    pieces = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(pieces, len(pieces) - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _pivot_table(fps: np.ndarray) -> np.ndarray:
    pivots = np.random.default_rng(64).integers(0, 1 << 64, PIVOTS, np.uint64)
    return np.bitwise_count(fps[None, :] ^ pivots[:, None]).astype(np.int8)


def _linked(fps: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (a, b) of positions differ in max_bits at most: pivot distances first, then bits."""
    left = np.arange(len(a))
    for row in table:
        left = left[np.abs(row[a[left]] - row[b[left]]) <= max_bits]
    return left[np.bitwise_count(fps[a[left]] ^ fps[b[left]]) <= max_bits]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star for each connected part of the links (a, b): its members and their smallest position."""
    root = np.arange(n)
    while len(a):
        lo, hi = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (lo == hi).all():
            break
        np.minimum.at(root, hi, lo)
        while (root[root] != root).any():
            root = root[root]
    at = np.flatnonzero(root != np.arange(n))
    return at, root[at]


def _links_of_runs(fps: np.ndarray, runs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same run (equal, adjacent run numbers), as stars."""
    table, at = _pivot_table(fps), np.arange(len(fps))
    a, b, held, shift = [], [], 0, 0
    while len(at):
        shift += 1
        at = at[at + shift < len(fps)]
        at = at[runs[at] == runs[at + shift]]
        near = at[_linked(fps, table, at, at + shift, max_bits)]
        a.append(near)
        b.append(near + shift)
        held += len(near)
        if held > HELD_PAIRS:
            x, y = _forest(len(fps), np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
    return _forest(len(fps), np.concatenate(a), np.concatenate(b)) if a else (at, at)


def _links_in_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of sorted (k, part, fp) rows; buckets over TILE members also leave their tiles."""

    def tiles(keys: np.ndarray, fps: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
        """The tiles of whole buckets; first is the number of tiles that the first one has left already."""
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(fps)]):
            left = 0 if start else first
            if left or end - start > TILE:
                for k, at in enumerate(range(start, end, TILE)):
                    yield _tile(keys[at], left + k, fps[at : min(at + TILE, end)])

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        runs = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])
        order = np.arange(len(fps)) - np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])[runs]
        x, y = _links_of_runs(fps.view(np.uint64), runs * (1 << 32) + order // TILE, max_bits)
        return pa.record_batch({"a": fps[x], "b": fps[y], "k": pa.nulls(len(x), pa.int64()), "part": pa.nulls(len(x), pa.int64()), "tile": pa.nulls(len(x), pa.int64()), "members": pa.nulls(len(x), pa.binary())})

    keys, fps, tile = np.empty((0, 2), np.int64), np.empty(0, np.int64), 0
    for batch in batches:
        k, part, fp = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("k", "part", "fp"))
        keys, fps = np.concatenate([keys, np.stack([k, part], 1)]), np.concatenate([fps, fp])
        last = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1]) + 1 if (keys[0] != keys[-1]).any() else 0
        if last:
            yield from tiles(keys[:last], fps[:last], tile)
            yield links(keys[:last], fps[:last])
            keys, fps, tile = keys[last:], fps[last:], 0
        while len(fps) > TILE:
            yield links(keys[:TILE], fps[:TILE])
            yield _tile(keys[0], tile, fps[:TILE])
            keys, fps, tile = keys[TILE:], fps[TILE:], tile + 1
    if len(fps):
        yield links(keys, fps)
        yield from tiles(keys, fps, tile)


def _tile(key: np.ndarray, tile: int, fps: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(1, pa.int64())
    return pa.record_batch({"a": none, "b": none, "k": [int(key[0])], "part": [int(key[1])], "tile": [tile], "members": [fps.tobytes()]})


def _links_of_tiles(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the members of two tiles of one bucket."""
    for batch in batches:
        for one, two in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = np.frombuffer(one, np.int64), np.frombuffer(two, np.int64)
            fps = np.concatenate([x, y])
            table, a, b = _pivot_table(fps.view(np.uint64)), np.empty(0, np.int64), np.empty(0, np.int64)
            for start in range(0, len(x), 256):
                i = np.repeat(np.arange(start, min(start + 256, len(x))), len(y))
                j = np.tile(np.arange(len(x), len(fps)), len(i) // len(y))
                near = _linked(fps.view(np.uint64), table, i, j, max_bits)
                a, b = _forest(len(fps), np.r_[a, i[near]], np.r_[b, j[near]])
            yield pa.record_batch({"a": fps[a], "b": fps[b]})


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints fp linked by chains of close pairs.

    Every bucket gives a forest, never all its pairs.  Buckets of over TILE fingerprints are
    compared tile by tile in separate rows, so no task holds a large bucket.
    """
    parts = [F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for k, m in enumerate(bucket_masks(max_bits))]
    rows = fps.select("fp", F.inline(F.array(*parts))).repartition("k", "part").sortWithinPartitions("k", "part", "fp")
    found = stored(
        rows.mapInArrow(lambda batches: _links_in_buckets(batches, max_bits), "a long, b long, k long, part long, tile long, members binary"), "near_copies"
    )
    tiles = found.where("members is not null").select("k", "part", "tile", "members")
    others = tiles.select("k", "part", F.col("tile").alias("other"), F.col("members").alias("others"))
    across = tiles.join(others, ["k", "part"]).where("tile < other").repartition("k", "part", "tile", "other").select("members", "others")
    return found.where("members is null").select("a", "b").union(across.mapInArrow(lambda batches: _links_of_tiles(batches, max_bits), "a long, b long")).distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, text_hash, fp, group, component_id), one per document: the smallest doc_id reachable by links.

    Two documents link if their fingerprints differ in max_bits bits at most; copies share a
    fingerprint, and only distinct fingerprints are compared.  Null and empty texts have
    fingerprint 0.  Repeated rows stay.  Null ids take part but never name a group unless it has
    no other id.  Other columns are not read; an empty table gives no rows.
    group is a fingerprint of the group, which tells apart groups that share an id.
    """
    marked = stored(fingerprints(docs, shingle_words), "near_copies")
    leads = marked.groupBy("fp").agg(F.min("doc_id").alias("lead"))
    groups = connected_components(links(leads, max_bits))
    led = leads.join(groups, leads.fp == groups.node).groupBy("root").agg(F.min("lead").alias("group_lead"))
    named = groups.join(led, "root").select(F.col("node").alias("fp"), F.col("root").alias("group"), "group_lead")
    labels = leads.join(named, "fp", "left").select("fp", F.coalesce("group", "fp").alias("group"), F.coalesce("group_lead", "lead").alias("component_id"))
    return marked.join(stored(labels, "near_copies"), "fp").select("doc_id", "text_hash", "fp", "group", "component_id")


def without_copies(docs: DataFrame) -> DataFrame:
    """docs with one document of each group of near-copies, the one with the smallest doc_id; same columns.

    Of rows with the same id and text one stays.  Only the rows that go are matched with docs.
    """
    found = stored(near_copy_groups(docs).select("doc_id", "text_hash", "group"), "near_copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    firsts = stored(found.groupBy("group").agg(first), "near_copies")
    rows = stored(found.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n")), "near_copies").join(firsts, "group")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    rows = stored(rows.select(F.struct("doc_id", "text_hash").alias("row"), stays.alias("stays"), "n"), "near_copies")
    same = F.col("row.doc_id").eqNullSafe(docs["doc_id"]) & (F.col("row.text_hash") == F.xxhash64(docs["text"]))
    repeats = docs.join(rows.where("stays and n > 1").select("row"), same, "left_semi")
    repeats = repeats.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    return docs.join(rows.where("not stays or n > 1").select("row"), same, "left_anti").union(repeats)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest doc_id of its near-copy group."""
    found = near_copy_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
