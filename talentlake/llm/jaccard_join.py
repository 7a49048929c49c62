"""Exact similarity join of documents on their sets of word shingles.

Two sets of similar size that meet the threshold differ in few elements.  The universe of shingle
hashes is partitioned into more segments than there can be differences, so at least one segment
holds the same shingles in both sets.  Each document is indexed by the contents of its segments, and
links between documents that share an entry are joined into components.

Pairs within a group of near copies would grow with its square, so of each entry's documents one is compared
with the others first: the one whose entries have most holders, which is the least edited.  That joins nearly
all of a group.  Only documents that are then still in different components are compared further.

Empty segments can't be indexed.  A few segments of each size band therefore also index their
contents with one shingle deleted, which finds pairs that differ by one shingle there and so counts
for two segments.  A document whose segments still don't add up is indexed by its first shingles
as well, one more than it may lack in a partner, in an order that puts common ones last.  How far back the
first shared one stands bounds how many can follow it in both.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from talentlake.session import materialize

from .components import connected_components
from .word_hashes import find_words, hash_runs, mix, separator_table, small_batches

#: Words are runs of anything but ASCII white space.
IN_WORD = separator_table(np.array([b for b in range(128) if b != 32 and not 9 <= b <= 13]))
SHINGLE = 5
#: Sets link when 100 * intersection >= THRESHOLD * union.
THRESHOLD = 75
#: Share of documents sampled for common shingles, the number of them that must hold one, and how many
#: shingles at most, the most common ones, are sent to all tasks.  What counts as common is a fixed number of
#: documents, so the documents that share an entry without being alike don't grow with the corpus.
SAMPLE_SHARE, MIN_HOLDERS, MOST_COMMON = 0.1, 6, 2_000_000
#: Index entries that a task packs at once.
PACKED_ENTRIES = 4_000_000
#: Up to so many pairs, the ids to compare are broadcast to the scan of the texts.
BROADCAST_PAIRS = 1_000_000
_SEGMENT_SALT, _BAND_SALT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = find_words(texts, IN_WORD)
    counts = np.bincount(words.rows, minlength=len(texts))
    at, hashes = hash_runs(words, size)
    edges = np.searchsorted(words.rows[at], np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    for length in range(1, size):
        if (counts == length).any():
            at, hashes = hash_runs(words, length)
            for row, value in zip(words.rows[at].tolist(), hashes):
                if counts[row] == length:
                    sets[row] = np.array([value])
    return sets


@lru_cache(maxsize=None)
def band_start(band: int) -> int:
    """Smallest set size of a band; sets that link are in the same band or in neighbours."""
    return -(-100**band // THRESHOLD**band)


def band_of(size: int) -> int:
    band = int(math.log(size) / math.log(100 / THRESHOLD))
    while band_start(band + 1) <= size:
        band += 1
    while band_start(band) > size:
        band -= 1
    return band


def most_differences(a: int, b: int) -> int:
    """Most elements in which linked sets of these sizes can differ."""
    return (100 - THRESHOLD) * (a + b) // (100 + THRESHOLD)


@lru_cache(maxsize=None)
def allocation(band: int) -> tuple[int, int]:
    """Segments, and how many of them index one-deletion neighbourhoods too, for a band's pairs.

    The cheapest split that covers a typical set: more segments are empty when there are many, and
    each neighbourhood costs as many entries as its segment has shingles.
    """
    size = band_start(band + 1) - 1
    needed = most_differences(size, 100 * size // THRESHOLD) + 1
    best = (math.inf, needed, 0)
    for segments in range(needed, 2 * needed + 8):
        load = size / segments
        filled = segments * (1 - math.exp(-load))
        margin = 2 * math.sqrt(segments * math.exp(-load) * (1 - math.exp(-load)))
        twice = 1 - (1 + load) * math.exp(-load)
        doubled = max(0, math.ceil((needed + margin - filled) / twice))
        if doubled <= segments:
            best = min(best, (segments + doubled * load, segments, doubled))
    return best[1], best[2]


def index_entries(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries under which a set is indexed; sets that link share at least one.  And for each the number of
    shingles that partners met there, but under no entry further ahead, can share.

    Shingles in ``common`` are left out of the segments.  That keeps passages which many documents
    quote from filling the index, and is exact for any choice: sets that differ in few shingles
    differ in few of the others as well.
    """
    whole, size, out = shingles, len(shingles), []
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    if len(common):
        frequent = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        shingles = shingles[~frequent]
        whole = np.concatenate([shingles, whole[frequent]])
    own = band_of(size)
    covered, mixed, rare = len(shingles) > 0, mix(shingles + _SEGMENT_SALT), len(shingles)
    for band in (own, own - 1):
        if band < 0 or not rare:
            continue
        segments, doubled = allocation(band)
        smaller = band_start(band + 1) - 1
        partner = 100 * size // THRESHOLD if band == own else smaller
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        begins = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        held = np.diff(np.r_[begins, rare])
        sums = np.add.reduceat(mixed, begins)
        salt = segment[begins] * _SEGMENT_SALT + np.full(1, band, np.uint64) * _BAND_SALT
        out.append(mix(sums + salt))
        near = np.repeat((segment[begins] < doubled) & (held > 1), held)
        out.append(mix((np.repeat(sums + salt, held) - mixed)[near]))
        weight = len(begins) + int(((segment[begins] < doubled) & (held > 1)).sum())
        covered &= weight > most_differences(size, partner)
    left = np.full(sum(map(len, out)), size, np.int32)
    if not covered:
        out.append(mix(whole[:size - -(-size * THRESHOLD // 100) + 1]))
        left = np.concatenate([left, np.arange(size, size - len(out[-1]), -1, dtype=np.int32)])
    return np.concatenate(out), left


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set; 0 for an empty one."""
    return np.array([mix(s + _BAND_SALT).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per slot of the hash range: whether an odd number of shingles fall into it.

    Each shingle that two sets don't share flips one bit, so sketches that differ in more bits than
    linked sets may differ in shingles rule a link out.  There are about two slots to a shingle.
    """
    slots = 1 << max(6, (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    bits = np.bincount((shingles >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """A lower bound for the elements in which two sketched sets differ."""
    left, right = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(right) > len(left):  # neighbouring slots merge
        bits = np.unpackbits(right)
        right = np.packbits(bits[::2] ^ bits[1::2])
    return int(np.bitwise_count(left ^ right).sum())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, 1):
            sets = shingle_sets(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(_set_keys(sets)),
                 pa.array([parity_sketch(s) for s in sets], pa.binary())], ["id", "n_shingles", "set_key", "sketch"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, 0):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(part.column(0))]).view(np.int64))],
                ["shingle"])


def common_shingles(texts: DataFrame, share: float = SAMPLE_SHARE) -> np.ndarray:
    """Shingles that several of a sample of the documents hold, sorted.

    They only steer the index's cost: any choice gives the same links.
    """
    counts = texts.sample(fraction=share, seed=1).mapInArrow(_shingle_rows, "shingle long").groupBy("shingle").count()
    found = counts.where(F.col("count") >= MIN_HOLDERS).orderBy(F.desc("count")).limit(MOST_COMMON).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _planes(numbers: np.ndarray) -> bytes:
    """Sorted numbers as their first bytes, their second bytes and so on, which compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _index(common: np.ndarray, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries of all documents, packed by part of the index: one row per part and stretch of input."""

    def pack(entries: list[np.ndarray], left: list[np.ndarray], keys: list[int], sizes: list[int]) -> pa.RecordBatch:
        every, rest = np.concatenate(entries), np.concatenate(left)
        refs = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(e) for e in entries])
        order = np.argsort(every)
        every, refs, rest = every[order], refs[order], rest[order]
        names, counts = np.array(keys, np.int64), np.array(sizes, np.int32)
        edges = np.searchsorted((every >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        rows = []
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                used, local = np.unique(refs[a:b], return_inverse=True)
                # Most entries leave the whole set, so what is missing is mostly zeros.
                missing = counts[refs[a:b]] - rest[a:b]
                rows.append((part, _planes(every[a:b]), local.astype(np.uint16).tobytes(), missing.tobytes(),
                             names[used].tobytes(), counts[used].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))],
            ["part", "entries", "refs", "missing", "set_keys", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, left, keys, sizes, held, seen = [], [], [], [], 0, set()
        for batch in batches:
            for part in small_batches(batch, 0):
                sets = shingle_sets(part.column(0))
                for key, shingles in zip(_set_keys(sets).tolist(), sets):
                    if not len(shingles) or (key, len(shingles)) in seen:
                        continue
                    seen.add((key, len(shingles)))
                    keys.append(key)
                    sizes.append(len(shingles))
                    for target, found in zip((entries, left), index_entries(shingles, common)):
                        target.append(found)
                    held += len(entries[-1])
                    if held >= PACKED_ENTRIES or len(keys) == 1 << 16:
                        yield pack(entries, left, keys, sizes)
                        entries, left, keys, sizes, held, seen = [], [], [], [], 0, set()
        if keys:
            yield pack(entries, left, keys, sizes)
    return run


def _share_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries that several sets have: one row per entry and set, with the number of such sets."""
    columns = [[np.zeros(0, kind)] for kind in (np.uint64, np.int64, np.int32, np.int32)]
    for batch in batches:
        for entries, refs, missing, names, sizes in zip(*(batch.column(i).to_pylist() for i in range(1, 6))):
            refs = np.frombuffer(refs, np.uint16)
            size = np.frombuffer(sizes, np.int32)[refs]
            for column, values in zip(columns, (_from_planes(entries), np.frombuffer(names, np.int64)[refs], size,
                                                size - np.frombuffer(missing, np.int32))):
                column.append(values)
    entry = np.concatenate(columns[0])
    order = np.argsort(entry, kind="stable")
    entry = entry[order]
    same = entry[1:] == entry[:-1]
    shared = np.zeros(len(entry), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order, entry = order[shared], entry[shared]
    key, size, left = (np.concatenate(column)[order] for column in columns[1:])
    # A set indexed by several tasks, or twice under one entry, counts once, with what leaves most.
    order = np.lexsort((-left, size, key, entry))
    entry, key, size, left = entry[order], key[order], size[order], left[order]
    fresh = np.ones(len(entry), bool)
    fresh[1:] = (entry[1:] != entry[:-1]) | (key[1:] != key[:-1]) | (size[1:] != size[:-1])
    entry, key, size, left = entry[fresh], key[fresh], size[fresh], left[fresh]
    _, at, counts = np.unique(entry, return_inverse=True, return_counts=True)
    several = counts[at] > 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(c[several]) for c in (entry.view(np.int64), key, size, left, counts[at])],
        ["entry", "set_key", "n_shingles", "left", "holders"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, 1):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())],
                ["id", "shingles"])


@F.arrow_udf(BooleanType())
def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        if len(a) > len(b):
            a, b = b, a
        both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        out.append(100 * both >= THRESHOLD * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


@F.arrow_udf(BooleanType())
def _may_link(size: pa.Array, sketch: pa.Array, other_size: pa.Array, other_sketch: pa.Array) -> pa.Array:
    return pa.array([THRESHOLD * max(m, n) <= 100 * min(m, n) and fewest_differences(a, b) <= most_differences(m, n)
                     for m, a, n, b in zip(*(c.to_pylist() for c in (size, sketch, other_size, other_sketch)))], pa.bool_())


def _verify(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame | None:
    """The pairs of ids whose whole sets meet the threshold, None if there are none."""
    pairs = materialize(pairs.distinct().join(sketches.toDF("a", "m", "s"), "a").join(sketches.toDF("b", "n", "t"), "b")
                        .where(_may_link("m", "s", "n", "t")).select("a", "b"))
    count = pairs.count()
    if not count:
        return None
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if count <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    sets = materialize(texts.join(wanted, "id").select("id", "text").mapInArrow(
        _whole_sets, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary"))
    links = materialize(pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                        .where(_alike("left", "right")).select("a", "b"))
    return None if links.isEmpty() else links


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles`` (size of the document's set) and ``component_id`` of each document.

    ``component_id`` is the smallest id that links lead to, the document's own included.  Documents
    with null, empty or blank texts have no shingles and no links; equal texts always link.  Ids are
    integers without nulls.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = materialize(texts.mapInArrow(_describe, f"id {kind}, n_shingles long, set_key long, sketch binary"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filled = texts.where(F.col("text").isNotNull()).select("text")
    shared = materialize(filled.mapInArrow(_index(common_shingles(filled), parts),
                                "part int, entries binary, refs binary, missing binary, set_keys binary, sizes binary")
              .repartitionById(parts, F.col("part"))
              .mapInArrow(_share_entries, "entry long, set_key long, n_shingles int, left int, holders long"))

    # Equal sets are linked by their first document, which alone is compared with others.
    same = ["set_key", "n_shingles"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = described.where("n_shingles > 0").join(classes, same).where("id != first").select("id", "first")
    weights = shared.groupBy(*same).agg(F.sum("holders").alias("weight"))
    first = materialize(classes.join(weights, same).withColumnRenamed("first", "id"))
    sketches = materialize(described.join(first.select("id"), "id").select("id", "n_shingles", "sketch"))
    held = materialize(shared.drop("holders").join(first, same).select("entry", "id", "n_shingles", "left", "weight"))

    # All documents under an entry beside its leader.
    leaders = held.groupBy("entry").agg(F.max(F.struct("weight", "id", "n_shingles", "left")).alias("best")).select(
        "entry", F.col("best.id").alias("other"), F.col("best.n_shingles").alias("other_n"), F.col("best.left").alias("other_left"))
    led = materialize(held.drop("weight").join(leaders, "entry"))

    def pairs(rows: DataFrame) -> DataFrame:
        """The rows' pairs that can share enough shingles."""
        return rows.where(f"{100 + THRESHOLD} * least(left, other_left) >= {THRESHOLD} * (n_shingles + other_n)").select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))

    links = _verify(pairs(led.where("id != other")), sketches, texts)
    component = spark.createDataFrame([], f"u {kind}, v {kind}") if links is None else connected_components(links)

    def placed(rows: DataFrame, name: str, alias: str) -> DataFrame:
        return rows.join(component.toDF(name, "_c"), name, "left").withColumn(alias, F.coalesce("_c", name)).drop("_c")

    # Documents outside their leader's component meet all others under the entry that aren't in theirs.
    members = materialize(placed(placed(led, "id", "c"), "other", "leader_c").select(
        "entry", "id", "n_shingles", "left", "c", "leader_c"))
    outside = materialize(members.where("c != leader_c"))
    inside = members.join(outside.select("entry").distinct(), "entry").toDF(
        "entry", "other", "other_n", "other_left", "other_c", "other_leader_c")
    apart = outside.join(inside, "entry").where("c != other_c and (other_c = leader_c or id < other)")
    more = _verify(pairs(apart), sketches, texts)
    if more is not None:
        component = connected_components(more if links is None else links.union(more))

    component = component.toDF("first", "c")
    return (described.join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))
            .join(component, "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("c", "first").alias("component_id")))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without near copies: of each component, the document with the smallest id stays."""
    groups = similar_documents(documents, id_column, text)
    dropped = materialize(groups.where(F.col("component_id") != F.col(id_column)).select(id_column))
    if dropped.count() <= BROADCAST_PAIRS:
        dropped = F.broadcast(dropped)
    return documents.join(dropped, id_column, "left_anti")
