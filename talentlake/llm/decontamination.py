"""Find benchmark passages in training documents and remove them.

The benchmark's windows of consecutive words are hashed into a sorted table that every task gets.
Documents are scanned window by window; a window whose hash is in the table is compared word by
word before it counts.  The table's size is bounded: a larger benchmark is cut into blocks, and
the documents are scanned once for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from talentlake.session import materialize

from .word_hashes import Words, find_words, hash_runs, separator_table, small_batches

#: Words are runs of digits, letters and non-ASCII characters.
IN_WORD = separator_table(np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
WINDOW = 10
#: Characters of benchmark text that one table is built from.
BLOCK_CHARS = 2_000_000

HITS = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("item_ids", ArrayType(StringType())),
    StructField("runs", ArrayType(StructType([StructField("first", LongType()), StructField("last", LongType())]))),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))])


@dataclass
class WindowTable:
    """Windows of benchmark items by length: sorted hashes, and the items and words behind each."""

    hashes: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[tuple[int, int], dict[bytes, set[str]]] = field(default_factory=dict)

    def matches(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each verified window in ``words``."""
        for length, known in self.hashes.items():
            at, hashes = hash_runs(words, length)
            slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = np.flatnonzero(known[slot] == hashes)
            for i, value in zip(at[found].tolist(), hashes[found].tolist()):
                items = self.items[length, value].get(window_words(words, i, length))
                if items is not None:
                    yield i, length, items


def window_words(words: Words, at: int, length: int) -> bytes:
    return b" ".join(words.data[words.starts[i]:words.ends[i]].tobytes() for i in range(at, at + length))


def build_table(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> WindowTable:
    """Table of all windows of the items; an item with fewer words than a window is one window."""
    table, hashes = WindowTable(), defaultdict(set)
    for start in range(0, len(items), 10_000):
        part = items[start:start + 10_000]
        words = find_words(pa.array([text for _, text in part], pa.large_string()), IN_WORD)
        sizes = np.bincount(words.rows, minlength=len(part))
        for length in {min(int(n), window) for n in sizes if n}:
            at, values = hash_runs(words, length)
            for i, value in zip(at.tolist(), values.tolist()):
                row = words.rows[i]
                if min(sizes[row], window) == length:
                    hashes[length].add(value)
                    names = table.items.setdefault((length, value), {}).setdefault(window_words(words, i, length), set())
                    if part[row][0] is not None:
                        names.add(part[row][0])
    table.hashes = {length: np.array(sorted(values), np.uint64) for length, values in hashes.items()}
    return table


def _char_spans(words: Words, runs: list[tuple[int, int]], first_word: int, first_byte: int) -> list[dict[str, int]]:
    """Code points at which runs of words begin and end, counted from the text's start."""
    spans, chars, seen = [], 0, first_byte
    for run in runs:
        edges = []
        for byte in (int(words.starts[first_word + run[0]]), int(words.ends[first_word + run[1]])):
            chars += int(np.count_nonzero((words.data[seen:byte] & 0xC0) != 0x80))
            seen = byte
            edges.append(chars)
        spans.append({"start": edges[0], "end": edges[1]})
    return spans


def scan_texts(texts: pa.Array, table: WindowTable, earlier: list[dict | None]) -> list[dict]:
    """Words, words inside benchmark windows, items and stretches of each text, added to ``earlier``."""
    words = find_words(texts, IN_WORD)
    counts = np.bincount(words.rows, minlength=len(texts))
    firsts = np.cumsum(np.r_[0, counts])
    marks = np.zeros(len(words.rows) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for row, found in enumerate(earlier):
        if found is not None:
            items[row] |= set(found["item_ids"])
            for run in found["runs"]:
                marks[firsts[row] + run["first"]] += 1
                marks[firsts[row] + run["last"] + 1] -= 1
    for at, length, names in table.matches(words):
        marks[at] += 1
        marks[at + length] -= 1
        items[int(words.rows[at])] |= names
    hit = np.cumsum(marks[:-1]) > 0
    begins = np.cumsum(np.r_[0, pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)])
    out = []
    for row in range(len(texts)):
        at = np.flatnonzero(hit[firsts[row]:firsts[row + 1]])
        cuts = np.flatnonzero(np.diff(at) > 1)
        runs = list(zip(at[np.r_[0, cuts + 1]].tolist(), at[np.r_[cuts, -1]].tolist())) if len(at) else []
        out.append({"n_words": int(counts[row]), "n_hit": len(at), "item_ids": sorted(items.get(row, ())),
                    "runs": [{"first": a, "last": b} for a, b in runs],
                    "spans": _char_spans(words, runs, int(firsts[row]), int(begins[row]))})
    return out


def _scanner(table: WindowTable) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])
        rows = [row for part in small_batches(batch, 0)
                for row in scan_texts(part.column(0), table, part.column(1).to_pylist())]
        return pa.array(rows, to_arrow_type(HITS))
    return scan


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in groups of at most ``limit`` characters, read one partition at a time."""
    block, chars = [], 0
    for name, words in benchmark.select(F.col(item).cast("string"), F.col(text)).where(
            F.col(text).isNotNull()).toLocalIterator():
        if block and chars + len(words) > limit:
            yield block
            block, chars = [], 0
        block.append((name, words))
        chars += len(words)
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       benchmark_text: str = "text", window: int = WINDOW, result: str = "contamination",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with a struct column ``result``.

    Its fields: ``n_words``; ``n_hit``, words inside any occurrence of a benchmark window;
    ``item_ids`` of the items concerned, as sorted text; ``runs`` of hit words, first and last; and
    ``spans`` of hit text in code points, end exclusive.  Null and empty texts have no words.  Items
    without words match nothing, and items without an id mark words but aren't listed.  A column
    already named ``result`` is replaced.
    """
    documents = documents.withColumn(result, F.lit(None).cast(HITS))
    blocks = _blocks(benchmark, item, benchmark_text, block_chars)
    block = next(blocks)
    while block is not None:
        documents = documents.withColumn(result, _scanner(build_table(block, window))(F.col(text), F.col(result)))
        block = next(blocks, None)
        if block is not None:
            documents = materialize(documents)
    return documents


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", unit: str = "document",
                        **options: object) -> DataFrame:
    """``documents`` without benchmark passages, with the same columns.

    ``unit="document"`` drops every document that holds a passage; ``unit="span"`` keeps it and cuts
    the passages out.
    """
    mark = "_contamination"
    found = find_contamination(documents, benchmark, text=text, result=mark, **options)
    if unit == "document":
        return found.where(F.col(f"{mark}.n_hit") == 0).select(*documents.columns)
    spans, edges = F.col(f"{mark}.spans"), F.col(text)
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(edges).cast("long")))
    clean = F.array_join(F.zip_with(begins, stops, lambda a, b: F.substring(
        edges, (a + 1).cast("int"), (b - a).cast("int"))), "")
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(edges)).select(*documents.columns)
