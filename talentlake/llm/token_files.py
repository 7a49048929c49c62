"""Token files: every document's ids one after another, with a compact index of where each begins.

A file holds a run of documents in id order: a header, their ids and the boundaries between them, both
Elias-Fano coded, and the token ids in 16 or 32 bits.  Elias-Fano stores n rising numbers below u in
about 2 + log2(u / n) bits each; a sampled select directory finds any of them without decoding the
rest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC = b"TLTOK2\0\0"
#: Magic, documents, first document id, tokens, bytes per token.
HEADER = struct.Struct("<8sQqQQ")
#: Low bits of a number, then bytes of all low and of all high parts.
INDEX = struct.Struct("<QQQ")
#: Every so many boundaries, the directory notes where one is.
SAMPLED = 256
#: Tokens after which a task starts its next file.
FILE_TOKENS = 64_000_000
#: Stretches of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


@dataclass
class EliasFano:
    """Rising numbers: low bits packed, high parts as gaps between ones, and a select directory."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values, size = values.astype(np.int64), len(values)
        low_bits = max(0, (int(values[-1]) // size).bit_length() - 1) if size else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(size)
        high = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        high[ones] = 1
        return cls(size, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        begin = first * self.low_bits
        bits = np.unpackbits(self.low[begin // 8:-(-last * self.low_bits // 8)], bitorder="little")[begin % 8:]
        rows = bits[:(last - first) * self.low_bits].reshape(-1, self.low_bits).astype(np.int64)
        return rows @ (np.int64(1) << np.arange(self.low_bits))

    def select(self, first: int, last: int) -> np.ndarray:
        """The numbers from place ``first`` up to ``last``, found from the nearest noted positions."""
        if first == last:
            return np.zeros(0, np.int64)
        at, after = int(self.directory[first // SAMPLED]), -(-last // SAMPLED)
        stop = int(self.directory[after]) if after < len(self.directory) else 8 * len(self.high)
        bits = np.unpackbits(self.high[at // 8:-(-stop // 8)], bitorder="little")[at % 8:]
        ones = at + np.flatnonzero(bits)[first % SAMPLED:][:last - first]
        return ((ones - np.arange(first, last)) << self.low_bits) + self._low(first, last)


class TextEncoder:
    """Ids of stretches of text as packed bytes, remembered once the tokenizer has made them.

    Texts are cut before white space, and before punctuation that follows a Latin letter or a digit.  The tokenizer
    always starts a new word there, so the ids equal those of the whole text.  New stretches are encoded many at a
    time, and their ids are told apart by the bytes that each id stands for.
    """

    _latin = r"0-9A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
    _marks = r"!-/:-@\[-`{-~"
    _part = re.compile(rf"\s*(?:[{_latin}]+(?![^\s{_marks}])|\S+)|\s+")

    def __init__(self, path: str):
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token is written with one character for each byte.
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Special tokens must not be cut, and four control characters are white space to Python alone.
        self._uncut = [*"\x1c\x1d\x1e\x1f", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)

    def _learn(self, parts: list[str]) -> None:
        """Remember parts that begin with white space and end with something else, so none runs into the next."""
        ids = self._ids("".join(parts))
        ends = np.cumsum([len(part.encode()) for part in parts])
        cuts = (np.searchsorted(np.cumsum(self.bytes[ids]), ends) + 1) * ids.itemsize
        data, begin = ids.tobytes(), 0
        for part, end in zip(parts, cuts.tolist()):
            self.known[part] = data[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [None if any(mark in text for mark in self._uncut) else self._part.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*filter(None, parts)).difference(self.known)
        apart = [part for part in new if part[0].isspace() and not part[-1].isspace()]
        for at in range(0, len(apart), 5000):
            self._learn(apart[at:at + 5000])
        for part in new.difference(apart):
            self.known[part] = self._ids(part).tobytes()
        return [self._ids(text).tobytes() if own is None else b"".join(map(self.known.__getitem__, own))
                for text, own in zip(texts, parts)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_file(doc_ids: np.ndarray, ends: np.ndarray, ids: bytes, width: int) -> bytes:
    """A file's content: document i holds the tokens from the end of the one before to ``ends[i]``."""
    content = [HEADER.pack(MAGIC, len(doc_ids), int(doc_ids[0]), len(ids) // width, width)]
    for index in (EliasFano.encode(doc_ids - doc_ids[0]), EliasFano.encode(ends)):
        content += [INDEX.pack(index.low_bits, len(index.low), len(index.high)), index.low.tobytes(), index.high.tobytes(),
                    index.directory.astype("<u4").tobytes()]
    return b"".join((*content, ids))


def unpack_file(data: bytes | memoryview) -> tuple[int, EliasFano, EliasFano, np.ndarray]:
    """First document id, distances of all ids from it, boundaries and token ids of a file, without copying them."""
    magic, documents, first_id, tokens, width = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at, indexes = HEADER.size, []
    for _ in range(2):
        low_bits, *sizes = INDEX.unpack_from(data, at)
        at += INDEX.size
        parts = []
        for kind, count in (("u1", sizes[0]), ("u1", sizes[1]), ("<u4", -(-documents // SAMPLED))):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        indexes.append(EliasFano(documents, low_bits, *parts))
    return first_id, *indexes, np.frombuffer(data, f"<u{width}", tokens, at)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0,
                      text: str = "text", id_column: str = "doc_id", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts into files under ``folder``; one row per file: name, first id, documents, tokens.

    Documents are dealt out by ranges of ids, so the files in order of their first id hold them
    all in ascending order.  Each ends with ``end_id``; null and empty texts consist of it alone.
    ``folder`` is a new path or URI that all executors reach.  A file appears under its name once it
    is complete, and a repeated task writes the same names again.
    """
    path = tokenizer_path or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(path), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        end, names, ids, sizes, held, files = np.array([end_id], encoder.type).tobytes(), [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal names, ids, sizes, held, files
            name = f"part-{part:06d}-{files:04d}.tokens"
            draft = f"{root}/_{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(pack_file(np.array(names, np.int64), np.cumsum(sizes), b"".join(ids), encoder.type.itemsize))
            store.move(draft, f"{root}/{name}")
            row = pa.RecordBatch.from_pydict({"name": [name], "first_id": [names[0]], "documents": [len(names)], "tokens": [held]})
            names, ids, sizes, held, files = [], [], [], 0, files + 1
            return row

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = batch.slice(at, 500)
                found = [tokens + end for tokens in encoder.encode([t or "" for t in own.column(1).to_pylist()])]
                names += own.column(0).to_pylist()
                ids += found
                sizes += [len(tokens) // encoder.type.itemsize for tokens in found]
                held += sum(sizes[-len(found):])
                if held >= file_tokens:
                    yield flush()
        if names:
            yield flush()

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(write, "name string, first_id long, documents long, tokens long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before) and ``ids`` (packed 32-bit integers).

    ``files`` is what :func:`write_token_files` returned, one row per file; its running sum gives
    each file's place in the whole sequence.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(f"{root}/{name}") as data:
                    first_id, names, boundaries, tokens = unpack_file(data.read_buffer())
                begin = 0
                for at in range(0, names.size, 4 * SAMPLED):
                    own = at, min(at + 4 * SAMPLED, names.size)
                    ends = boundaries.select(*own)
                    starts = np.r_[begin, ends[:-1]]
                    begin = ends[-1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first_id + names.select(*own)), pa.array(starts + before),
                         pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())],
                        ["doc_id", "start", "ids"])

    before = F.coalesce(F.sum("tokens").over(Window.orderBy("first_id", "name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = max(1, files.count())
    return (files.select("name", before.alias("before")).repartition(parts, "name")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
