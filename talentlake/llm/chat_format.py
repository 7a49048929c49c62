"""Chat transcripts as token sequences with a loss mask.

Each role and text is encoded on its own and the template's marks are spliced in as reserved ids,
so no text can produce a mark, and a text's tokens never depend on its neighbours.  Control strings
that occur inside a text are escaped as well, which keeps the decoded transcript unambiguous.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks of the template; their ids follow the vocabulary's last id in this order.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Control strings that are escaped in texts: the template's own and those of common chat formats.
CONTROLS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>", "<|startoftext|>")
#: A control string with any number of backslashes after its first character.
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+(?={re.escape(c[1:])})" for c in CONTROLS))
#: How texts are split into words before the vocabulary's merges apply.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters handed to the tokenizer at once, or more until a new word begins.
LONGEST = 20_000
#: The tokenizer always begins a word at a space that a non-space follows.  White space in a row that would
#: exceed its stack is cut as well.
_CUT = re.compile(r" (?=\S)|\s{100000}")


def escape(text: str) -> str:
    """Add one backslash after the first character of every control string."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens={mark: first + i for i, mark in enumerate(MARKS)})


def _encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``, the same as from one call of the tokenizer.

    Only white space of more than 100,000 characters in a row, which one call may not take, is encoded in parts.
    """
    ids, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, at + LONGEST)
        stop = len(text) if cut is None else cut.end() if len(cut[0]) > 1 else cut.start()
        ids += tokenizer.encode_ordinary(text[at:stop])
        at = stop
    return ids


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def format_conversations(turns: DataFrame, ranks_path: str | None = None, conversation: str = "conv_id",
                         order: str = "turn", role: str = "role", text: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` of its first token in the conversation,
    ``token_ids``, and ``loss_mask``, true on the tokens of the trained role's text.

    Rows in order of ``position`` make up the conversation's sequence, so a conversation of any
    length is formatted without holding it whole.  Null roles and texts count as empty.  Turns
    with equal or null numbers are ordered by role and text, nulls first, and repeated rows stay.
    """
    path = ranks_path or default_ranks()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        turn, body, end = (tokenizer.encode_single_token(mark) for mark in MARKS)
        last, position = None, 0
        for batch in batches:
            ids, masks, starts = [], [], []
            for conv, who, said in zip(*(batch.column(i).to_pylist() for i in range(3))):
                head = [turn, *_encode(tokenizer, escape(who or "")), body]
                said = _encode(tokenizer, escape(said or ""))
                edges = np.cumsum([len(head), len(said), 1])
                mask = np.zeros(edges[-1], bool)
                mask[edges[0]:edges[1]] = who == trained_role
                if conv != last:
                    last, position = conv, 0
                starts.append(position)
                position += len(mask)
                ids.append([*head, *said, end])
                masks.append(mask)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(masks, pa.list_(pa.bool_()))], ["conv_id", "position", "token_ids", "loss_mask"])

    kind = turns.schema[conversation].dataType.simpleString()
    return (turns.select(F.col(conversation).alias("c"), F.col(role).alias("r"), F.col(text).alias("x"),
                         F.col(order).alias("t"))
            .repartition("c").sortWithinPartitions("c", "t", "r", "x").select("c", "r", "x")
            .mapInArrow(assemble, f"conv_id {kind}, position long, token_ids array<int>, loss_mask array<boolean>"))


def conversation_digests(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Read formatted turns back: per conversation its turns, text under the loss mask, and length.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_sha256`` the unescaped
    text under the mask; ``formatted_chars`` counts the transcript with its marks and escapes.
    """
    path = ranks_path or default_ranks()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        body = tokenizer.encode_single_token(TEXT)
        done: list[tuple] = []
        conv = turns = loss = None
        counts = [0, 0, 0]

        def close() -> None:
            if turns is not None:
                done.append((conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)

        for batch in batches:
            for key, ids, mask in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if turns is None or key != conv:
                    close()
                    conv, counts, turns, loss = key, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                split = ids.index(body)
                role = unescape(tokenizer.decode(ids[1:split]))
                text = unescape(tokenizer.decode(ids[split + 1:-1]))
                trained = unescape(tokenizer.decode([i for i, m in zip(ids, mask) if m]))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(tokenizer.decode(ids))]
            if done:
                yield batch_of(done)
                done = []
        close()
        if done:
            yield batch_of(done)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "token_ids", "loss_mask")
            .mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
