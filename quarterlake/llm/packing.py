"""Packing of tokenised documents into training sequences of one length.

Best-fit decreasing: documents longer than a sequence are first cut into full ones; the
rests, longest first, each go to the open sequence with the least room that still holds
them. A segment tree over room sizes finds that sequence. What is left in badly filled
sequences is laid end to end and cut into full ones, so that hardly any padding remains.
"""

from __future__ import annotations

import os
import re
import struct
import threading
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Tokens a task holds at a time, 4 bytes each; sequences do not cross such blocks.
BLOCK_TOKENS = 6_000_000


class RoomTree:
    """Numbers of open sequences by remaining room, summed in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that some open sequence has."""
        node = self.leaves + need
        if self.count[node]:
            return need
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the items in each sequence; no item may be longer than ``capacity``."""
    tree, by_room, sequences = RoomTree(capacity), {}, []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.tightest(lengths[item])
        if room is None:
            room, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = by_room[room].pop()
            tree.change(room, -1)
        sequences[sequence].append(item)
        if room > lengths[item]:
            by_room.setdefault(room - lengths[item], []).append(sequence)
            tree.change(room - lengths[item], 1)
    return sequences


def pack_block(lengths: list[int], capacity: int, slack: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that cover every token once.

    At most one sequence has more than ``slack`` tokens of room: the others that do are
    taken apart again, laid end to end and cut anew.
    """
    full, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        full += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if length > whole:
            rests.append((doc, whole, length - whole))
    packed = [[rests[i] for i in items] for items in best_fit_decreasing([r[2] for r in rests], capacity)]
    room = [capacity - sum(p[2] for p in pieces) for pieces in packed]
    full += [pieces for pieces, left in zip(packed, room) if left <= slack]
    open_sequence, left = [], capacity
    for doc, start, length in (p for pieces, r in zip(packed, room) if r > slack for p in pieces):
        while length:
            taken = min(length, left)
            open_sequence.append((doc, start, taken))
            start, length, left = start + taken, length - taken, left - taken
            if not left:
                full.append(open_sequence)
                open_sequence, left = [], capacity
    return full + [open_sequence] if open_sequence else full


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit bytes, of words with a space before them.

    With this vocabulary no token reaches from a non-space over a space, nor from letters over
    punctuation, so a text's ids are those of its words, and a word's those of its letters and
    of the marks after them. Frequent words are remembered: once ``remembered`` words are held,
    they become the older half, and those of it that do not occur again are dropped.
    """

    #: Marks that the vocabulary keeps apart from the letters before them.
    MARKS = ".,;:!?#$%*)\"|&>"

    def __init__(self, tokenizer_file: str, remembered: int = 700_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.remembered = remembered
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, word: str) -> bytes:
        line_end, line_break, line_start = word.partition("\n")
        if line_break and line_end and not line_end[-1].isspace() and line_start and not line_start[0].isspace():
            return self[line_end] + self.encode("\n" + line_start)
        letters = word.rstrip(self.MARKS)
        marks = word[len(letters):]
        if not marks or len(marks) > 3 or not letters.isalpha():
            return self.encode(" " + word)
        if marks not in self.marks:
            self.marks[marks] = self.encode(marks)
        return self[letters] + self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._ids(word)
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        if len(word) <= 40:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not text:
            return b""
        # A space after other white space belongs with it; only spaces after a word divide.
        words = text.split(" ") if not re.search(r"\s ", text) else re.split(r"(?<=\S) ", text)
        return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


#: Seconds without a packing task after which a Python worker frees the words it remembers.
IDLE_SECONDS = 5.0


@lru_cache(maxsize=1)
def _token_bytes(tokenizer_file: str) -> TokenBytes:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return TokenBytes(tokenizer_file)


_forgetting = threading.Timer(0, _token_bytes.cache_clear)


@contextmanager
def _remembered(tokenizer_file: str) -> Iterator[TokenBytes]:
    """The worker's token ids for one task. Workers go on to serve other jobs, which need the memory."""
    global _forgetting
    _forgetting.cancel()
    try:
        yield _token_bytes(tokenizer_file)
    finally:
        _forgetting = threading.Timer(IDLE_SECONDS, _token_bytes.cache_clear)
        _forgetting.daemon = True
        _forgetting.start()


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, slack: int = 16,
                   tokenizer_file: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document's tokens are those of its whole text and ``end_id``. ``start`` counts its
    tokens before the piece, ``offset`` those before it in the sequence, ``ids`` (null
    unless ``keep_ids``) are the piece's token ids as little-endian 32-bit numbers and
    ``ids_crc32`` is their checksum. Each task packs its own rows, so nothing is shuffled;
    at most one sequence of a block of ``BLOCK_TOKENS`` tokens has more than ``slack``
    tokens of room. Sequence ids are unique, not dense.

    Null and empty texts are a single ``end_id``; null ids stay null; repeated rows are
    packed each; other columns are left out. ``tokenizer_file`` defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = end_id.to_bytes(4, "little")

    def rows(ids: list[int | None], tokens: list[bytes], sequence: int) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(8)]
        for pieces in pack_block([len(t) // 4 for t in tokens], capacity, slack):
            offset = 0
            for doc, start, length in pieces:
                piece = tokens[doc][4 * start:4 * (start + length)]
                row = (ids[doc], start, length, zlib.crc32(piece), len(tokens[doc]) // 4, sequence, offset,
                       piece if keep_ids else None)
                for column, value in zip(columns, row):
                    column.append(value)
                offset += length
            sequence += 1
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                   "sequence_id", "offset", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        with _remembered(path) as known:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids.append(doc_id)
                    tokens.append(known.of(text.as_py() or "") + end)
                    held += len(tokens[-1]) // 4
                    if held >= BLOCK_TOKENS:
                        out = rows(ids, tokens, sequence)
                        sequence = out.column(5)[-1].as_py() + 1
                        yield out
                        ids, tokens, held = [], [], 0
        if ids:
            yield rows(ids, tokens, sequence)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
