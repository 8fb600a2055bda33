"""Removal of passages that an earlier document already holds, byte by byte.

Every string of 50 bytes that also starts in a document with a smaller id is removed.
Comparing all of them would move many times the text. So each text is cut into pieces at
anchors: a piece joins the neighbouring strings whose smallest 20-byte fingerprint is the
same. Equal strings have equal anchors in any document, and only pieces whose anchor
occurs in several documents are compared:

1. Pieces that are equal to one of an earlier document are repeats as a whole.
2. Of pieces that differ around a common anchor, as at the ends of a copied passage, one
   of each kind is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quarterlake.llm.id_marks import split_rows
from quarterlake.llm.words import mix
from quarterlake.session import new_run_dir

#: Strings of so many bytes count as repeated.
LENGTH = 50
_GRAM = 20
#: A piece joins so many strings at most, which bounds its size.
_MOST = 64
#: Anchors with more kinds of pieces than this are compared in parts, spread over tasks.
_CROWD = 10_000

_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_PIECES = "doc long, place long, strings int, anchor long, body long"


def _fingerprints(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` bytes, put together from runs of 1, 2, 4, ... bytes."""
    part, size, done, length = _CODES[data], 1, None, 0
    while True:
        if width & size:
            if done is None:
                done = part
            else:
                n = len(part) - length
                done = done[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[length:]
            length += size
        if length == width:
            return mix(done)
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if size < width else values


def _pieces(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """(starts, strings, anchors, bodies) of the pieces of the texts that ``edges`` separate."""
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 4
    grams = _fingerprints(data, _GRAM)
    anchors = _smallest(grams, LENGTH - _GRAM + 1)
    text = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
    inside = text[:len(anchors)] == text[LENGTH - 1:]
    starts = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])])
    strings = np.diff(np.r_[starts, len(anchors)])
    starts, strings = starts[inside[starts]], strings[inside[starts]]
    # Longer pieces, as in periodic text, are cut.
    parts = -(-strings // _MOST)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, strings = np.repeat(starts, parts) + part * _MOST, np.minimum(np.repeat(strings, parts) - part * _MOST, _MOST)
    last = strings + LENGTH - 1 - _GRAM
    bodies = mix(strings.astype(np.uint64))
    for at in range(0, _MOST + LENGTH, _GRAM):
        bodies = mix(bodies + grams[starts + np.minimum(at, last)])
    return starts, strings, anchors[starts].view(np.int64), bodies.view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
        docs, tags = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        row = 0
        while row < len(column):
            # About a megabyte of text at a time; a longer text is a block of its own.
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 20), "right")) - 1)
            edges = offsets[row:end + 1] - offsets[row]
            starts, strings, anchors, bodies = _pieces(data[offsets[row]:offsets[end]], edges)
            of = np.searchsorted(edges, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                docs[row:end][of], (tags[row:end][of] << 36) + starts - edges[of], strings.astype(np.int32), anchors, bodies)],
                names=["doc", "place", "strings", "anchor", "body"])
            row = end


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of pieces that are to be compared, by anchor, or by string where an anchor is crowded."""
    for batch in batches:
        for doc, tag, text, pieces in zip(*(batch[c].to_pylist() for c in ("doc", "tag", "text", "pieces"))):
            rows = []
            for p in pieces:
                begin = p["start"]
                if p["crowded"]:
                    for at in range(begin, begin + p["strings"]):
                        string = text[at:at + LENGTH]
                        key = _fingerprints(np.frombuffer(string, dtype=np.uint8), LENGTH).view(np.int64)
                        rows.append((int(key[0]), doc, tag, at, string))
                else:
                    rows.append((p["anchor"], doc, tag, begin, text[begin:begin + p["strings"] + LENGTH - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["key", "doc", "tag", "begin", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings that an earlier document has; rows come by key and ascending document."""
    key, owners = None, {}
    for batch in batches:
        spans = []
        for k, doc, tag, begin, text in zip(*(batch[c].to_pylist() for c in ("key", "doc", "tag", "begin", "bytes"))):
            if k != key:
                key, owners = k, {}
            for at in range(len(text) - LENGTH + 1):
                if owners.setdefault(text[at:at + LENGTH], doc) != doc:
                    if spans and spans[-1][:2] == (doc, tag) and spans[-1][2] <= begin + at <= spans[-1][3]:
                        spans[-1] = (doc, tag, spans[-1][2], begin + at + LENGTH)
                    else:
                        spans.append((doc, tag, begin + at, begin + at + LENGTH))
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)], names=["doc", "tag", "begin", "end"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            parts, end, gone, n = [], 0, 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans or []):
                if span[0] > end or not n:
                    parts.append(text[end:span[0]])
                    end, n = span[0], n + 1
                gone += max(0, span[1] - end)
                end = max(end, span[1])
            kept.append(b"".join([*parts, text[end:]]))
            removed.append(gone)
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay.

    ``kept`` is binary, as a cut can fall inside a character. A null text is empty. Rows
    without an id count together as one document after all others, and rows that repeat an
    id as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated_passages")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The tag keeps texts apart that share an id.
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"),
                        F.pmod(F.xxhash64(text), F.lit(1 << 24)).alias("tag"), text.alias("text"))
    pieces = texts.where(F.octet_length("text") >= LENGTH).select("doc", "tag", "text").mapInArrow(_cut, _PIECES)
    by_anchor, by_body = Window.partitionBy("anchor"), Window.partitionBy("anchor", "body")
    judged = (pieces.repartition("anchor").withColumn("first", F.min("doc").over(by_body))
              .withColumn("mixed", F.min("body").over(by_anchor) < F.max("body").over(by_anchor))
              .withColumn("crowded", F.count("*").over(by_anchor) > _CROWD))
    (judged.where("first < doc OR mixed").select(
        "doc", F.shiftright("place", 36).alias("tag"), F.col("place").bitwiseAND((1 << 36) - 1).alias("start"), "strings",
        "anchor", "crowded", (F.col("first") < F.col("doc")).alias("repeated")).write.parquet(f"{folder}/pieces"))
    judged = spark.read.parquet(f"{folder}/pieces")
    repeats = judged.where("repeated").select("doc", "tag", F.col("start").alias("begin"),
                                              (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    open_ = judged.where("NOT repeated").groupBy("doc", "tag").agg(
        F.collect_list(F.struct("start", "strings", "anchor", "crowded")).alias("pieces"))
    compared = (texts.join(open_, ["doc", "tag"]).select("doc", "tag", "text", "pieces")
                .mapInArrow(_take, "key long, doc long, tag long, begin long, bytes binary")
                .repartition("key").sortWithinPartitions("key", "doc", "begin")
                .mapInArrow(_compare, "doc long, tag long, begin long, end long"))
    (repeats.union(compared).groupBy("doc", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
     .write.parquet(f"{folder}/spans"))
    spans = spark.read.parquet(f"{folder}/spans")
    # Texts that lose nothing need not travel.
    losing, whole = split_rows(texts.withColumnsRenamed({"doc_id": "given", "doc": "doc_id"}),
                               spans.select(F.col("doc").alias("doc_id")))
    losing = losing.join(spans.withColumnRenamed("doc", "doc_id"), ["doc_id", "tag"], "left")
    return losing.unionByName(whole, allowMissingColumns=True).select(
        F.col("given").alias("doc_id"), "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
