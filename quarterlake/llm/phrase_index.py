"""A positional inverted index over a corpus, and searches for phrases of a test set in it.

The index is cut by documents: each segment holds the sorted terms of about
``SEGMENT_WORDS`` words and, term by term, the positions where they stand. A search visits
every segment. It starts from the rarest term of each phrase, shifts that term's positions
to where the phrase would start, and keeps the starts that the lists of the other terms
confirm, rarest first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarterlake.llm.id_marks import rows_without
from quarterlake.llm.words import ALPHANUMERIC, hash_words
from quarterlake.session import new_run_dir

SEGMENT_WORDS = 1_000_000
#: Bytes of test texts that are sent to the executors at once; larger test sets take several rounds.
ROUND_BYTES = 4_000_000
_SEGMENT = "segment string, doc_ids binary, no_id binary, first_words binary, terms binary, firsts binary, positions binary"


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the whole texts of ``docs`` (doc_id, text) and write the index to ``path``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, without case.
    A null or empty text has no words; null and repeated ids are kept as they are.
    """
    def segment(ids: list, counts: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        terms = np.concatenate(words) if words else np.zeros(0, np.uint64)
        order = np.argsort(terms, kind="stable").astype(np.int32)
        terms = terms[order]
        firsts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, np.int64)
        doc_ids = pa.concat_arrays(ids)
        blobs = [doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False),
                 np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32), terms[firsts],
                 np.r_[firsts, len(terms)].astype(np.int32), order]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex])] + [pa.array([b.tobytes()], pa.binary()) for b in blobs],
            ["segment", "doc_ids", "no_id", "first_words", "terms", "firsts", "positions"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, words, held = [], [], [], 0
        for batch in batches:
            for block in hash_words(batch.column(1), ALPHANUMERIC):
                ids.append(batch.column(0).slice(block.first_row, len(block.bounds) - 1))
                counts.append(np.diff(block.bounds))
                words.append(block.hashes)
                held += len(block.hashes)
                if held >= SEGMENT_WORDS:
                    yield segment(ids, counts, words)
                    ids, counts, words, held = [], [], [], 0
        if ids:
            yield segment(ids, counts, words)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    columns.mapInArrow(index, _SEGMENT).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _phrases(items: list[tuple[int, str | None]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases of ``width`` words of the items as (item, length, words); shorter items are one phrase."""
    owners, lengths, rows = [], [], []
    for block in hash_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC):
        for row, (low, high) in enumerate(zip(block.bounds, block.bounds[1:]), block.first_row):
            words = block.hashes[low:high]
            for start in range(max(len(words) - width + 1, min(len(words), 1))):
                phrase = words[start:start + width]
                owners.append(items[row][0])
                lengths.append(len(phrase))
                rows.append(np.pad(phrase, (0, width - len(phrase))))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width), np.uint64)
    return np.array(owners, np.int64), np.array(lengths), np.stack(rows)


def _find(terms: np.ndarray, firsts: np.ndarray, positions: np.ndarray, first_words: np.ndarray,
          lengths: np.ndarray, words: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start) of every occurrence in a segment, within one document each."""
    empty = np.zeros(0, np.int64)
    if not len(terms) or not len(words):
        return empty, empty
    used = np.arange(words.shape[1]) < lengths[:, None]
    rank = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    there = ((terms[rank] == words) | ~used).all(axis=1)
    phrases = np.flatnonzero(there)
    rank, used, size = rank[phrases], used[phrases], lengths[phrases]
    counts = np.where(used, np.diff(firsts)[rank], np.iinfo(np.int64).max)
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    rows = np.arange(len(phrases))
    # Every position of the rarest term proposes a start; the phrase's first word is exact,
    # later ones may stand up to ``slop`` words further on.
    rarest = by_rarity[:, 0] if len(rows) else np.zeros(0, np.int64)
    proposals = counts[rows, rarest]
    which = np.repeat(rows, proposals)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(proposals) - proposals, proposals)
    start = positions[np.repeat(firsts[rank[rows, rarest]], proposals) + inside].astype(np.int64) - rarest[which]
    if slop:
        shifts = np.arange(slop + 1)
        which, start = np.repeat(which, slop + 1), (start[:, None] - shifts).ravel()
        which, start = np.unique(np.stack([which, start]), axis=1)
    keep = start >= 0
    which, start = which[keep], start[keep]
    # Positions are sorted within a term, so (term, position) pairs are sorted over all.
    span = int(first_words[-1]) + words.shape[1] + slop + 1
    keys = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(firsts)) * span + positions
    end = start.copy()
    for k in range(words.shape[1]):
        column = by_rarity[which, k]
        live = used[which, column]
        wanted = rank[which, column].astype(np.int64) * span + start + column
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        gap = keys[at] - wanted
        found = ~live | ((gap >= 0) & (gap <= np.where(column > 0, slop, 0)))
        end = np.where(live, np.maximum(end, start + column + gap), end)
        which, start, end = which[found], start[found], end[found]
    same_doc = np.searchsorted(first_words, start, "right") == np.searchsorted(first_words, end, "right")
    return phrases[which[same_doc]], start[same_doc], end[same_doc] + 1


def search(index: DataFrame, items: DataFrame, width: int = 13, slop: int = 0) -> DataFrame:
    """Per indexed document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings).

    Every run of ``width`` consecutive words of an item (item_id, text) is looked up; an
    item with fewer words is looked up whole, one without words never occurs. ``n_hit``
    counts the document's words inside any occurrence, ``item_ids`` lists the items with
    one. With ``slop``, each word of a phrase after its first may stand up to so many words
    beyond its exact place. Items without an id or text are left out.

    Items are sent to the executors in rounds of about ``ROUND_BYTES``, however many there are.
    """
    spark = index.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    rounds = int(total // ROUND_BYTES) + 1
    result = None
    for number in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number)
        phrases = spark.sparkContext.broadcast(_phrases([tuple(r) for r in part.collect()], width))

        def look_up(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            owners, lengths, words = phrases.value
            for batch in batches:
                for number_in_batch in range(len(batch)):
                    row = batch.slice(number_in_batch, 1).to_pylist()[0]
                    read = lambda name, kind: np.frombuffer(row[name], dtype=kind)
                    first_words = read("first_words", np.int32)
                    which, start, end = (_find(read("terms", np.uint64), read("firsts", np.int32).astype(np.int64),
                                               read("positions", np.int32), first_words, lengths, words, slop)
                                         if len(first_words) > 1 and first_words[-1] else (np.zeros(0, np.int64),) * 3)
                    docs = np.searchsorted(first_words, start, "right") - 1
                    order = np.lexsort((start, docs))
                    docs, start, end, which = docs[order], start[order], end[order], which[order]
                    n = len(first_words) - 1
                    edges = np.searchsorted(docs, np.arange(n + 1))
                    begins = start - first_words[docs]
                    ends = end - first_words[docs]
                    spans = pa.ListArray.from_arrays(
                        edges.astype(np.int32), pa.StructArray.from_arrays(
                            [pa.array(begins, pa.int64()), pa.array(ends, pa.int64()),
                             pa.array(owners[which], pa.int64())], ["begin", "end", "item"]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * n), pa.array(np.arange(n), pa.int64()),
                         pa.array(read("doc_ids", np.int64), mask=read("no_id", bool)),
                         pa.array(np.diff(first_words), pa.int64()), spans],
                        ["segment", "row", "doc_id", "n_words", "hits"])

        found = index.mapInArrow(look_up, "segment string, row long, doc_id long, n_words long, "
                                          "hits array<struct<begin:long,end:long,item:long>>")
        result = found if result is None else result.union(found)
    if rounds > 1:
        result = (result.groupBy("segment", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                                       F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")))
    # Hits are in order of their begin: each adds the words past the furthest end so far.
    covered = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda acc, x: F.struct(
                              (acc["n"] + F.greatest(x["end"] - F.greatest(x["begin"], acc["end"]), F.lit(0))).alias("n"),
                              F.greatest(acc["end"], x["end"]).alias("end")), lambda acc: acc["n"])
    return result.select("doc_id", "n_words", covered.alias("n_hit"),
                         F.array_sort(F.array_distinct(F.transform("hits", lambda x: x["item"].cast("string")))).alias("item_ids"))


def is_contaminated():
    """At least a twentieth of a document's words come from test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def find_test_passages(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """Index ``docs`` in the shared folder and search it for the items; see ``search``."""
    index = build_index(docs, new_run_dir(docs.sparkSession, "phrase_index"))
    return search(index, items, width)


def without_test_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that are not contaminated; rows without an id cannot be named and stay."""
    folder = new_run_dir(docs.sparkSession, "contaminated")
    find_test_passages(docs, items).where(is_contaminated()).select("doc_id").distinct().write.parquet(folder)
    return rows_without(docs, docs.sparkSession.read.parquet(folder))
