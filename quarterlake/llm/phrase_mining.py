"""Phrases whose words occur together far more often than apart.

Frequent phrases are found by partitioning. The texts are mined in shards, each in memory
and completely, with the support lowered in proportion to the shard: a phrase that is
frequent in all texts together is frequent in at least one shard. The phrases found
anywhere are then counted exactly in all texts.

The more shards there are, the lower their support, until every phrase of a shard passes.
So that the work stays in proportion to the input, words and pairs of words are counted
in all texts first, and shards are mined only where every pair is frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarterlake.llm.words import hash_words, mix
from quarterlake.session import new_run_dir

LONGEST = 5
#: Bytes that end a phrase, and all that end a word.
PHRASE_END = np.zeros(256, dtype=bool)
PHRASE_END[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
WORD_BYTES = ~PHRASE_END
WORD_BYTES[[0x20, 0x09]] = False

# Phrases to be counted are marked in a bitmap of fixed size (16 MB), however many there are.
# Marks that collide only add phrases to be counted.
_BITS = 1 << 27
_SHARD_BYTES = 32 << 20
_PART_BYTES = 4 << 20
_SLICE = 1 << 16


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[str, pa.LargeStringArray]]:
    """(language, texts), together about ``shard_bytes`` at a time."""
    held, size = [], 0
    def by_language() -> Iterator[tuple[str, pa.LargeStringArray]]:
        table = pa.Table.from_batches(held)
        held.clear()
        columns = {lang: pa.concat_arrays(table["text"].filter(pc.equal(table["lang"], lang)).cast(pa.large_string()).chunks)
                   for lang in pc.unique(table["lang"]).to_pylist()}
        del table
        pa.default_memory_pool().release_unused()
        while columns:
            yield columns.popitem()
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        del batch  # while a shard is mined, only its languages' texts are held
        if size >= shard_bytes:
            yield from by_language()
            size = 0
    if size:
        yield from by_language()


def _parts(texts: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    """Runs of whole texts of about ``_PART_BYTES``."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PART_BYTES, "right")) - 1)
        yield texts.slice(row, last - row)
        row = last


def _slices(size: int) -> Iterator[slice]:
    """Parts of long arrays, so that what is computed in between stays small."""
    return (slice(low, low + _SLICE) for low in range(0, size, _SLICE))


class _Text:
    """The words of a shard's texts, and the phrases that begin at each."""

    def __init__(self, texts: pa.LargeStringArray):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        # Words are a byte apart or in different texts. Room that stays unused takes no memory.
        most, n = int(offsets[-1] - offsets[0] + len(texts) + 1) // 2, 0
        self.hashes, self.sizes = np.empty(most, dtype=np.uint64), np.empty(most, dtype=np.int32)
        self.starts = np.empty(most, dtype=np.int32 if len(data) < 1 << 31 else np.int64)
        #: How many words follow each word in its piece, at most LONGEST.
        self.following = np.empty(most, dtype=np.uint8)
        for block in hash_words(texts, WORD_BYTES, block_bytes=1 << 18):
            rows = offsets[block.first_row:block.first_row + len(block.bounds)]
            cut = PHRASE_END[data[rows[0]:rows[-1]]]
            begins = rows[:-1] - rows[0]
            cut[begins[begins < len(cut)]] = True
            piece = np.cumsum(cut, dtype=np.int32)[block.starts - rows[0]]
            last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)[:len(piece)])
            after = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece))
            new = slice(n, n + len(piece))
            self.hashes[new] = block.hashes
            self.starts[new] = block.starts
            self.sizes[new] = block.ends - block.starts
            self.following[new] = np.minimum(after, LONGEST)
            n = new.stop
        self.hashes, self.starts, self.sizes, self.following = self.hashes[:n], self.starts[:n], self.sizes[:n], self.following[:n]
        self.data = texts.buffers()[2]

    def phrases(self, wanted: Callable[[int, np.ndarray], np.ndarray], longest: int = LONGEST
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first words, hashes) of phrases of 1, 2, ... words that pass ``wanted(length, hashes)``.

        ``wanted`` must pass every frequent phrase. A phrase is looked at only if the two
        phrases that lack its last and its first word have passed.
        """
        at, hashes = np.arange(len(self.hashes), dtype=np.int32), self.hashes
        for length in range(1, longest + 1):
            passed = wanted(length, hashes)
            at, hashes = at[passed], hashes[passed]
            yield length, at, hashes
            if length == longest:
                break
            # Both the phrase that starts here and the one that starts a word later have passed.
            more = (at[1:] == at[:-1] + 1) & (self.following[at[:-1]] >= length)
            at, hashes = at[:-1][more], hashes[:-1][more]
            for part in _slices(len(at)):
                hashes[part] = mix(hashes[part] + self.hashes[at[part] + length] * np.uint64(2 * length + 1))

    def spell(self, first: np.ndarray, length: int) -> pa.StringArray:
        """The phrases with these first words, A-Z in lower case, words joined by one space."""
        def words(number: np.ndarray) -> pa.StringArray:
            sizes = self.sizes[number]
            ends = np.cumsum(sizes, dtype=np.int64)
            picked = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[number] - ends + sizes, sizes)
            letters = np.frombuffer(self.data, dtype=np.uint8)[picked] if len(picked) else np.zeros(0, dtype=np.uint8)
            letters = letters + np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
            offsets = np.concatenate([[0], ends]).astype(np.int64)
            return pa.LargeStringArray.from_buffers(len(number), pa.py_buffer(offsets), pa.py_buffer(letters))
        parts = [words(first + i) for i in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _in_batches(**columns: pa.Array) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns).to_batches(max_chunksize=1 << 15)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    marked = np.empty(len(hashes), dtype=bool)
    for part in _slices(len(hashes)):
        place = hashes[part] >> np.uint64(64 - 27)
        marked[part] = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
    return marked


def _distinct(texts: pa.LargeStringArray, length: int, wanted: Callable[[int, np.ndarray], np.ndarray]
              ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of phrases of ``length`` words; only hashes are held for all texts at once."""
    hashes = [found for part in _parts(texts) for size, _, found in _Text(part).phrases(wanted, length) if size == length]
    return np.unique(np.concatenate(hashes), return_counts=True)


def _by_bucket(lang: str, hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """(order, edges, columns): the order that sorts the hashes, where each bucket begins in it, and the buckets' names."""
    order = np.argsort(hashes)
    bucket = ((hashes[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
    return order, np.r_[starts, len(bucket)], {"lang": pa.repeat(lang, len(starts)), "bucket": pa.array(bucket[starts].astype(np.int32))}


def _pack(numbers: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary value for each run of numbers: all lowest bytes, then all second ones and so on, which compresses well."""
    return pa.array([numbers[low:high].view(np.uint8).reshape(-1, 8).T.tobytes() for low, high in zip(edges, edges[1:])], pa.binary())


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for x in column.to_pylist()])


def _hashed_counts(texts: DataFrame, length: int, support: int, bits: Broadcast | None, shard_bytes: int) -> DataFrame:
    """``lang``, ``hash`` and ``f`` of the frequent phrases of 1 or 2 words; of pairs, only those of marked words.

    Rows without a ``hash`` add up to the number of all phrases counted. A shard's counts
    travel packed, a row for each bucket of hashes.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted(size: int, hashes: np.ndarray) -> np.ndarray:
            return _marked(bits.value, hashes) if size < length else np.ones(len(hashes), dtype=bool)
        for lang, column in _shards(batches, shard_bytes):
            found, times = _distinct(column, length, wanted)
            order, edges, names = _by_bucket(lang, found, buckets)
            yield from _in_batches(**names, hashes=_pack(found[order], edges), times=_pack(times[order], edges))

    def add(group: pa.Table) -> pa.Table:
        hashes, times = _unpack(group["hashes"]), _unpack(group["times"]).view(np.int64)
        order = np.argsort(hashes)
        hashes, times = hashes[order], times[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        sums = np.add.reduceat(times, first)
        often = sums >= support
        return pa.table({"lang": pa.repeat(group["lang"][0], int(often.sum()) + 1), "hash": pa.array([*hashes[first[often]].view(np.int64).tolist(), None], pa.int64()),
                         "f": pa.array(np.r_[sums[often], times.sum()])})
    return (texts.mapInArrow(count, "lang string, bucket int, hashes binary, times binary")
            .groupBy("lang", "bucket").applyInArrow(add, "lang string, hash long, f long"))


def _locally_frequent(texts: DataFrame, support: int, totals: dict[str, int], bits: Broadcast, shard_bytes: int) -> DataFrame:
    """``hash`` of the longer phrases that some shard finds frequent."""
    def wanted(length: int, hashes: np.ndarray) -> np.ndarray:
        return _marked(bits.value, hashes) if length <= 2 else np.ones(len(hashes), dtype=bool)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, column in _shards(batches, shard_bytes):
            words, held = 0, {length: [] for length in range(3, LONGEST + 1)}
            for part in _parts(column):
                text = _Text(part)
                words += len(text.hashes)
                for length, _, hashes in text.phrases(wanted):
                    if length > 2:
                        held[length].append(hashes)
            # In at least one shard a frequent phrase has its full share of the support.
            least = -(-support * words // max(totals.get(lang, 1), 1))
            while held:
                found, times = np.unique(np.concatenate(held.popitem()[1]), return_counts=True)
                yield from _in_batches(hash=pa.array(found[times >= least].view(np.int64)))
    return texts.mapInArrow(mine, "hash long")


def _spelled(texts: pa.LargeStringArray, wanted: Callable[[int, np.ndarray], np.ndarray]
             ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """(hashes, phrases, counts) of the phrases of each length; only a part of the texts is taken apart at a time."""
    known = [np.zeros(0, dtype=np.uint64)] * LONGEST
    phrases, found, times = ([[] for _ in known] for _ in range(3))
    for part in _parts(texts):
        text = _Text(part)
        for k, (length, at, hashes) in enumerate(text.phrases(wanted)):
            hashes, first, count = np.unique(hashes, return_index=True, return_counts=True)
            new = ~np.isin(hashes, known[k], assume_unique=True)
            phrases[k].append(text.spell(at[first[new]], length))
            known[k] = np.concatenate([known[k], hashes[new]])
            found[k].append(hashes)
            times[k].append(count)
    for k, own in enumerate(known):
        if len(own):
            order = np.argsort(own)
            place = order[np.searchsorted(own, np.concatenate(found[k]), sorter=order)]
            sums = np.zeros(len(own), dtype=np.int64)
            np.add.at(sums, place, np.concatenate(times[k]))
            yield own, pa.concat_arrays(phrases[k]), sums


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Marks at the places that ``hash`` gives; of fixed size, so it may go through the driver."""
    place = F.shiftrightunsigned("hash", 64 - 27) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((_BITS // 32768, 4096), dtype=np.uint8)
    for part in parts:
        bits[part.bucket - 1] = np.frombuffer(part.bits, dtype=np.uint8)
    return bits.reshape(-1)


def count_phrases(docs: DataFrame, support: int = 100, shard_bytes: int = _SHARD_BYTES) -> tuple[DataFrame, dict[str, int]]:
    """(``lang``, ``phrase``, ``f``) of all phrases of 1 to 5 words with ``f`` >= ``support``, and words per language.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; phrases don't cross
    cuts. Null texts are empty, and a null ``lang`` is ``und``. Each language is counted
    apart. The counts are written to the shared folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    folder = new_run_dir(spark, "phrase_mining")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _hashed_counts(texts, 1, support, None, shard_bytes).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = {r.lang: r.n for r in words.where("hash is null").groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    bits = _bitmap(words.where("hash is not null"))
    pairs = _hashed_counts(texts, 2, support, spark.sparkContext.broadcast(bits), shard_bytes)
    bits = bits | _bitmap(pairs.where("hash is not null"))
    longer = _locally_frequent(texts, support, totals, spark.sparkContext.broadcast(bits), shard_bytes)
    marked = spark.sparkContext.broadcast(bits | _bitmap(longer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, column in _shards(batches, shard_bytes):
            for hashes, phrases, times in _spelled(column, lambda _, hashes: _marked(marked.value, hashes)):
                order, edges, names = _by_bucket(lang, hashes, buckets)
                yield from _in_batches(**names, phrases=pa.ListArray.from_arrays(edges.astype(np.int32), phrases.take(pa.array(order))),
                                       times=_pack(times[order], edges))

    def add(group: pa.Table) -> pa.Table:
        counts = pa.table({"phrase": pc.list_flatten(group["phrases"]), "f": _unpack(group["times"]).view(np.int64)})
        sums = counts.group_by("phrase", use_threads=False).aggregate([("f", "sum")])
        sums = sums.filter(pc.greater_equal(sums["f_sum"], support))
        return pa.table({"lang": pa.repeat(group["lang"][0], len(sums)), "phrase": sums["phrase"], "f": sums["f_sum"]})
    (texts.mapInArrow(count, "lang string, bucket int, phrases array<string>, times binary").groupBy("lang", "bucket")
     .applyInArrow(add, "lang string, phrase string, f long").write.parquet(f"{folder}/phrases"))
    return spark.read.parquet(f"{folder}/phrases"), totals


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, support: int = 100, top: int = 2000, shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words per language whose parts belong together most.

    A phrase of frequency ``a`` that is cut into parts of frequencies ``l`` and ``r`` scores
    floor(1000 * a * n / (l * r)), where ``n`` counts the language's words; its weakest cut
    counts, of equal ones the first. Phrases that never occur outside one longer phrase
    are left out. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``. See ``count_phrases`` for what counts as a phrase.
    """
    spark = docs.sparkSession
    counts, totals = count_phrases(docs, support, shard_bytes)
    words = counts.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    phrases = words.where("size >= 2")
    one = F.lit(1)
    cuts = phrases.withColumn("k", F.explode(F.sequence(one, F.col("size") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _part(one, F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    n = spark.createDataFrame(list(totals.items()), "lang string, n long")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # Both products fit 38 digits, and the quotient is cut, not rounded.
    cuts = cuts.join(F.broadcast(n), "lang").withColumn("over", exact("a") * 1000 * exact("n")).withColumn("under", exact("l") * exact("r"))
    weakest = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    # Every run of words inside a longer phrase, with the longer one's frequency.
    inner = phrases.where("size >= 3").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(one, F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("f").alias("within"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
