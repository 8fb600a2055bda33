"""Exact join of near-duplicate texts under the Jaccard distance of their word n-grams.

1. Texts with equal n-gram sets collapse to the one with the smallest id.
2. Pivots: an n-gram set is dealt into so many parts that two sets within the distance
   have an equal part. The smallest document with a part is the pivot of all that have it;
   each pivot and its documents form a region, and documents near several pivots are
   replicated to all their regions, so that every linked pair meets in one.
   Before any text is moved, members that differ too much from all others of the region are
   left out: small parity sketches of the sets give a lower bound on how far they differ.
3. Regions above ``REGION_BYTES`` are split by pivots of their own into Voronoi cells.
   By the triangle inequality, a partner of a document can be at most twice the allowed
   distance further from the document's pivot than from its own: documents inside that
   window are replicated to the cell. This recurs until regions are small.
   Documents within the allowed distance of a pivot are linked to it at once. Where that
   connects nearly all, or cells are no smaller than their region, as in a large group of
   near copies, only those not yet connected are compared with the region, block by block.
4. Within a region only pairs with similar distances to the pivot are compared, exactly.
   Links that cannot connect anything new are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarterlake.llm.components import smallest_reachable
from quarterlake.llm.id_marks import possible_rows, rows_without
from quarterlake.llm.words import NON_SPACE, hash_words, mix, window_hashes
from quarterlake.session import new_run_dir

REGION_BYTES = 64_000_000
_CLASS_GROWTH = 1.5
_SEED = np.uint64(0x5851F42D4C957F2D)
#: Regions with more members or bytes of sketches than this keep all members until texts are compared.
_SKETCHED_MEMBERS, _SKETCHED_BYTES = 5_000, 32_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    for block in hash_words(texts, NON_SPACE):
        for low, high in zip(block.bounds, block.bounds[1:]):
            words = block.hashes[low:high]
            yield np.unique(window_hashes(words, min(width, len(words)) or 1))


def _most_different(sizes: int, percent: int) -> int:
    """How many n-grams two linked sets of so many together can at most not share."""
    return sizes * (100 - percent) // (100 + percent)


def _size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(low, high, parts): sets of sizes low .. high - 1 that are linked have equal ones among ``parts`` parts.

    There are some parts more than the least number, so that few sets depend on empty ones.
    """
    classes, low = [], 1
    while low <= largest:
        high = max(low + 1, int(low * _CLASS_GROWTH))
        different = _most_different(2 * (high - 1), percent)
        classes.append((low, high, different + 3 + different // 25 if different else 1))
        low = high
    return classes


def part_signatures(shingles: np.ndarray, percent: int, classes: list[tuple[int, int, int]]) -> np.ndarray:
    """A hash of each part of the set, for its size class and those of its larger partners."""
    n, out = len(shingles), []
    for number, (low, high, parts) in enumerate(classes):
        if n >= high or n * 100 < low * percent or parts == 1:
            continue  # with one part, only equal sets are linked
        part = (shingles >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix(shingles[order] + _SEED), out=sums[1:])
        label = np.arange(parts, dtype=np.uint64) + np.uint64(number << 32)
        hashes = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(label))
        filled = edges[1:] > edges[:-1]
        # Parts without a difference are equal. If they outnumber this set's empty parts, a filled one is among them.
        equal = parts - _most_different(n + min(n * 100 // percent, high - 1), percent)
        out.append(hashes[filled] if equal > parts - np.count_nonzero(filled) else hashes)
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of at least as many buckets as n-grams: whether the bucket holds an odd number of them.

    Two sketches differ in at most as many bits as their sets differ in n-grams.
    """
    buckets = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(sketches: np.ndarray, width: int) -> np.ndarray:
    """The sketches as they would be with only ``width`` bytes of buckets."""
    while sketches.shape[-1] > width:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def may_have_partner(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """False for sets that are surely linked with none of the others."""
    widths = np.array([len(s) for s in sketches])
    rows = {w: np.flatnonzero(widths == w) for w in np.unique(widths)}
    tables = {w: np.frombuffer(b"".join(sketches[i] for i in r), np.uint8).reshape(-1, w) for w, r in rows.items()}
    found = np.zeros(len(sizes), dtype=bool)
    for x in range(len(sizes)):
        if found[x]:
            continue
        own = np.frombuffer(sketches[x], np.uint8)
        for width, members in rows.items():
            others = sizes[members]
            near = (100 * np.minimum(others, sizes[x]) >= percent * np.maximum(others, sizes[x])) & (members != x)
            if near.any():
                shared = min(width, widths[x])
                different = np.bitwise_count(_fold(tables[width][near], shared) ^ _fold(own, shared)).sum(axis=1, dtype=np.int64)
                partners = members[near][different <= _most_different(others[near] + sizes[x], percent)]
                found[partners] = True
                found[x] |= len(partners) > 0
    return found


#: Part hashes a task gathers before it sends them on.
_GATHERED = 1_000_000
#: Part hashes are kept to 48 bits, which take less room. Parts that collide only bring more documents together.
_PART_BITS = np.uint64((1 << 64) - (1 << 16))
_DESCRIBED = ("doc_id long, n_shingles long, set_key binary, sketch binary, bucket int, parts binary, firsts binary, many binary, "
              "others array<struct<part:long,doc_id:long>>")
_DESCRIBED_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("sketch", pa.binary()), ("bucket", pa.int32()), ("parts", pa.binary()),
    ("firsts", pa.binary()), ("many", pa.binary()), ("others", pa.list_(pa.struct([("part", pa.int64()), ("doc_id", pa.int64())])))])


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ids or sorted hashes byte by byte, all highest bytes together, which compresses well."""
    return ids.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _describe(width: int, percent: int, buckets: int):
    """Reads texts into rows of three kinds: documents, part hashes by bucket, and parts held more than once.

    Of the documents of a task that share a part, only the smallest goes to the part's
    bucket; the others wait in ``others`` until the part's pivot is known. So a part that
    very many documents share costs its bucket one entry for each task. Texts with equal
    sets are linked by their key, and one of them in a task stands for all.
    """
    def gathered(parts: list[np.ndarray], docs: list[np.ndarray]) -> pa.RecordBatch:
        parts, docs = np.concatenate(parts) & _PART_BITS, np.concatenate(docs)
        order = np.lexsort((docs, parts))
        parts, docs = parts[order], docs[order]
        first = np.r_[True, parts[1:] != parts[:-1]][:len(parts)]
        many = np.r_[~first[1:], False][first]
        others = pa.StructArray.from_arrays([pa.array(parts[~first].view(np.int64)), pa.array(docs[~first])], ["part", "doc_id"])
        parts, docs = parts[first], docs[first]
        bucket = ((parts >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        rows = [{"bucket": k, "parts": _pack_ids(parts[low:high]), "firsts": _pack_ids(docs[low:high]), "many": many[low:high].tobytes()}
                for k, (low, high) in enumerate(zip(edges, edges[1:])) if high > low]
        out = pa.RecordBatch.from_pylist(rows + [{}], _DESCRIBED_TYPES)
        lists = pa.ListArray.from_arrays(np.r_[np.zeros(len(rows) + 1), len(others)].astype(np.int32), others)
        return pa.RecordBatch.from_arrays([*out.columns[:-1], lists], schema=_DESCRIBED_TYPES)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, seen, parts, docs, held = _size_classes(percent, 1000), set(), [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                sizes, keys, sketches = [], [], []
                for doc_id, s in zip(some.column(0).to_pylist(), shingle_sets(some.column(1), width)):
                    largest_partner = len(s) * 100 // percent
                    if largest_partner >= classes[-1][1]:
                        classes = _size_classes(percent, 2 * largest_partner)
                    sizes.append(len(s))
                    sketches.append(parity_sketch(s))
                    keys.append(s.sum(dtype=np.uint64).tobytes() + mix(s + _SEED).sum(dtype=np.uint64).tobytes())
                    if doc_id is None or keys[-1] in seen:
                        continue
                    if len(seen) >= 500_000:
                        seen.clear()
                    seen.add(keys[-1])
                    parts.append(part_signatures(s, percent, classes))
                    docs.append(np.full(len(parts[-1]), doc_id, np.int64))
                    held += len(parts[-1])
                nothing = [pa.nulls(len(some), t) for t in _DESCRIBED_TYPES.types[4:]]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                                  pa.array(sketches, pa.binary()), *nothing],
                                                 schema=_DESCRIBED_TYPES)
                if held >= _GATHERED:
                    yield gathered(parts, docs)
                    parts, docs, held = [], [], 0
        if held:
            yield gathered(parts, docs)
    return describe


def _find_pivots(group: pa.Table) -> pa.Table:
    """``part``, ``region`` and ``doc_id`` for the parts of one bucket that several documents share."""
    columns = [group.column(c).to_pylist() for c in ("parts", "firsts", "many")]
    parts = np.concatenate([_unpack_ids(x).view(np.uint64) for x in columns[0]])
    docs = np.concatenate([_unpack_ids(x) for x in columns[1]])
    many = np.concatenate([np.frombuffer(x, bool) for x in columns[2]])
    order = np.lexsort((docs, parts))
    parts, docs, many = parts[order], docs[order], many[order]
    starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
    size = np.diff(np.r_[starts, len(parts)])
    shared = np.repeat((size > 1) | np.logical_or.reduceat(many, starts), size)
    region = np.repeat(docs[starts], size)
    return pa.table({"part": parts[shared].view(np.int64), "region": region[shared], "doc_id": docs[shared]})


def _overlaps(one: np.ndarray, flat: np.ndarray, bounds: np.ndarray, rows: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many n-grams each of ``rows`` shares with the set ``one``; sets are numbered n-grams."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    at = np.repeat(bounds[rows] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    marks[one] = 1
    shared = np.r_[0, np.cumsum(marks[flat[at]], dtype=np.int64)]
    marks[one] = 0
    return shared[ends] - shared[ends - sizes]


def region_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the region's documents as all its linked pairs do.

    Documents are visited component by component. Each is compared with those not yet in
    a component that have a similar size and distance to the region's pivot and share one
    of its rarest n-grams, which every partner must.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.r_[0, np.cumsum(sizes)]
    _, flat, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    marks = np.zeros(len(frequency), dtype=np.uint8)
    posted = np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")]
    first = np.r_[0, np.cumsum(frequency)]
    pivot = flat[bounds[0]:bounds[1]]
    shared = _overlaps(pivot, flat, bounds, np.arange(len(sets)), marks)
    distance = 1 - shared / (sizes[0] + sizes - shared)
    window = 1 - percent / 100 + 1e-9
    waiting, links = np.ones(len(sets), dtype=bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root] = False
        visit = [root]
        while visit:
            x = visit.pop()
            own = flat[bounds[x]:bounds[x + 1]]
            prefix = len(own) - (len(own) * percent + 99) // 100 + 1
            rare = own[np.argsort(frequency[own], kind="stable")[:prefix]]
            near = np.unique(np.concatenate([posted[first[g]:first[g + 1]] for g in rare]))
            near = near[waiting[near] & (np.abs(distance[near] - distance[x]) <= window)
                        & (100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x]))]
            if not len(near):
                continue
            shared = _overlaps(own, flat, bounds, near, marks)
            linked = near[100 * shared >= percent * (sizes[x] + sizes[near] - shared)]
            waiting[linked] = False
            visit += linked.tolist()
            links += [(int(ids[root]), int(ids[y])) for y in linked]
    return links


def _connected_pivots(pivots: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pivots belong to the largest group that links among them connect."""
    linked = np.array([[_is_linked(len(np.intersect1d(p, q, assume_unique=True)), len(p), len(q), percent) for q in pivots] for p in pivots])
    for _ in pivots:
        linked = linked @ linked
    return linked[np.argmax(linked.sum(axis=1))]


def _is_linked(shared: int, one: int, other: int, percent: int) -> bool:
    return 100 * shared >= percent * (one + other - shared)


def _split_regions(regions: DataFrame, width: int, percent: int, pivots: int, region_bytes: int,
                   folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(links to pivots, cells, blocks) of regions (region, doc_id, text).

    Cells are Voronoi cells with their windows, and may be split again. Blocks are of about
    ``region_bytes`` at most: each holds some documents that pivots did not connect and a part
    of their region, and every such pair meets in one.
    """
    spark = regions.sparkSession
    ranked = regions.groupBy("region").agg(*[F.min_by(F.struct("doc_id", "text"), F.xxhash64(F.lit(k), "doc_id")).alias(f"p{k}")
                                             for k in range(pivots)])
    chosen = ranked.select("region", F.array(*[F.col(f"p{k}.text") for k in range(pivots)]).alias("pivots"),
                           F.array(*[F.col(f"p{k}.doc_id") for k in range(pivots)]).alias("pivot_ids"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[np.ndarray], np.ndarray]] = {}
        for batch in batches:
            links, cells, waiting = [], [], []
            keys, texts, pivot_ids = batch.column(0), batch.column(3), batch.column(4)
            for row, own in enumerate(shingle_sets(batch.column(2), width)):
                key = keys[row].as_py()
                if key not in known:
                    sets = list(shingle_sets(texts[row].values, width))
                    known = {key: (sets, _connected_pivots(sets, percent))}
                sets, connected = known[key]
                shared = [len(np.intersect1d(own, p, assume_unique=True)) for p in sets]
                linked = np.array([_is_linked(k, len(own), len(p), percent) for k, p in zip(shared, sets)])
                distances = np.array([1 - k / (len(own) + len(p) - k) for k, p in zip(shared, sets)])
                ids = pivot_ids[row].as_py()
                links.append([ids[k] for k in np.flatnonzero(linked)])
                cells.append(np.flatnonzero(distances <= distances.min() + 2 * (1 - percent / 100) + 1e-9).tolist())
                waiting.append(not (linked & connected).any())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(links, pa.list_(pa.int64())), pa.array(cells, pa.list_(pa.int32())), pa.array(waiting, pa.bool_())],
                ["region", "doc_id", "text", "links", "cells", "waiting"])

    (regions.join(chosen, "region").select("region", "doc_id", "text", "pivots", "pivot_ids")
     .mapInArrow(assign, "region string, doc_id long, text string, links array<long>, cells array<int>, waiting boolean")
     .write.parquet(f"{folder}/assigned"))
    assigned = spark.read.parquet(f"{folder}/assigned")
    size = F.octet_length("text")
    in_cell = [F.sum(F.when(F.array_contains("cells", k), size)) for k in range(pivots)]
    sums = assigned.groupBy("region").agg(F.sum(size).alias("all"), F.coalesce(F.sum(F.when(F.col("waiting"), size)), F.lit(0)).alias("open"),
                                          F.greatest(*in_cell).alias("largest"))
    half = region_bytes / 2
    # One row for each large region.
    sums.select("region", ((F.col("open") <= half) | (F.col("largest") >= 0.9 * F.col("all"))).alias("dense"),
                F.ceil(F.col("open") / half).alias("n_open"), F.ceil(F.col("all") / half).alias("n_all")).write.parquet(f"{folder}/sums")
    told = assigned.join(F.broadcast(spark.read.parquet(f"{folder}/sums")), "region")
    cells = told.where("not dense").select(F.explode("cells").alias("cell"), "region", "doc_id", "text").select(
        F.concat_ws("/", "region", "cell").alias("region"), "doc_id", "text")
    own = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(n))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    name = lambda i, j: F.concat_ws("/", "region", F.concat(F.lit("b"), i.cast("string")), j.cast("string"))
    met = F.transform(numbers("n_open"), lambda i: name(i, own("n_all", 1)))
    meets = F.when(F.col("waiting"), F.transform(numbers("n_all"), lambda j: name(own("n_open", 2), j))).otherwise(F.array().cast("array<string>"))
    blocks = told.where("dense and n_open > 0").select(F.explode(F.array_union(met, meets)).alias("block"), "doc_id", "text")
    links = assigned.select(F.explode("links").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    return links, cells, blocks.withColumnRenamed("block", "region")


def _possible_members(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``members`` (region, doc_id) without those that no other of their region can be linked with."""
    spark = members.sparkSession
    # Rows that repeat an id may hold several sets; each of them counts.
    sketched = members.join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    (sketched.groupBy("region").agg(F.count("*").alias("n"), F.sum(F.octet_length("sketch")).alias("bytes"))
     .where((F.col("n") > _SKETCHED_MEMBERS) | (F.col("bytes") > _SKETCHED_BYTES)).select("region").write.parquet(f"{folder}/crowded"))
    crowded = spark.read.parquet(f"{folder}/crowded")

    def keep(table: pa.Table) -> pa.Table:
        found = may_have_partner(table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist(), percent)
        return table.select(["region", "doc_id"]).filter(pa.array(found))

    checked = sketched.join(crowded, "region", "left_anti").groupBy("region").applyInArrow(keep, "region long, doc_id long")
    return checked.distinct().union(members.join(crowded, "region", "left_semi").select("region", "doc_id"))


def near_duplicate_links(docs: DataFrame, width: int = 5, percent: int = 80, region_bytes: int = REGION_BYTES) -> tuple[DataFrame, DataFrame]:
    """(documents, links): ``doc_id``, ``n_shingles`` per row, and links (a, b) that join all near copies.

    Two texts are linked when the sets of their ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100, compared exactly. Words are divided by ASCII
    white space and compared without case of A-Z. A text of fewer words is a single n-gram;
    a null or empty text, or one without words, is linked with nothing. Documents are linked
    through chains: not every pair is listed, but no two that are connected stay apart.
    Rows without an id take no part in links; rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard_join")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.mapInArrow(_describe(width, percent, buckets), _DESCRIBED).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    sets = described.where("set_key is not null").select("doc_id", "n_shingles", "set_key")
    named = sets.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    copies = (named.select("set_key", F.col("doc_id").alias("b")).join(classes.where("a < last"), "set_key")
              .where("a < b").select("a", "b"))
    (described.where("bucket is not null").select("bucket", "parts", "firsts", "many").groupBy("bucket")
     .applyInArrow(_find_pivots, "part long, region long, doc_id long").write.parquet(f"{folder}/pivots"))
    pivots = spark.read.parquet(f"{folder}/pivots")
    others = (described.where("others is not null").select(F.inline("others"))
              .join(pivots.where("doc_id = region").select("part", "region").distinct(), "part"))
    (pivots.select("region", "doc_id").union(others.select("region", "doc_id")).distinct()
     .write.parquet(f"{folder}/regions"))
    _possible_members(spark.read.parquet(f"{folder}/regions"), described.where("doc_id is not null and n_shingles > 0"), percent,
                      folder).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    regions = (members.join(possible_rows(docs, members), "doc_id")
               .select(F.col("region").cast("string").alias("region"), "doc_id", "text"))
    # Sizes are joined apart from the texts, which would be shuffled for them.
    sized = members.join(docs.select("doc_id", F.octet_length("text").alias("bytes")), "doc_id").select(
        F.col("region").cast("string").alias("region"), "bytes")

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        found = region_links(table.column("doc_id").to_numpy(),
                             [s for c in table.column("text").chunks for s in shingle_sets(c, width)], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    near, depth = copies, 0
    while True:
        depth += 1
        sized.groupBy("region").agg(F.sum("bytes").alias("bytes")).write.parquet(f"{folder}/sizes-{depth}")
        large = spark.read.parquet(f"{folder}/sizes-{depth}").where(F.col("bytes") > region_bytes).select("region")
        small = regions if large.isEmpty() else regions.join(large, "region", "left_anti")
        near = near.union(small.groupBy("region").applyInArrow(links, "a long, b long"))
        if small is regions:
            break
        to_pivots, regions, blocks = _split_regions(regions.join(large, "region", "left_semi"), width, percent, 8, region_bytes,
                                                    f"{folder}/split-{depth}")
        near = near.union(to_pivots).union(blocks.groupBy("region").applyInArrow(links, "a long, b long"))
        sized = regions.select("region", F.octet_length("text").alias("bytes"))
    near.write.parquet(f"{folder}/links")
    return sets.select("doc_id", "n_shingles"), spark.read.parquet(f"{folder}/links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable through links, per row.

    A row without an id has no component. See ``near_duplicate_links``.
    """
    sets, links = near_duplicate_links(docs, width, percent)
    groups = smallest_reachable(links).withColumnRenamed("node", "doc_id")
    return (sets.join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents but for near copies of one with a smaller id, and rows that repeat id and text.

    Five-word n-grams, similarity of 0.8 or more. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs)
    folder = new_run_dir(docs.sparkSession, "near_copies")
    groups.where("component_id < doc_id").select("doc_id").distinct().write.parquet(folder)
    copies = docs.sparkSession.read.parquet(folder)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = rows_without(docs, copies)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
