"""Removal of lines that earlier documents already hold.

The lines seen so far are kept as sorted runs of line hashes on levels, as a
log-structured store keeps its keys. Documents arrive in batches of ascending ids. A
batch is merge-joined with the runs to find lines that are already known, and the lines
it is first to hold become a run of their own on level 0. Before a batch reads the runs, levels
that have collected ``fanout`` of them are merged into one run of the next level, so that the
number of runs a batch reads grows only with the logarithm of the number of batches.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarterlake.llm.id_marks import split_rows
from quarterlake.session import new_run_dir


_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    key = F.btrim(line, F.lit(_SPACE))
    return F.when(F.length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))


def _line_hash(line: Column, min_chars: int) -> Column:
    """The key's MD5 in hex, or null for lines too short to be compared."""
    key = line_key(line)
    return F.when(F.length(key) >= min_chars, F.md5(key))


def _keep_lines(min_chars: int):
    """Function of (lines, hashes of lost lines) that gives the lines that stay."""
    @F.arrow_udf("array<string>")
    def keep(lines: pa.Array, lost: pa.Array) -> pa.Array:
        kept = []
        for own, gone in zip(lines, lost):
            gone = set(gone.as_py())
            keys = ((line, line.strip(_SPACE).translate(_TO_LOWER)) for line in own.as_py())
            kept.append([line for line, key in keys if len(key) < min_chars or hashlib.md5(key.encode()).digest() not in gone])
        return pa.array(kept, pa.list_(pa.string()))
    return keep


@dataclass
class LineRuns:
    """Runs of (line, owner): hashes of known lines and the document that keeps each."""
    spark: SparkSession
    folder: str
    fanout: int = 2
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions("line").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def known(self) -> DataFrame:
        """All runs together, merged where a level is full; a line is in one run only."""
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.fanout:
                full, self.levels[level] = self.levels[level], []
                self._write(self.spark.read.parquet(*full).repartition("line"), level + 1)
            level += 1
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "line binary, owner long")
        return self.spark.read.parquet(*paths)

    def add(self, run: DataFrame) -> None:
        """Add a batch's new lines."""
        self._write(run, 0)


def id_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut the documents into about equal batches of ascending ids, null ids last."""
    doc_id = F.col("doc_id")
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    edges = [None, *(int(c) for c in cuts), None]
    ranges = []
    for low, high in zip(edges, edges[1:]):
        at_least = F.lit(True) if low is None else doc_id > low
        below = F.lit(True) if high is None else doc_id <= high
        inside = at_least & below
        ranges.append(inside | doc_id.isNull() if high is None else inside & doc_id.isNotNull())
    return ranges


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4,
                        runs: LineRuns | None = None) -> DataFrame:
    """Documents with ``lines`` and ``kept_lines``: all their lines, and those that stay.

    A line of at least ``min_chars`` code points (compared without white space at its
    ends and without case) stays only in the document with the smallest id that holds it,
    there as often as it occurs. Shorter lines always stay. ``runs`` carries the known
    lines over from earlier calls, whose documents must have smaller ids.

    Null or empty texts are one empty line. Rows without an id count together as one
    document after all others. Rows that repeat an id are one document. Other columns pass
    through, but for ones named ``lines`` or ``kept_lines``, which are replaced.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line_dedup")
    runs = runs or LineRuns(spark, folder)
    lines_of = lambda text: F.split(F.coalesce(text, F.lit("")), "\n")
    last = (1 << 63) - 1
    results = []
    for number, inside in enumerate(id_ranges(docs, batches)):
        batch = docs.where(inside)
        # Spark finds distinct strings by hashing, but compares binary values pair by pair.
        held = (batch.select(F.coalesce("doc_id", F.lit(last)).alias("doc"),
                             F.explode(F.array_distinct(F.transform(lines_of("text"), lambda x: _line_hash(x, min_chars)))).alias("line"))
                .where("line is not null").withColumn("line", F.unhex("line")))
        found = held.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("final")).join(runs.known(), "line", "left")
        decided = f"{folder}/owners-{number}"
        (found.select("line", F.coalesce("owner", "first").alias("owner"), F.col("owner").isNull().alias("new"),
                      (F.col("owner").isNotNull() | (F.col("first") < F.col("final"))).alias("repeated"))
         .write.parquet(decided))
        owners = spark.read.parquet(decided)
        runs.add(owners.where("new").select("line", "owner"))
        # Only lines that some document loses travel back to the documents.
        lost_lines = f"{folder}/lost-{number}"
        (held.join(owners.where("repeated").select("line", "owner"), "line").where("doc <> owner")
         .groupBy("doc").agg(F.collect_set("line").alias("lost")).write.parquet(lost_lines))
        lost = spark.read.parquet(lost_lines)
        # As one column, the document's own columns cannot clash with the ones used here.
        rows = batch.select(F.coalesce("doc_id", F.lit(last)).alias("doc_id"), F.struct("*").alias("document"))
        losing, whole = split_rows(rows, lost.select(F.col("doc").alias("doc_id")))
        # Texts are cut into lines after the join, so that each is shuffled once.
        losing = losing.join(lost, F.col("doc_id") == F.col("doc"), "left").withColumn("lines", lines_of("document.text"))
        whole = whole.withColumn("lines", lines_of("document.text"))
        results.append(whole.select("document", "lines", F.col("lines").alias("kept_lines")))
        results.append(losing.select("document", "lines", _keep_lines(min_chars)("lines", F.coalesce("lost", F.array())).alias("kept_lines")))
    own = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("lines", "kept_lines")]
    return reduce(DataFrame.union, results).select(*own, "lines", "kept_lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same documents with repeated lines taken out of ``text`` and ``n_chars`` set anew.

    A null text stays null. See ``drop_repeated_lines``.
    """
    given = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    text = F.when(F.col("text").isNotNull(), F.array_join("kept_lines", "\n"))
    kept = drop_repeated_lines(given).withColumn("text", text)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[(new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns])
