"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Tables are stored as ``<root>/<name>.parquet``: ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlake.llm import (jaccard_join, license_rules, line_dedup, packing, page_text, personal_data, phrase_index,
                             phrase_mining, quality_rules, repeated_passages, url_rules, warc_archives)
from quarterlake.llm.url_rules import HostRule
from quarterlake.sources.tables import read_table


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens: one row per piece, with its checksum."""
    return packing.pack_documents(read_table(spark, root, "documents"), keep_ids=False).drop("ids")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per document, the fixed minimum rules and the verdict of the adaptive thresholds."""
    return quality_rules.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word sets are linked by a similarity of 0.9 or more."""
    return jaccard_join.near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=90)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words inside 13-word passages of benchmark items, and which items those are."""
    found = phrase_index.find_test_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        phrase_index.is_contaminated().alias("contaminated"))


def lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many were dropped as repeats, and a checksum of the text that stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
                       F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"))


#: Verdicts on parts of the web that are decided by hand.
HOST_RULES = [HostRule("block", "net", "/"), HostRule("allow", "example.net", "/en/"),
              HostRule("block", "example.com", "/de/"), HostRule("allow", "org", "/fr/")]


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or reproduces, with the sentences that say so."""
    return license_rules.find_licenses(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives: size and digest of its payload, and what it repeats."""
    records = warc_archives.archive_round_trip(read_table(spark, root, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by written rules or ones mined from the labelled pages."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels")
    labelled = pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return url_rules.judge_urls(pages, labelled, HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of strict personal-data spans per document, their checksum, and all spans found."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    is_kind = lambda kind: lambda x: x["kind"] == kind
    counts = [F.size(F.filter("base_spans", is_kind(k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrase_mining.collocations(read_table(spark, root, "documents"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to passages of 50 bytes or more in earlier ones, and a checksum of what stays."""
    return repeated_passages.without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
