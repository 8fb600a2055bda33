"""Jobs over the stored listing pages and the log of fetched archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlake.sources import listing, tables


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.LISTING_PAGES)


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    return listing.links(_pages(spark, root))


def latest_quarter_archives(spark: SparkSession, root: str) -> DataFrame:
    return listing.latest_quarter_archives(_pages(spark, root))


def registry_file_link(spark: SparkSession, root: str) -> DataFrame:
    return listing.registry_file_link(_pages(spark, root))


def new_archives(spark: SparkSession, root: str) -> DataFrame:
    return listing.new_archives(listing.latest_quarter_archives(_pages(spark, root)),
                                tables.read_table(spark, root, tables.ARCHIVE_LOG))
