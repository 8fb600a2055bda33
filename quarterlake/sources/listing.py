"""Stored directory-listing pages: their links, quarterly archives and the registry file.

Pages are parsed with regular expressions inside Spark, one page per row: every
``<a ...>`` tag (any case) that carries an ``href`` attribute gives one link, in
document order, with the attribute value exactly as written between its quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, also one that is never closed: links in them are not on the page.
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
# An <a> start tag; quoted attribute values may hold '>'. Possessive groups match tags of any length.
_A_TAG = r"""(?is)<a(?=[\s>/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# The href attribute of a tag: the quote character, then the value up to the same quote.
_HREF = r"""(?is)^<a(?:(?!\shref\s*=)[^>"']|"[^"]*+"|'[^']*+')*+\shref\s*=\s*(["'])(.*?)\1"""
_YEAR = r"^20\d{2}\z"
_ARCHIVE = r"^(\d)T(20\d{2})\.zip"


def links(pages: DataFrame) -> DataFrame:
    """(url, pos, href) for every link with an href, 1-based in document order."""
    tags = F.regexp_extract_all(F.regexp_replace("html", _COMMENT, ""), F.lit(_A_TAG), 0)
    with_href = F.filter(tags, lambda t: t.rlike(_HREF))
    hrefs = F.transform(with_href, lambda t: F.regexp_extract(t, _HREF, 2))
    return pages.select("url", F.posexplode(hrefs).alias("p", "href")).select(
        "url", (F.col("p") + 1).cast("int").alias("pos"), "href")


def _root(pages_links: DataFrame, root_url: str | None) -> DataFrame:
    if root_url is None:
        return pages_links.filter(F.col("url").endswith("/contabil/"))
    return pages_links.filter(F.col("url") == root_url)


def latest_quarter_archives(pages: DataFrame, root_url: str | None = None, n: int = 3,
                            years: int = 3) -> DataFrame:
    """The n newest quarterly archive links found in the ``years`` newest year folders of the root page.

    The year count and n are small bounds, so the ordered limits here are top-k
    selections over a handful of links.
    """
    all_links = links(pages)
    root = _root(all_links, root_url)
    years = (root.withColumn("year", F.regexp_replace("href", r"^/+|/+$", ""))
             .filter(F.col("year").rlike(_YEAR))
             .orderBy(F.col("year").desc()).limit(years)
             .select(F.concat(F.col("url"), F.col("year"), F.lit("/")).alias("url")))
    found = (years.join(all_links, "url")
             .filter(F.col("href").rlike(_ARCHIVE))
             .select(F.regexp_extract("href", _ARCHIVE, 2).cast("int").alias("ano"),
                     F.concat(F.regexp_extract("href", _ARCHIVE, 1), F.lit("T")).alias("trimestre"),
                     F.concat(F.col("url"), F.col("href")).alias("archive_url")))
    return found.orderBy(F.col("ano").desc(), F.col("trimestre").desc(), F.col("archive_url").asc()).limit(n)


def registry_file_link(pages: DataFrame) -> DataFrame:
    """Per page, the first link whose href contains '.csv' in any case."""
    csv = links(pages).filter(F.lower("href").contains(".csv"))
    first = csv.groupBy("url").agg(F.min_by("href", "pos").alias("href"))
    return first.select("url", "href", F.concat("url", "href").alias("csv_url"))


def new_archives(latest: DataFrame, archive_log: DataFrame) -> DataFrame:
    """Latest archive links whose name (trimestre + ano + '.zip') was never fetched."""
    named = latest.withColumn("archive_name", F.concat("trimestre", F.col("ano").cast("string"), F.lit(".zip")))
    return named.join(archive_log.select("archive_name"), "archive_name", "left_anti").select(
        "ano", "trimestre", "archive_url", "archive_name")
