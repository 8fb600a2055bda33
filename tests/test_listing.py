"""Listing-page links and archive discovery on small pages made up for the test."""

from quarterlake.sources import listing

ROOT = "https://example.test/contabil/"
PAGES = [
    (ROOT, '<a href="../">up</a><A HREF="2024/">2024</A> <a class="x" href="2025/">2025</a>'
           "<a href='2023/'>2023</a><a name=top>no href</a><abbr href=\"x\">no</abbr>"
           '<a href="/2022/">2022</a><a href="2025/">again</a><a data-href="nope" href="2018_old/">old</a>'),
    (ROOT + "2025/", '<a href="1T2025.zip">1</a><a href="2T2025.zip">2</a><a href="2t2025.zip">bad</a>'
                     '<a href="3T2025.zip?x=1">3</a>'),
    (ROOT + "2024/", '<a href="4T2024.zip">4</a><a href="3T2024.zip">3</a><a href="1T2024_ret.zip">r</a>'),
    ("https://example.test/cad/", '<a href="a.txt">t</a><a href="Cad.CSV">c</a><a href="b.csv">b</a>'),
    ("https://example.test/empty/", "<p>nothing</p>"),
]


def _pages(spark):
    return spark.createDataFrame(PAGES, "url string, html string")


def test_links_in_document_order(spark):
    got = [(r.pos, r.href) for r in listing.links(_pages(spark)).filter(f"url = '{ROOT}'").orderBy("pos").collect()]
    assert got == [(1, "../"), (2, "2024/"), (3, "2025/"), (4, "2023/"), (5, "/2022/"), (6, "2025/"),
                   (7, "2018_old/")]
    assert listing.links(_pages(spark)).filter("url like '%empty%'").count() == 0


def test_latest_quarter_archives(spark):
    got = [tuple(r) for r in listing.latest_quarter_archives(_pages(spark), ROOT).collect()]
    # Years 2025 (linked twice) and 2024 are the three greatest; 2025's links count twice.
    assert got == [(2025, "3T", ROOT + "2025/3T2025.zip?x=1"), (2025, "3T", ROOT + "2025/3T2025.zip?x=1"),
                   (2025, "2T", ROOT + "2025/2T2025.zip")]


def test_registry_link_and_new_archives(spark):
    link = listing.registry_file_link(_pages(spark)).collect()
    assert [(r.url, r.href, r.csv_url) for r in link] == [
        ("https://example.test/cad/", "Cad.CSV", "https://example.test/cad/Cad.CSV")]
    latest = listing.latest_quarter_archives(_pages(spark), ROOT, n=6)
    log = spark.createDataFrame([("2T2025.zip",), ("2T2025.zip",), ("4t2024.zip",)], "archive_name string")
    names = sorted(r.archive_name for r in listing.new_archives(latest, log).collect())
    # Years 2025, 2025, 2024: six 2025 links outrank 2024's; 2T2025 was fetched before.
    assert names == ["1T2025.zip", "1T2025.zip", "3T2025.zip", "3T2025.zip"]
