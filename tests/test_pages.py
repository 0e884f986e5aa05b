"""Corpus building from playlist and song pages, on small built pages."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from genrekit.functions.html import PAGES_AT_ONCE, element_text, element_text_of, playlist_links, table_rows_of
from genrekit.functions.slices import in_slices
from genrekit.plans import crawl as C

ROW = '<tr><td><span class="txt"><a href="{href}"><b title="{title}">{title}</b></a></span></td></tr>'


def _list_page(*rows):
    return "<html><body><table><tbody>" + "".join(
        ROW.format(title=t, href=h) for t, h in rows) + "</tbody></table></body></html>"


def _song(body):
    return f'<html><body><div id="lyric-content">{body}</div></body></html>'


def _tables(spark):
    t0 = dt.datetime(2025, 3, 1)
    sources = spark.createDataFrame(
        [(0, "pop", ["/l1", "/l2"], t0), (1, "old", ["/l3"], t0)],
        "source_group bigint, label string, urls array<string>, added_at timestamp",
    )
    playlists = spark.createDataFrame(
        [
            (1, "/l1", t0, _list_page(("A", "/s1"), ("B", "/s2"))),
            (2, "/l2", t0, _list_page(("A", "/s3"), ("C", "/missing"))),
            (3, "/l3", t0, _list_page(("A", "/s3"))),
        ],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    songs = spark.createDataFrame(
        [
            (10, "/s1", t0, 200, _song("by:x<br>y &amp; z")),
            (11, "/s2", t0, 200, _song("a<div>b</div>c")),
            (12, "/s3", t0, 200, _song("moon")),
            # A later failed fetch and an older successful one do not replace the current one.
            (13, "/s3", t0 + dt.timedelta(days=1), 503, None),
            (14, "/s3", None, 200, _song("stale")),
        ],
        "page_id bigint, url string, fetched_at timestamp, http_status int, html string",
    )
    return sources, playlists, songs


def test_build_corpus_from_pages(spark):
    sources, playlists, songs = _tables(spark)
    rows = C.build_corpus(sources, playlists, songs, "").select("label", "n", "text").collect()
    assert sorted(map(tuple, rows)) == [("old", 0, "moon"), ("pop", 0, "xy & z"), ("pop", 1, "abc")]


def test_missing_pages_and_dedup(spark):
    sources, playlists, songs = _tables(spark)
    links = C.crawl_links(sources, playlists, "")
    missing = C.missing_song_pages(links, songs).select("label", "title", "reason").collect()
    assert [tuple(r) for r in missing] == [("pop", "C", "no_page")]
    dedup = {(r["label"], r["title"]): (r["url"], r["n_links"])
             for r in C.dedup_titles(sources, playlists, "").collect()}
    assert dedup == {("pop", "A"): ("/s1", 2), ("pop", "B"): ("/s2", 1),
                     ("pop", "C"): ("/missing", 1), ("old", "A"): ("/s3", 1)}


def test_latest_fetch_prefers_dated_then_page_id(spark):
    _, _, songs = _tables(spark)
    latest = {r["url"]: (r["page_id"], r["n_fetches"])
              for r in C.latest_song_pages(songs).collect()}
    assert latest == {"/s1": (10, 1), "/s2": (11, 1), "/s3": (12, 3)}


def test_table_rows_edge_cases():
    html = (
        "<script>var s='<tbody><tr><td>x</td></tr></tbody>';</script><!-- <tbody> -->"
        "<table><tbody>"
        '<tr><td><span class="txt"><a href="/s?id=1&amp;from=list"><b title="A &amp; B">A</b></a></span></td></tr>'
        '<tr><td class="ad">advert</td></tr>'
        '<tr><td><span class="x txt"><b title="Q &quot;q&quot;"></b><a href="/s?id=2">q</a></span></td></tr>'
        "</tbody></table><table><tbody>"
        '<tr><td><span class="txt"><a href="/later"><b title="L">L</b></a></span></td></tr>'
        "</tbody></table>"
    )
    assert table_rows_of(html) == [(0, "A & B", "/s?id=1&from=list"), (2, 'Q "q"', "/s?id=2")]
    assert table_rows_of("<html><body>404</body></html>") == []
    assert table_rows_of(None) == []


def test_element_text_edge_cases():
    page = (
        "<script>var t='<div id=\"lyric-content\">fake</div>';</script>"
        '<div id="lyric-content" class="bd">a<br>b<br/>\nc &lt;3&#39; x&nbsp;y<div class="crl">'
        '<a href="#">more</a></div></div><div>after</div>'
    )
    assert element_text_of(page) == "ab\nc <3' x\xa0ymore"
    assert element_text_of('<div id="lyric-content">open <b>bold') == "open bold"
    assert element_text_of("<div>none</div>") is None
    assert element_text_of(None) is None


def test_element_text_column(spark):
    df = spark.createDataFrame([(1, _song("x<br>y")), (2, None)], "page_id bigint, html string")
    got = {r["page_id"]: r["t"] for r in df.select("page_id", C.lyric_text(F.col("html")).alias("t")).collect()}
    assert got == {1: "xy", 2: None}


def test_large_batches_of_pages_are_parsed_in_slices(spark):
    n = 2 * PAGES_AT_ONCE + 3
    pages = spark.createDataFrame(
        [(i, _list_page((f"T{i}", f"/s{i}")), _song(f"x{i}")) for i in range(n)] + [(n, None, None)],
        "page_id long, html string, song string").coalesce(1)
    links = playlist_links(pages).collect()
    assert sorted(map(tuple, links)) == [(i, 0, f"T{i}", f"/s{i}") for i in range(n)]
    texts = pages.select("page_id", element_text(F.col("song")).alias("text")).collect()
    assert sorted(map(tuple, texts)) == [(i, f"x{i}" if i < n else None) for i in range(n + 1)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n))})
    assert [len(part) for part in in_slices(batch, PAGES_AT_ONCE)] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 3]
