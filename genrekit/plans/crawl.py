"""From genre start playlists and stored page fetches to a labelled, numbered lyric corpus.

The flow mirrors a crawl, but over tables of fetched pages instead of a browser:

    sources -> ordered seed URLs -> latest playlist fetch -> rows of its first tbody
            -> (label, title, song URL), first per title within a label
            -> latest successful song fetch -> lyric element text -> credits cut off
            -> numbered per label by title

"Latest" always means the greatest ``fetched_at`` (null lowest), then the greatest
``page_id``; only the chosen pages are parsed, and only for URLs that are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrekit.functions.html import element_text, playlist_links
from genrekit.functions.text import strip_credits
from genrekit.operators.ordering import materialize
from genrekit.operators.labels import number_in_label

LYRIC_TAG = "div"
LYRIC_ID = "lyric-content"


def lyric_element(html: Column) -> Column:
    """Text of the page's lyric element (null without one)."""
    return element_text(html, LYRIC_TAG, LYRIC_ID)


def lyric_text(html: Column) -> Column:
    """The lyric with its credit lines cut off: what follows the last ASCII colon."""
    return strip_credits(lyric_element(html))


def seed_expand(sources: DataFrame) -> DataFrame:
    """``(source_group, source_pos, label, url)``, one row per list element, URL as stored."""
    return sources.select(
        "source_group", "label", F.posexplode("urls").alias("source_pos", "url")
    ).select(
        "source_group", F.col("source_pos").cast("int").alias("source_pos"), "label", "url"
    )


def latest_fetch(pages: DataFrame, usable: Column | None = None) -> DataFrame:
    """``(url, page_id, fetched_at, n_fetches)``: the current usable fetch of every URL.

    ``n_fetches`` counts all rows of the URL, unusable ones included; URLs without a usable
    fetch are left out. One aggregation of fixed-width values, combined map-side, so a URL
    holding a large share of the rows costs no more than any other.
    """
    cond = usable if usable is not None else F.lit(True)
    best = F.max(F.when(cond, F.struct("fetched_at", "page_id")))
    return (
        pages.groupBy("url")
        .agg(F.count("*").alias("n_fetches"), best.alias("_best"))
        .where(F.col("_best").isNotNull())
        .select("url", "_best.page_id", "_best.fetched_at", "n_fetches")
    )


def ok_status() -> Column:
    return F.col("http_status") == 200


def latest_song_pages(song_pages: DataFrame) -> DataFrame:
    return latest_fetch(song_pages, ok_status())


def link_extract(playlist_pages: DataFrame) -> DataFrame:
    """``(page_id, row_pos, title, href)`` for every kept row of every playlist page."""
    return playlist_links(playlist_pages)


def link_absolutize(links: DataFrame, site_prefix: str) -> DataFrame:
    """Absolute URL by plain concatenation of the site prefix and ``href``."""
    return links.withColumn("url", F.concat(F.lit(site_prefix), F.col("href")))


def expanded_links(sources: DataFrame, playlist_pages: DataFrame, site_prefix: str) -> DataFrame:
    """Every link of every seed's latest playlist fetch, before deduplication:
    ``(label, title, url, source_group, source_pos, row_pos)``."""
    seeds = seed_expand(sources)
    latest = latest_fetch(playlist_pages).join(
        seeds.select("url").distinct(), "url", "left_semi"
    ).select(F.col("url").alias("page_url"), "page_id")
    needed = playlist_pages.select("page_id", "html").join(latest, "page_id")
    links = link_absolutize(playlist_links(needed), site_prefix).join(latest, "page_id")
    return links.join(seeds.withColumnRenamed("url", "page_url"), "page_url").select(
        "label", "title", "url", "source_group", "source_pos", "row_pos"
    )


def _first_per_title(links: DataFrame) -> DataFrame:
    first = F.min(F.struct("source_group", "source_pos", "row_pos", "url"))
    return links.groupBy("label", "title").agg(
        first.alias("_first"), F.count("*").alias("n_links")
    )


def crawl_links(sources: DataFrame, playlist_pages: DataFrame, site_prefix: str) -> DataFrame:
    """First link per exact title within each label, by source order then row position."""
    return _first_per_title(expanded_links(sources, playlist_pages, site_prefix)).select(
        "label", "title", "_first.url", "_first.source_group", "_first.source_pos",
        "_first.row_pos",
    )


def dedup_titles(sources: DataFrame, playlist_pages: DataFrame, site_prefix: str) -> DataFrame:
    """``(label, title, url, n_links)``: first URL per title and how many links had it."""
    return _first_per_title(expanded_links(sources, playlist_pages, site_prefix)).select(
        "label", "title", "_first.url", "n_links"
    )


def page_lookup(links: DataFrame, song_pages: DataFrame) -> DataFrame:
    """Every link with the ``page_id`` of its current successful fetch (null if none)."""
    latest = latest_song_pages(song_pages).select("url", "page_id")
    return links.join(latest, "url", "left").select(*links.columns, "page_id")


def song_texts(song_pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``(url, page_id, raw, text)`` of the current successful fetch of each URL.

    ``raw`` is the lyric element's text (null without one) and ``text`` that text after the
    last ASCII colon. With ``urls``, only those URLs are looked up and parsed.
    """
    latest = latest_song_pages(song_pages).select("url", "page_id")
    if urls is not None:
        latest = latest.join(urls.select("url").distinct(), "url", "left_semi")
    pages = song_pages.select("page_id", "html").join(latest, "page_id")
    return pages.select("url", "page_id", lyric_element(F.col("html")).alias("raw")).withColumn(
        "text", strip_credits(F.col("raw"))
    )


def corpus_rows(links: DataFrame, song_pages: DataFrame) -> DataFrame:
    """``(label, title, url, text)`` for links whose current page has a lyric element."""
    texts = song_texts(song_pages, links).where(F.col("raw").isNotNull())
    return links.select("label", "title", "url").join(texts.select("url", "text"), "url")


def build_corpus(sources: DataFrame, playlist_pages: DataFrame, song_pages: DataFrame,
                 site_prefix: str) -> DataFrame:
    """``(label, n, title, url, text)``: the deduplicated corpus, numbered per label by title."""
    links = materialize(crawl_links(sources, playlist_pages, site_prefix))
    rows = materialize(corpus_rows(links, song_pages))
    return number_in_label(rows, "title", "n").select(
        "label", F.col("n").cast("int").alias("n"), "title", "url", "text"
    )


def missing_song_pages(links: DataFrame, song_pages: DataFrame) -> DataFrame:
    """Links that cannot become documents: ``reason`` is ``no_page``, ``no_success`` or
    ``no_lyric`` (the current successful fetch has no lyric element)."""
    per_url = song_pages.join(links.select("url").distinct(), "url", "left_semi").groupBy(
        "url"
    ).agg(
        F.count("*").alias("_rows"),
        F.count_if(ok_status()).alias("_ok"),
    )
    texts = song_texts(song_pages, links).select("url", "raw")
    joined = links.select("label", "title", "url").join(per_url, "url", "left").join(
        texts, "url", "left"
    )
    reason = (
        F.when(F.col("_rows").isNull(), F.lit("no_page"))
        .when(F.col("_ok") == 0, F.lit("no_success"))
        .when(F.col("raw").isNull(), F.lit("no_lyric"))
    )
    return joined.select("label", "title", "url", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def fetch_counts(song_pages: DataFrame) -> DataFrame:
    """``(day, n_fetches, n_ok, n_lyrics)`` per UTC day of the fetches; the day can be null.

    Works on streams too. Only successful pages are parsed.
    """
    ok = F.coalesce(ok_status(), F.lit(False))
    parsed = song_pages.select(
        F.to_date("fetched_at").alias("day"), ok.alias("ok"),
        lyric_element(F.when(ok, F.col("html"))).isNotNull().alias("has_lyric"))
    return parsed.groupBy("day").agg(
        F.count("*").alias("n_fetches"), F.count_if("ok").alias("n_ok"),
        F.count_if("has_lyric").alias("n_lyrics"))


def playlist_songs(sources: DataFrame, playlist_pages: DataFrame, site_prefix: str) -> DataFrame:
    """``(page_url, url)``: the distinct songs on the latest fetch of each listed playlist."""
    seeds = seed_expand(sources).select("url").distinct()
    latest = latest_fetch(playlist_pages).join(seeds, "url", "left_semi").select(
        F.col("url").alias("page_url"), "page_id")
    needed = playlist_pages.select("page_id", "html").join(latest, "page_id")
    links = link_absolutize(playlist_links(needed), site_prefix).join(latest, "page_id")
    return links.where(F.col("url").isNotNull()).select("page_url", "url").distinct()
