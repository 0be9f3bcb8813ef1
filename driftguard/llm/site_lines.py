"""Lines that a web site repeats on its pages.

A line that stands on a large part of a site's pages belongs to the site, not to any page. For every host, the
number of pages with a line is divided by the number of its pages, and lines above a ratio are dropped. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch

MAX_RATIO = 0.3
MIN_PAGES = 5
# Rows of (host, line hash) up to which the lines to drop are sent to every executor.
SENT_ROWS = 500_000


def page_lines(html: Column) -> Column:
    """The visible lines of a page as an array: block tags and line breaks end a line, other markup goes, white
    space becomes one space, and empty lines go. A null page has none."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|title)\b.*?</\1\s*>", "\n")
    text = F.regexp_replace(text, r"(?i)</?(?:a|abbr|b|cite|code|em|font|i|mark|small|span|strong|sub|sup|u)\b[^>]*>", "")
    text = F.regexp_replace(text, r"<[^>]*>", "\n")
    for reference, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(reference), F.lit(character))
    lines = F.split(F.regexp_replace(text, r"[^\S\n]+", " "), r" ?\n\s*")
    return F.coalesce(F.array_remove(F.transform(lines, lambda line: F.trim(line)), ""), F.array().cast("array<string>"))


def drop_site_lines(pages: DataFrame, url_col: str = "url", html_col: str = "html", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with a struct ``site_text``: ``lines`` that stay, in page order, and ``n_removed``.

    A line is dropped from all pages of a host if more than ``max_ratio`` of them have it. Hosts with fewer than
    ``min_pages`` pages tell nothing and keep all lines, as do pages without a valid URL. Repeated rows count as
    pages of their own; a line that a page repeats counts once for it.
    """
    host = F.lower(F.try_parse_url(pages[url_col], F.lit("HOST")))
    seen = pages.select(host.alias("host"), page_lines(pages[html_col]).alias("lines")).where("host is not null")
    scratch = Scratch(pages.sparkSession, "site-lines")
    # The page itself is counted like a line, under the null hash, so that one pass gives both numbers.
    hashes = F.concat(F.array(F.lit(None).cast("bigint")), F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))))
    counts = scratch.save(seen.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages")), "counts")
    totals = counts.where("line is null").select("host", F.col("pages").alias("total")).where(F.col("total") >= min_pages)
    frequent = scratch.save(counts.where("line is not null").join(totals, "host").where(F.col("pages") > max_ratio * F.col("total")).select("host", "line"), "frequent")
    dropped = frequent.groupBy("host").agg(F.collect_list("line").alias("site_hashes")).withColumnRenamed("host", "site_host")
    if frequent.limit(SENT_ROWS + 1).count() <= SENT_ROWS:
        dropped = F.broadcast(dropped)
    joined = pages.join(dropped, host == dropped["site_host"], "left")
    lines, hashes = page_lines(pages[html_col]), F.coalesce(dropped["site_hashes"], F.array().cast("array<bigint>"))
    split = joined.select(pages["*"], F.struct(lines.alias("lines"), hashes.alias("hashes")).alias("site_text"))
    kept = F.filter(F.col("site_text.lines"), lambda line: ~F.array_contains(F.col("site_text.hashes"), F.xxhash64(line)))
    return split.withColumn("site_text", F.struct(kept.alias("lines"), (F.size("site_text.lines") - F.size(kept)).alias("n_removed")))
