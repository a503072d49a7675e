"""Lines that a web site repeats on many of its pages.

A line is boilerplate on a site if the pages of the host that have it are more than a given
share of all the host's pages.  Menus, banners and footers go, also where another site says
the same only once.

Lines are counted per host and line, combined before the shuffle.  On average a host can have
no more boilerplate lines than its pages have lines, divided by the share, so its list stays
short however many pages it has, and is joined back to whole pages.  Everything is built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.readers import table_path
from .selection import BROADCAST_BYTES

MOST_SHARE = 0.3
MIN_PAGES = 2  # that have the line: a site's only page repeats nothing

# Parts of a page without text, and tags that end a line; other tags stand inside one.
_HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|"
           r"h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>")


def page_lines(html: Column) -> Column:
    """The non-blank lines of text of a web page, without markup and outer white space."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BREAKS, "\n"), r"<[a-zA-Z/!][^<>]*>", "")
    return F.filter(F.transform(F.split(text, r"\n"), lambda line: F.trim(F.translate(line, "\t\r", "  "))),
                    lambda line: line != "")


def page_host(url: Column) -> Column:
    """The host of an address in lower case; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def drop_boilerplate(pages: DataFrame, most_share: float = MOST_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, host, text, n_lines, n_dropped) for every row of ``pages`` (page_id, host, lines).

    ``text`` joins the lines that stay, in their order.  A line that a page repeats counts once
    for the page and stays or goes everywhere on it.  Pages without host have no site and keep
    all lines; null lines are none.  Repeated rows are pages of their own.
    """
    shared_dir(pages.sparkSession)
    pages = pages.select("page_id", "host", F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    sited = pages.where(F.col("host").isNotNull())
    totals = sited.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (sited.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    repeated = (counts.join(totals, "host").where(F.col("n") > F.col("pages") * most_share)
                .groupBy("host").agg(F.collect_list("line").alias("known")).checkpoint())
    size = repeated.agg(F.sum(F.size("known") * 8 + F.octet_length("host") + 32)).first()[0] or 0
    found = pages.join(F.broadcast(repeated) if size <= BROADCAST_BYTES else repeated, "host", "left")
    kept = F.when(F.col("known").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("known", F.xxhash64(x))))
    return found.select("page_id", "host", kept.alias("kept"), F.size("lines").alias("n_lines")).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"), "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Text of every stored web page without its site's boilerplate lines."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return drop_boilerplate(pages.select("page_id", page_host(F.col("url")).alias("host"),
                                         page_lines(F.col("html")).alias("lines")))
