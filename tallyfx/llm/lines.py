"""Boilerplate lines: drop the lines that too many pages of one site share.

The lines of a site that exceed the ratio are few whatever the site's size: a
line on more than a share r of the pages uses up r of the site's lines per page,
so there are fewer than (mean lines per page) / r.  They travel to the pages as one short
array per site, and no line of a page is ever shuffled in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyfx.llm.stored import stored

MAX_RATIO = 0.1
MIN_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _mark(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    bare = F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))
    return F.when(bare != "", F.xxhash64(bare))


def site_boilerplate(
    pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_ratio`` of its pages and on ``min_pages`` at least.

    Pages of a site with the same text count as one, in a line's pages and in the
    site's: copies of an article don't make its lines a template.
    """
    page = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text")).where(
        F.col("site").isNotNull()
    )
    totals = page.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    marks = F.array_distinct(F.array_compact(F.transform(_lines(F.col("text")), _mark)))
    held = page.select("site", "page", F.explode(marks).alias("mark")).distinct()
    counts = held.groupBy("site", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    return (
        counts.join(totals, "site")
        .where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("mark").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, site: str, text: str, dropped: str | None = None, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` without the boilerplate lines of their site; all rows and columns stay.

    Other lines, blank ones too, keep their order and are joined by line feeds.  A text
    made of boilerplate alone becomes empty.  Pages with a null site or text are left as they are.
    ``dropped`` names a column to add with the number of lines taken out.
    """
    found = stored(site_boilerplate(pages, site, text, max_ratio, min_pages), "boilerplate")
    known = found.select(F.col("site").alias("_site_of_lines"), F.col("boilerplate").alias("_boilerplate_lines"))
    joined = pages.join(known, pages[site] == known["_site_of_lines"], "left")
    lines = _lines(pages[text])
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(known["_boilerplate_lines"], _mark(line)), F.lit(False)))
    joined = joined.withColumn("_kept_lines", F.when(known["_boilerplate_lines"].isNotNull() & pages[text].isNotNull(), kept))
    clean = F.when(F.col("_kept_lines").isNull(), pages[text]).otherwise(F.array_join("_kept_lines", "\n"))
    columns = [clean.alias(c) if c == text else pages[c] for c in pages.columns]
    if dropped:
        columns.append(F.coalesce(F.size(lines) - F.size("_kept_lines"), F.lit(0)).cast("long").alias(dropped))
    return joined.select(*columns)
