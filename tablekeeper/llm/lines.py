"""Boilerplate lines: lines that a large part of one site's pages carry are dropped from that site's pages.

The number of pages with a line, over the number of the site's pages, tells boilerplate from content: a menu or a
licence stands on most pages of its site. What is found per site is small whatever the site's size, since a ratio
of r leaves room for at most the mean number of lines over r; so pages meet it in one join and stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime

#: A line is boilerplate on more than this part of a site's pages, and on no fewer pages than the second figure.
MOST_OF_SITE = 0.1
LEAST_PAGES = 3


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL without user, port and a leading ``www.``; null for anything else."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:[wW]{3}\.)?([^/?#:@]+)", 1))
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """A page's text: one line per block element, without scripts, styles, comments, tags or blank lines."""
    text = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", "\n")
    text = F.regexp_replace(text, r"(?i)</?(?:a|abbr|b|code|em|font|i|small|span|strong|sub|sup|u)\b[^>]*>", "")
    text = F.regexp_replace(text, r"<[^>]*>", "\n")
    for name, sign in (("nbsp", " "), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(sign))
    return F.trim(F.regexp_replace(text, r"[ \t\r\f\x0B]*\n\s*", "\n"))


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", most: float = MOST_OF_SITE, least_pages: int = LEAST_PAGES, most_of_text: float = 1.0) -> DataFrame:
    """Take boilerplate lines out of ``text_col``; every other column, and every row, stays.

    Adds ``n_lines`` and ``n_dropped``, in place of input columns with these names. Lines compare without surrounding spaces; blank lines are kept and never
    counted. Rows without a site form one site. A null text stays null, with no lines. Repeated rows are pages of their own.
    By default every boilerplate line goes, even if a page has no other. With a lower ``most_of_text``, a page of which
    such lines make up more than that part stays whole: it is one of many near copies, for de-duplication to judge.
    """
    line_keys = lambda text: F.transform(F.split(text, "\n"), F.trim)
    site = F.coalesce(F.col(site_col).cast("string"), F.lit(""))
    per_line = (
        pages.where(F.col(text_col).isNotNull())
        .select(site.alias("_site"), F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("line"))
        .where(F.col("line") != "")
        .groupBy("_site", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= least_pages)
    )
    totals = pages.groupBy(site.alias("_site")).agg(F.count("*").alias("total"))
    boilerplate = (
        per_line.join(totals, "_site").where(F.col("pages") > most * F.col("total")).groupBy("_site").agg(F.collect_set("line").alias("_drop"))
    )
    # Once written, its size is known, and Spark sends it to the pages where it is small instead of moving them.
    boilerplate = runtime.materialize(boilerplate, f"{runtime.new_work_dir(pages.sparkSession, 'lines')}/boilerplate")
    rows = pages.select(F.struct("*").alias("page"), site.alias("_site"), F.col(text_col).alias("text")).join(boilerplate, "_site", "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("_drop", F.trim(line)))
    chars = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda n, line: n + F.length(F.trim(line)))
    mostly_content = F.lit(True) if most_of_text >= 1 else chars(left) >= (1 - most_of_text) * chars(lines)
    rows = rows.withColumn("left", F.when(F.col("_drop").isNotNull() & mostly_content, left).otherwise(lines))
    added = {
        text_col: F.array_join("left", "\n"),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).cast("long"),
    }
    others = [c for c in pages.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(*(added.get(c, F.col("page")[c]).alias(c) for c in others), *(added[c].alias(c) for c in ("n_lines", "n_dropped")))


def run_drop_boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean every web page of the lines that its host repeats."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    texts = pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    # Both reads below would otherwise parse the HTML again.
    return drop_boilerplate(runtime.materialize(texts, f"{runtime.new_work_dir(spark, 'lines')}/texts"), "host")
