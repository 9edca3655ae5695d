"""Article pages: download outcomes, body extraction and extractive summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetch_status(attempts: DataFrame) -> DataFrame:
    """Per link: attempts, the final attempt's status and time, and whether any page came back."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    per_url = attempts.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"),
        F.bool_or(ok).alias("has_html"))
    return per_url.select("url", "attempts", F.col("_last.status").alias("final_status"),
                          F.col("_last.fetched_at").alias("fetched_at"), "has_html")


# Elements that never hold article text: scripts, styles, navigation,
# asides, footers, headers, comments and advert blocks.
_BOILERPLATE = [
    r"(?is)<!--.*?-->",
    r"(?is)<script\b[^>]*>.*?</script\s*>",
    r"(?is)<style\b[^>]*>.*?</style\s*>",
    r"(?is)<nav\b[^>]*>.*?</nav\s*>",
    r"(?is)<aside\b[^>]*>.*?</aside\s*>",
    r"(?is)<footer\b[^>]*>.*?</footer\s*>",
    r"(?is)<header\b[^>]*>.*?</header\s*>",
    r"""(?is)<div\b[^>]*class\s*=\s*["'][^"']*\bad\b[^"']*["'][^>]*>.*?</div\s*>""",
]
# Named entities the pages use, and their characters.
_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
             ("&apos;", "'"), ("&copy;", "©"), ("&amp;", "&")]


def unescape(col):
    out = col
    for entity, char in _ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def strip_tags(col):
    return F.trim(F.regexp_replace(F.regexp_replace(col, r"(?s)<[^>]*>", " "), r"\s+", " "))


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``article_title`` and ``article_text`` extracted from raw HTML.

    Boilerplate elements are removed first; the title is the first heading,
    else the page title before its ' | site' suffix; the body is the text of
    every remaining paragraph, in order (unclosed paragraphs end at the next
    block tag). Rows whose body comes out empty get a null text.
    """
    clean = F.col(html)
    for pattern in _BOILERPLATE:
        clean = F.regexp_replace(clean, pattern, " ")
    # Each step is its own column: later steps read an earlier result more
    # than once, and separate projections keep Spark from inlining (and so
    # repeating) the regular expressions behind it.
    staged = pages.withColumn("_body", F.regexp_extract(clean, r"(?is)<body\b[^>]*>(.*)", 1))
    staged = staged.withColumn("_heading", strip_tags(
        F.regexp_extract("_body", r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1)))
    page_title = F.trim(F.regexp_extract(F.col(html), r"(?is)<title\b[^>]*>(.*?)(?:\s+\|[^|<]*)?</title\s*>", 1))
    paragraphs = F.regexp_extract_all(
        "_body", F.lit(r"(?is)<p\b[^>]*>(.*?)(?=<p\b|</p\s*>|</article\s*>|</div\s*>|</body\s*>|$)"), 1)
    staged = staged.select(
        "*",
        unescape(F.when(F.col("_heading") != "", F.col("_heading")).otherwise(page_title)).alias("_title"),
        unescape(F.array_join(F.filter(F.transform(paragraphs, strip_tags), lambda p: p != ""), "\n"))
        .alias("_text"))
    return (staged.withColumn("article_title", F.when(F.col("_title") != "", F.col("_title")))
                  .withColumn("article_text", F.when(F.col("_text") != "", F.col("_text")))
                  .drop("_body", "_heading", "_title", "_text"))


def latest_pages(attempts: DataFrame) -> DataFrame:
    """The most recent successful download per link (status 200 with a body)."""
    ok = attempts.where((F.col("status") == 200) & F.col("html").isNotNull())
    best = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "html")).alias("_p"))
    return best.select("url", F.col("_p.html").alias("html"))
