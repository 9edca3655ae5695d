"""News API pages to articles, labels and daily sentiment.

A page row holds up to 50 records. Records are flattened with their page's
ticker, fetch time, page id and position; an article (ticker, news_url) may
appear on several pages, ranges and batches, and the record from the latest
fetched page wins (then the larger page id, then the earlier position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.dates import parse_news_time, utc_day, utc_month

ARTICLE_COLUMNS = ["ticker", "news_url", "datetime", "date", "title", "text",
                   "source_name", "sentiment"]

# Provider labels to polarity; any other label (other case, padded, Mixed,
# null) has no polarity.
POLARITY = {"Negative": 0, "Positive": 1, "Neutral": 2}


def flatten_news(pages: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per record with its page's ticker, fetch time, page id and position.

    With ``fields``, only those record fields are unpacked, so the scan reads
    just them from the nested column (not, say, every article text).
    """
    records = F.col("data") if fields is None else \
        F.arrays_zip(*[F.col("data")[f].alias(f) for f in fields])
    exploded = pages.select("page_id", "batch", "ticker", "range_from", "range_to", "page",
                            "fetched_at", F.posexplode(records).alias("pos", "r"))
    return exploded.select("page_id", "batch", "ticker", "range_from", "range_to", "page",
                           "fetched_at", "pos", "r.*")


def with_news_time(records: DataFrame) -> DataFrame:
    """Add ``datetime`` (the record's instant, null when its date is invalid) and its UTC ``date``."""
    return records.withColumn("datetime", parse_news_time("date")) \
                  .withColumn("date", utc_day("datetime"))


def dedupe_articles(records: DataFrame, keys: Sequence[str] = ("ticker", "news_url"),
                    keep: Sequence[str] = ("datetime", "date", "title", "text", "source_name",
                                           "sentiment")) -> DataFrame:
    """One record per key: latest fetched page, then larger page id, then earlier position.

    A grouped ``max`` over a struct, combined map side, so an article repeated
    on many pages never gathers in one task as raw rows.
    """
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("pos")).alias("_npos"),
                     *[F.col(c) for c in keep])
    best = records.groupBy(*keys).agg(F.max(order).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in keep])


def split_article_records(pages: DataFrame, types: Sequence[str] = ("Article",)) -> tuple[DataFrame, DataFrame]:
    """Article records of the listed types, split into (valid, quarantined) by date; ``raw_date`` is the date as delivered."""
    flat = flatten_news(pages).where(F.col("type").isin(*types))
    records = with_news_time(flat.withColumn("raw_date", F.col("date")))
    return records.where(F.col("datetime").isNotNull()), records.where(F.col("datetime").isNull())


def articles(pages: DataFrame, types: Sequence[str] = ("Article",)) -> DataFrame:
    """The article table: one dated row per ticker and link."""
    valid, _ = split_article_records(pages, types)
    return dedupe_articles(valid).select(*ARTICLE_COLUMNS)


def polarity(col: Column | str, mapping: dict[str, int] = POLARITY) -> Column:
    """Exact provider label to polarity; other labels give null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, code in mapping.items():
        expr = (F.when(c == label, F.lit(code)) if expr is None
                else expr.when(c == label, F.lit(code)))
    return expr.otherwise(F.lit(None)).cast("int")


def daily_sentiment(arts: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Share of positive articles per key and day, over Positive/Negative labels only."""
    labelled = arts.where(F.col("sentiment").isin("Positive", "Negative")) \
                   .withColumn("_p", (F.col("sentiment") == "Positive").cast("double"))
    return labelled.groupBy(*keys, "date").agg(F.avg("_p").alias("polarity"),
                                               F.count(F.lit(1)).alias("n_articles"))


def label_articles(arts: DataFrame) -> DataFrame:
    """Once per link (the smallest ticker's row), polarity 1/0, neutral removed, unknown kept as null."""
    once = arts.groupBy("news_url").agg(
        F.min(F.struct("ticker", "date", "sentiment", "text")).alias("_r"))
    labelled = once.select("news_url", F.col("_r.date").alias("date"),
                           polarity("_r.sentiment").alias("polarity"),
                           F.col("_r.text").alias("text"))
    return labelled.where(~F.col("polarity").eqNullSafe(2))


def page_audit(pages: DataFrame) -> DataFrame:
    """Per fetched range: reported, fetched, empty and missing pages, fetches and records."""
    rng = ["batch", "ticker", "range_from", "range_to"]
    # the length of one short field's array is the record count; reading it
    # alone keeps the record texts out of the scan
    n_records = F.col("data")["type"]
    per_page = pages.groupBy(*rng, "page").agg(
        F.count(F.lit(1)).alias("_fetches"),
        F.max("total_pages").alias("_reported"),
        F.bool_and(F.coalesce(F.size(n_records) <= 0, F.lit(True))).alias("_empty"),
        F.sum(F.coalesce(F.greatest(F.size(n_records), F.lit(0)), F.lit(0))).alias("_records"))
    out = per_page.groupBy(*rng).agg(
        F.max("_reported").alias("reported_pages"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.sum("_fetches").alias("fetches"),
        F.count_if(F.col("_empty")).alias("empty_pages"),
        F.collect_list("page").alias("_pages"),
        F.sum("_records").alias("records"))
    # a range's page count can change between fetches: the largest holds for all its pages
    in_range = F.size(F.filter("_pages", lambda p: p.between(1, F.col("reported_pages"))))
    return out.select(*rng, "reported_pages", "distinct_pages", "fetches", "empty_pages",
                      (F.greatest(F.col("reported_pages"), F.lit(0)).cast("long")
                       - in_range).alias("missing_pages"),
                      F.col("records").cast("long").alias("records"))


def article_counts(arts: DataFrame) -> DataFrame:
    """Articles per ticker and day with counts of each provider label."""
    s = F.col("sentiment")
    return arts.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(s == "Positive").alias("n_positive"),
        F.count_if(s == "Negative").alias("n_negative"),
        F.count_if(s == "Neutral").alias("n_neutral"),
        F.count_if(s.isNull() | ~s.isin("Positive", "Negative", "Neutral")).alias("n_other"))


def sentiment_counts(pages: DataFrame) -> DataFrame:
    """Records per non-null provider label, every repeat counted."""
    labels = pages.select(F.explode("data.sentiment").alias("sentiment"))
    return labels.where(F.col("sentiment").isNotNull()).groupBy("sentiment") \
                 .agg(F.count(F.lit(1)).alias("n"))


def distinct_links_approx(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct links per normalised source and UTC month (HyperLogLog++).

    ``rsd`` 0.01 keeps estimates well inside 5% of the true count; the sketch
    is merged map side, so a hot source costs no more than any other.
    """
    recs = with_news_time(flatten_news(pages, ("news_url", "source_name", "date"))) \
        .where(F.col("datetime").isNotNull())
    return recs.groupBy(F.lower(F.trim("source_name")).alias("source"),
                        utc_month("datetime").alias("month")) \
               .agg(F.approx_count_distinct("news_url", rsd).cast("double").alias("approx_articles"))


def top_sources(arts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` outlets with the most articles by exact name, ties by name."""
    return (arts.where(F.col("source_name").isNotNull())
                .groupBy("source_name").agg(F.count(F.lit(1)).alias("_n"))
                .orderBy(F.col("_n").desc(), F.col("source_name")).limit(n)
                .select("source_name"))


# outlet lists up to this many names are broadcast into the source filter
MAX_BROADCAST_OUTLETS = 100_000


def filter_sources(arts: DataFrame, allowed: DataFrame | Sequence[str]) -> DataFrame:
    """Articles whose source name equals a listed outlet exactly."""
    if isinstance(allowed, DataFrame):
        outlets = allowed.select("source_name").distinct()
        # broadcast the list into the semi-join only when it is proven short;
        # a longer one is joined by shuffling both sides on the name
        if outlets.limit(MAX_BROADCAST_OUTLETS + 1).count() <= MAX_BROADCAST_OUTLETS:
            outlets = F.broadcast(outlets)
        return arts.join(outlets, "source_name", "left_semi")
    return arts.where(F.col("source_name").isin(*allowed))
