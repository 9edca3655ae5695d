"""News jobs: the article table, provider sentiment and the corpus steps.

The article table (one dated row per ticker and link, articles only, bad
dates quarantined) is written once to the stage store; every other news job
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.text import STOP_WORDS, clean_text
from tidecast.operators import corpus as C
from tidecast.operators import news as N
from tidecast.plans.context import Context, context

NEWS_SPAN = ("2021-01-01", "2021-11-05")


# ---------------------------------------------------------------- stages

def article_table(ctx: Context, refresh: bool = False) -> DataFrame:
    def build() -> DataFrame:
        valid, bad = N.split_article_records(ctx.tables.news_pages)
        ctx.write("news_quarantine", bad.drop("datetime", "date"))
        return N.dedupe_articles(valid).select(*N.ARTICLE_COLUMNS)
    return ctx.cached("articles", build, refresh)


def provider_sentiment(ctx: Context) -> DataFrame:
    return N.daily_sentiment(article_table(ctx))


def labelled_articles(ctx: Context) -> DataFrame:
    return N.label_articles(article_table(ctx))


def corpus_split_table(ctx: Context, refresh: bool = False) -> DataFrame:
    """Labelled articles with clean text, position and part.

    Written once, partitioned by part: the training corpus and the scoring
    corpus are its two partitions.
    """
    def build() -> DataFrame:
        labelled = labelled_articles(ctx).withColumn("clean_text", clean_text("text")).drop("text")
        return C.chronological_split(labelled)
    return ctx.cached("corpus_split", build, refresh, partition_by=["part"])


def vocabulary_table(ctx: Context, refresh: bool = False) -> DataFrame:
    def build() -> DataFrame:
        split = corpus_split_table(ctx)
        docs = split.where((F.col("part") == "train") & F.col("polarity").isNotNull())
        return C.fit_vocabulary(docs)
    return ctx.cached("vocabulary", build, refresh)


def token_table(ctx: Context, refresh: bool = False) -> DataFrame:
    def build() -> DataFrame:
        return C.encode_tokens(corpus_split_table(ctx), vocabulary_table(ctx))
    return ctx.cached("tokens", build, refresh)


# ---------------------------------------------------------------- jobs

def news_data_retrieve(spark: SparkSession, location: str, refresh: bool = False) -> DataFrame:
    """The article table: every page of every range flattened, articles only, one row per ticker and link.

    Records with an invalid RFC 2822 date are written to the news quarantine
    table and left out.
    """
    return article_table(context(spark, location), refresh)


def news_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Article records left out of the article table because their date is invalid."""
    ctx = context(spark, location)
    article_table(ctx)
    return spark.read.parquet(ctx.path("news_quarantine"))


def daily_sentiment_provider(spark: SparkSession, location: str) -> DataFrame:
    """Share of positive provider labels per ticker and day, with the article count."""
    return provider_sentiment(context(spark, location))


def low_sentiment_days(spark: SparkSession, location: str, limit: float = 0.6,
                       start: str = NEWS_SPAN[0], end: str = NEWS_SPAN[1]) -> DataFrame:
    """Days in ``[start, end]`` whose provider sentiment share is at most ``limit``."""
    daily = provider_sentiment(context(spark, location))
    return daily.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
                       & (F.col("polarity") <= limit)).select("ticker", "date", "polarity")


def bucket_sentiment(spark: SparkSession, location: str, cuts: tuple[float, float] = (0.55, 0.75)) -> DataFrame:
    """Sentiment levels: ``level`` as the price loader computes it (1 or 2) and ``level3`` as intended."""
    daily = provider_sentiment(context(spark, location))
    low, high = cuts
    p = F.col("polarity")
    level = F.when(p > high, 2).otherwise(1)
    level3 = F.when(p <= low, 0).when(p <= high, 1).otherwise(2)
    return daily.select("ticker", "date", "polarity", level.alias("level"), level3.alias("level3"))


def polarity_histogram(spark: SparkSession, location: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the daily sentiment share from its minimum to maximum, last bin closed."""
    from tidecast.operators.stats import equal_width_histogram
    daily = provider_sentiment(context(spark, location))
    return equal_width_histogram(daily, "polarity", bins)


def news_page_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per fetched range: missing, empty and repeated pages, and the records fetched."""
    return N.page_audit(context(spark, location).tables.news_pages)


def news_article_counts(spark: SparkSession, location: str) -> DataFrame:
    """Articles per ticker and day, with the count of each provider label."""
    return N.article_counts(article_table(context(spark, location)))


def news_sentiment_counts(spark: SparkSession, location: str) -> DataFrame:
    """Records per provider label over every page, repeats counted."""
    return N.sentiment_counts(context(spark, location).tables.news_pages)


def distinct_articles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct links per source and month, within a few percent."""
    return N.distinct_links_approx(context(spark, location).tables.news_pages)


def filter_sources(spark: SparkSession, location: str, allowed: list[str] | None = None) -> DataFrame:
    """Articles from the listed outlets (default: the ten largest by exact name)."""
    arts = article_table(context(spark, location))
    keep = N.top_sources(arts) if allowed is None else allowed
    return N.filter_sources(arts, keep).select("ticker", "news_url", "date", "source_name", "sentiment")


def label_news_articles(spark: SparkSession, location: str) -> DataFrame:
    """Polarity once per link: 1 Positive, 0 Negative, neutral removed, other labels null."""
    return labelled_articles(context(spark, location)).select("news_url", "date", "polarity")


def normalize_news_text(spark: SparkSession, location: str) -> DataFrame:
    """Each labelled article's cleaned text: lower case, kept characters, no stop words."""
    return labelled_articles(context(spark, location)).select(
        "news_url", clean_text("text").alias("clean_text"))


def chronological_corpus_split(spark: SparkSession, location: str) -> DataFrame:
    """Labelled articles in (date, link) order; the first 40% train, the rest are scored.

    The stage table is partitioned by part, so the training and the scoring
    corpus are written as its two partitions.
    """
    ctx = context(spark, location)
    split = corpus_split_table(ctx)
    return split.select("news_url", "date", "polarity", "position", "part")


def fit_vocabulary(spark: SparkSession, location: str) -> DataFrame:
    """Word ids fitted on the training corpus; saved for later scoring."""
    return vocabulary_table(context(spark, location))


def encode_token_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every corpus article as exactly 200 vocabulary ids (last 200 kept, or zero-padded)."""
    return token_table(context(spark, location)).select("news_url", "part", "polarity", "n_known",
                                                        "tokens")


def shuffled_split(spark: SparkSession, location: str, test: float = 0.1, seed: int = 1) -> DataFrame:
    """Training articles split by a seeded shuffle into 'fit' and exactly ceil(10%) 'test'."""
    tokens = token_table(context(spark, location))
    train = tokens.where((F.col("part") == "train") & F.col("polarity").isNotNull())
    return C.shuffled_split(train, test=test, seed=seed).select("news_url", "role")


def article_fetch_status(spark: SparkSession, location: str) -> DataFrame:
    """Each article link's download attempts resolved to a final outcome."""
    from tidecast.operators.html import fetch_status
    return fetch_status(context(spark, location).tables.article_html)


def article_pages(ctx: Context, refresh: bool = False) -> DataFrame:
    """Latest successful page per link with its extracted title, text and summary, written once."""
    from tidecast.operators.html import extract_articles, latest_pages
    from tidecast.operators.summaries import summary_column

    def build() -> DataFrame:
        pages = extract_articles(latest_pages(ctx.tables.article_html))
        return pages.select("url", "article_title", "article_text",
                            summary_column("article_title", "article_text")["summary"].alias("article_summary"))
    return ctx.cached("article_pages", build, refresh)


def enriched_articles(ctx: Context, refresh: bool = False) -> DataFrame:
    """The article table beside its pages; articles without a text are also written as rejects, with the reason."""
    from tidecast.operators.html import fetch_status

    def build() -> DataFrame:
        tried = fetch_status(ctx.tables.article_html).select(F.col("url").alias("news_url"), "has_html")
        pages = tried.join(article_pages(ctx, refresh).withColumnRenamed("url", "news_url"), "news_url", "left")
        status = (F.when(F.col("has_html").isNull(), "not downloaded").when(~F.col("has_html"), "failed")
                   .when(F.col("article_text").isNull(), "no body").otherwise("extracted"))
        enriched = article_table(ctx, refresh).join(pages, "news_url", "left").withColumn("page_status", status)
        return enriched.select(*N.ARTICLE_COLUMNS, "article_title", "article_text", "article_summary", "page_status")
    enriched = ctx.cached("articles_enriched", build, refresh)
    ctx.cached("enrich_rejects", lambda: enriched.where(F.col("page_status") != "extracted")
               .select("ticker", "news_url", "page_status"), refresh)
    return enriched


def article_enrich(spark: SparkSession, location: str, refresh: bool = False) -> DataFrame:
    """The article table with each downloaded page's title, body text and extractive summary.

    Every article stays. ``page_status`` says what became of its page:
    ``extracted``, ``no body``, ``failed`` (no attempt brought a page) or
    ``not downloaded``; the page's columns are null but for the first. The
    table is saved and reused unless ``refresh``.
    """
    return enriched_articles(context(spark, location), refresh)


def summary_corpus_build(spark: SparkSession, location: str, refresh: bool = False) -> DataFrame:
    """Training and scoring corpora made from the articles' own pages instead of the provider's text.

    Each labelled article with a downloaded page is represented by its
    summary, empty where the page has no body text. In (date, link) order the
    first 40% are for training; the two corpora are the partitions of one table.
    """
    ctx = context(spark, location)

    def build() -> DataFrame:
        with_page = enriched_articles(ctx, refresh).where(F.col("page_status").isin("extracted", "no body"))
        labelled = N.label_articles(with_page.withColumn("text", F.coalesce("article_summary", F.lit(""))))
        return C.chronological_split(labelled.select("news_url", "date", "polarity", F.col("text").alias("summary"),
                                                     clean_text("text").alias("clean_text")))
    return ctx.cached("summary_corpus", build, refresh, partition_by=["part"])


def summarize_articles(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """The five most telling sentences of each downloaded article, in source order."""
    from tidecast.operators.summaries import summarize
    pages = article_pages(context(spark, location)).where(F.col("article_text").isNotNull())
    out = summarize(pages, "url", "article_title", "article_text", k)
    return out.select(F.col("url").alias("news_url"), "n_sentences", "summary")


# ---------------------------------------------------------------- reference SQL

ARTICLES_SQL = """
WITH r AS (
  SELECT p.ticker, p.page_id, p.fetched_at, unnest(p.data) AS d, generate_subscripts(p.data, 1) AS pos
  FROM news_pages p
), t AS (
  SELECT ticker, page_id, fetched_at, pos, d.news_url AS news_url, d.title AS title, d.text AS text,
         d.source_name AS source_name, d.sentiment AS sentiment, d.type AS type,
         try_strptime(d.date, '%a, %d %b %Y %H:%M:%S %z') AS datetime
  FROM r
), k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, news_url
                               ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn
  FROM t WHERE type = 'Article' AND datetime IS NOT NULL
)
SELECT ticker, news_url, datetime, CAST(timezone('UTC', datetime) AS DATE) AS date,
       title, text, source_name, sentiment
FROM k WHERE rn = 1
"""

DAILY_SENTIMENT_SQL = f"""
WITH a AS ({ARTICLES_SQL})
SELECT ticker, date, avg(CASE WHEN sentiment = 'Positive' THEN 1.0 ELSE 0.0 END) AS polarity,
       count(*) AS n_articles
FROM a WHERE sentiment IN ('Positive', 'Negative')
GROUP BY ticker, date
"""

LOW_SENTIMENT_DAYS_SQL = f"""
WITH s AS ({DAILY_SENTIMENT_SQL})
SELECT ticker, date, polarity FROM s
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-11-05' AND polarity <= 0.6
"""

BUCKET_SENTIMENT_SQL = f"""
WITH s AS ({DAILY_SENTIMENT_SQL})
SELECT ticker, date, polarity,
       CAST(CASE WHEN polarity > 0.75 THEN 2 ELSE 1 END AS INTEGER) AS level,
       CAST(CASE WHEN polarity <= 0.55 THEN 0 WHEN polarity <= 0.75 THEN 1 ELSE 2 END AS INTEGER) AS level3
FROM s
"""

POLARITY_HISTOGRAM_SQL = f"""
WITH s AS ({DAILY_SENTIMENT_SQL}),
m AS (SELECT min(polarity) AS lo0, max(polarity) AS hi0 FROM s),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM m),
b AS (SELECT CAST(g.b AS INTEGER) AS bin, lo + (g.b - 1) * ((hi - lo) / 10) AS lower,
             lo + g.b * ((hi - lo) / 10) AS upper, hi
      FROM e, (SELECT unnest(range(1, 11)) AS b) g)
SELECT b.bin, b.lower, b.upper,
       (SELECT count(*) FROM s WHERE s.polarity >= b.lower
          AND (s.polarity < b.upper OR (b.bin = 10 AND s.polarity <= b.hi))) AS n
FROM b
"""

NEWS_PAGE_AUDIT_SQL = """
WITH pp AS (
  SELECT batch, ticker, range_from, range_to, page, count(*) AS f, max(total_pages) AS rep,
         bool_and(coalesce(len(data) = 0, true)) AS empty, sum(coalesce(len(data), 0)) AS recs
  FROM news_pages GROUP BY ALL
), t AS (SELECT *, max(rep) OVER (PARTITION BY batch, ticker, range_from, range_to) AS top FROM pp)
SELECT batch, ticker, range_from, range_to,
       max(rep) AS reported_pages, count(*) AS distinct_pages, sum(f) AS fetches,
       count(*) FILTER (WHERE empty) AS empty_pages,
       greatest(max(top), 0) - count(*) FILTER (WHERE page BETWEEN 1 AND top) AS missing_pages,
       sum(recs) AS records
FROM t GROUP BY batch, ticker, range_from, range_to
"""

NEWS_ARTICLE_COUNTS_SQL = f"""
WITH a AS ({ARTICLES_SQL})
SELECT ticker, date, count(*) AS n_articles,
       count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('Positive', 'Negative', 'Neutral')) AS n_other
FROM a GROUP BY ticker, date
"""

NEWS_SENTIMENT_COUNTS_SQL = """
WITH r AS (SELECT unnest(data) AS d FROM news_pages)
SELECT d.sentiment AS sentiment, count(*) AS n FROM r WHERE d.sentiment IS NOT NULL GROUP BY 1
"""

DISTINCT_ARTICLES_SQL = """
WITH r AS (SELECT unnest(data) AS d FROM news_pages),
t AS (SELECT lower(trim(d.source_name)) AS source, d.news_url AS url,
             try_strptime(d.date, '%a, %d %b %Y %H:%M:%S %z') AS dt FROM r)
SELECT source, CAST(date_trunc('month', CAST(timezone('UTC', dt) AS DATE)) AS DATE) AS month,
       CAST(count(DISTINCT url) AS DOUBLE) AS approx_articles
FROM t WHERE dt IS NOT NULL GROUP BY ALL
"""

FILTER_SOURCES_SQL = f"""
WITH a AS ({ARTICLES_SQL}),
top AS (SELECT source_name FROM a WHERE source_name IS NOT NULL GROUP BY source_name
        ORDER BY count(*) DESC, source_name LIMIT 10)
SELECT ticker, news_url, date, source_name, sentiment FROM a
WHERE source_name IN (SELECT source_name FROM top)
"""

LABELS_SQL = f"""
WITH a AS ({ARTICLES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY news_url ORDER BY ticker) AS rn FROM a),
l AS (SELECT news_url, date, text,
             CAST(CASE sentiment WHEN 'Positive' THEN 1 WHEN 'Negative' THEN 0
                                 WHEN 'Neutral' THEN 2 END AS INTEGER) AS polarity
      FROM o WHERE rn = 1)
SELECT news_url, date, polarity, text FROM l WHERE polarity IS DISTINCT FROM 2
"""

LABEL_NEWS_ARTICLES_SQL = f"SELECT news_url, date, polarity FROM ({LABELS_SQL})"

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"

NORMALIZE_NEWS_TEXT_SQL = f"""
WITH l AS ({LABELS_SQL}),
c AS (SELECT news_url, regexp_replace(lower(text), '[^A-Za-z\\[\\\\\\]^_`\\s]', ' ', 'g') AS t FROM l)
SELECT news_url,
       coalesce(array_to_string(list_filter(regexp_split_to_array(t, '\\s+'),
                                lambda x: x <> '' AND NOT list_contains({_STOP_LIST}, x)), ' '), '') AS clean_text
FROM c
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH l AS ({LABEL_NEWS_ARTICLES_SQL}),
p AS (SELECT news_url, date, polarity, row_number() OVER (ORDER BY date, news_url) AS position,
             count(*) OVER () AS n FROM l)
SELECT news_url, date, polarity, position,
       CASE WHEN position <= floor(0.4 * n) THEN 'train' ELSE 'predict' END AS part
FROM p
"""

# The summaries themselves have no SQL: this states the rest of the corpus.
SUMMARY_CORPUS_SQL = f"""
WITH l AS (SELECT * FROM ({LABEL_NEWS_ARTICLES_SQL})
           WHERE news_url IN (SELECT url FROM article_html WHERE status = 200 AND html IS NOT NULL)),
p AS (SELECT *, row_number() OVER (ORDER BY date, news_url) AS position, count(*) OVER () AS n FROM l)
SELECT news_url, date, polarity, position,
       CASE WHEN position <= floor(0.4 * n) THEN 'train' ELSE 'predict' END AS part
FROM p
"""

CORPUS_SQL = f"""
SELECT s.news_url, s.date, s.polarity, s.position, s.part, n.clean_text
FROM ({CHRONOLOGICAL_SPLIT_SQL}) s JOIN ({NORMALIZE_NEWS_TEXT_SQL}) n USING (news_url)
"""

_TOKEN_RE = r"""[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{{|}}~\s]+"""

_TOKENS_SQL = f"""
SELECT news_url, position, part, polarity, w, pos FROM (
  SELECT news_url, position, part, polarity,
         unnest(regexp_split_to_array(lower(clean_text), '{_TOKEN_RE}')) AS w,
         generate_subscripts(regexp_split_to_array(lower(clean_text), '{_TOKEN_RE}'), 1) AS pos
  FROM ({CORPUS_SQL})
) WHERE w <> ''
"""

FIT_VOCABULARY_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
d AS (SELECT * FROM t WHERE part = 'train' AND polarity IS NOT NULL),
f AS (SELECT w, count(*) OVER (PARTITION BY w) AS n,
             row_number() OVER (PARTITION BY w ORDER BY position, pos) AS rn, position, pos FROM d),
r AS (SELECT w AS word, n, row_number() OVER (ORDER BY n DESC, position, pos) AS word_id
      FROM f WHERE rn = 1)
SELECT word, CAST(word_id AS INTEGER) AS word_id, n FROM r WHERE word_id <= 9999
"""

ENCODE_TOKENS_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
t AS ({_TOKENS_SQL}),
ids AS (SELECT t.news_url, list(v.word_id ORDER BY t.pos) AS ids
        FROM t JOIN v ON t.w = v.word GROUP BY t.news_url),
c AS (SELECT c.news_url, c.part, c.polarity, coalesce(ids.ids, []) AS ids
      FROM ({CORPUS_SQL}) c LEFT JOIN ids USING (news_url))
SELECT news_url, part, polarity, CAST(len(ids) AS INTEGER) AS n_known,
       CASE WHEN len(ids) >= 200 THEN list_slice(ids, len(ids) - 199, len(ids))
            ELSE list_resize(ids, 200, 0) END AS tokens
FROM c
"""

ARTICLE_FETCH_STATUS_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
                  count(*) OVER (PARTITION BY url) AS attempts,
                  bool_or(status = 200 AND html IS NOT NULL) OVER (PARTITION BY url) AS has_html
           FROM article_html)
SELECT url, attempts, status AS final_status, fetched_at, has_html FROM k WHERE rn = 1
"""
