"""Jobs that ask outside services for what the tables lack, and remember every answer.

``fetch`` does the asking: it takes a DataFrame of requests and returns one of
answers, so a client, a cache or a test can stand behind it. Answers are stored as
they come, and a later run only asks for what it has no good answer to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.plans.context import context
from tidecast.plans.news import article_table
from tidecast.sources.files import NEWS_ANSWER_SCHEMA, NEWS_FILE_OPTIONS, NEWS_FILE_SCHEMA
from tidecast.sources.store import read_stored

Fetch = Callable[[DataFrame], DataFrame]
RANGE = ["batch", "ticker", "range_from", "range_to"]


def download_missing_articles(spark: SparkSession, location: str, fetch: Fetch) -> DataFrame:
    """Every article link without a page, with its past attempts and what a new request gave.

    ``fetch`` gets the links as ``url`` and returns the rows of ``fetch_articles``,
    to which it can be bound. All new attempts are stored; a link whose page came in an
    earlier run is not requested again.
    """
    ctx = context(spark, location)
    known = ctx.tables.article_html.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "fetch_id", "status")).alias("latest"),
        F.max((F.col("status") == 200) & F.col("html").isNotNull()).alias("has_page"))
    links = article_table(ctx).select(F.col("news_url").alias("url")).where("url IS NOT NULL").distinct()
    missing = ctx.write("missing_pages", links.join(known, "url", "left").where("has_page IS NOT TRUE").select(
        "url", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"), F.col("latest.status").alias("last_status")))

    path = ctx.lasting_path("download_attempts")
    earlier = read_stored(spark, path)
    wanted = missing.select("url")
    if earlier is not None:
        wanted = wanted.join(earlier.where("html IS NOT NULL").select("url"), "url", "left_anti")
    fetch(wanted).select("url", "status", "fetched_at", "html", "error").write.mode("append").parquet(path)
    answer = F.struct(F.col("html").isNotNull().alias("ok"), "fetched_at", "status", "html", "error")
    latest = spark.read.parquet(path).groupBy("url").agg(F.max(answer).alias("a"))
    failure = F.coalesce("a.error", F.concat(F.lit("no page, HTTP status "), F.col("a.status").cast("string")), F.lit("no answer"))
    return missing.join(latest, "url", "left").select(
        F.col("url").alias("news_url"), "attempts", "last_status", "a.status", "a.html",
        F.when(F.col("a.html").isNull(), failure).alias("error"))


def pull_news_pages(ranges: DataFrame, folder: str, fetch: Fetch, refresh: bool = False) -> DataFrame:
    """Every page of each range of ``ranges``, the last included: its status, total pages and number of records.

    ``ranges`` has ``batch``, ``ticker``, ``range_from`` and ``range_to``. ``fetch`` adds
    ``status``, ``answer`` (the document's text) and ``fetched_at`` to requests, which are a
    range and a ``page``; the status is null when no answer came. The first page says
    how many there are. Answers are saved to ``folder`` as the news loader reads them.
    Pages with a saved answer are not requested again, unless ``refresh`` asks for all.
    """
    spark, ranges, key = ranges.sparkSession, ranges.select(*RANGE).distinct(), [*RANGE, "page"]

    def saved() -> DataFrame:
        """The best answer of each page, the latest among equals."""
        reader = spark.read.schema(NEWS_FILE_SCHEMA).options(**NEWS_FILE_OPTIONS)
        files = reader.json(folder) if _exists(spark, folder) else spark.createDataFrame([], NEWS_FILE_SCHEMA)
        said = F.from_json("answer", NEWS_ANSWER_SCHEMA)
        rows = files.select(*key, "fetched_at", "status", F.when(F.col("status") == 200, said).alias("said")).select(
            *key, "fetched_at", "status", "said.total_pages", F.when(F.col("said.data").isNotNull(), F.size("said.data")).cast("long").alias("n_records"))
        ok = F.coalesce(F.col("status") == 200, F.lit(False))
        return rows.groupBy(*key).agg(F.max(F.struct(ok.alias("ok"), "fetched_at", "status", "total_pages", "n_records")).alias("a"))

    def request(pages: DataFrame) -> None:
        wanted = pages if refresh else pages.join(saved().where("a.ok").select(*key), key, "left_anti")
        name = F.xxhash64(*key, F.unix_micros("fetched_at"))  # an id for each answer
        fetch(wanted).select(name.alias("page_id"), *key, "fetched_at", "status", "answer").write.mode("append").options(
            **NEWS_FILE_OPTIONS).json(folder)

    first = ranges.withColumn("page", F.lit(1))
    request(first)
    totals = saved().where("page = 1 AND a.ok AND a.total_pages > 1").join(ranges, RANGE, "left_semi")
    further = totals.select(*RANGE, F.explode(F.sequence(F.lit(2), F.col("a.total_pages"))).alias("page"))
    request(further)
    return first.unionByName(further).join(saved(), key, "left").select(*key, "a.status", "a.total_pages", "a.n_records")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
