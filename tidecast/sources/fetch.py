"""Download pages for a column of links on the executors.

``fetcher(url) -> (status, text)`` is any callable the caller supplies:
``http_get`` makes one that sends a user agent. Each task fetches its links and
returns one row per attempt, so failures stay visible as rows rather than
exceptions. The links of one host are spread over a fixed number of tasks: a large
host does not hold up one task, nor does it get a request from every core at once.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])


def http_get(user_agent: str, timeout: float = 30.0) -> Callable[[str], tuple[int, str | None]]:
    """A fetcher that names itself to the host."""
    def fetch(url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode(answer.headers.get_content_charset() or "utf-8", "replace")
        except urllib.error.HTTPError as refusal:
            return refusal.code, None
    return fetch


def fetch_articles(df: DataFrame, url_col: str, fetcher: Callable[[str], tuple[int, str | None]],
                   partitions: int | None = None, connections: int = 4) -> DataFrame:
    """One row per distinct link: status, fetch time, html (status 200 only) and error text.

    With ``partitions``, a host's links go to at most ``connections`` of them.
    """
    links = df.select(df[url_col].alias("url")).where("url IS NOT NULL").distinct()
    if partitions:
        host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
        links = links.repartition(partitions, host, F.pmod(F.xxhash64("url"), F.lit(connections)))

    def run(batches):
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                try:
                    status, html = fetcher(url)
                    rows.append((url, int(status), dt.datetime.now(dt.timezone.utc),
                                 html if int(status) == 200 else None, None))
                except Exception as err:  # a failed download is a row, not a failed task
                    rows.append((url, None, dt.datetime.now(dt.timezone.utc), None, repr(err)))
            yield pd.DataFrame(rows, columns=ATTEMPT_SCHEMA.fieldNames())

    return links.mapInPandas(run, ATTEMPT_SCHEMA)
