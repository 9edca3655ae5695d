"""Article pages: extraction rules on awkward markup, summaries, and the injected fetcher."""

from pyspark.sql import functions as F

from tidecast.operators.html import extract_articles, fetch_status
from tidecast.operators.summaries import summarize
from tidecast.sources.fetch import fetch_articles

# Made-up pages for the test, covering the markup the downloads contain.
PAGE = ('<html><head><title>Coins &amp; Tokens rise | Some Site</title>'
        '<script>var s="</p>"; track("x");</script><style>.ad{}</style></head><body>'
        '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'
        '<article><h1>Coins &amp; Tokens rise</h1><p>First para.</p><p>Second para.</p></article>'
        '<aside>Subscribe</aside><footer><p>All rights reserved.</p></footer></body></html>')
DIV_PAGE = ('<html><head><title>Plain story | Site</title></head><body>'
            '<div class="story"><h1>Plain story</h1><p>One.<p>Two.</div></body></html>')
UPPER_PAGE = ('<HTML><HEAD><TITLE>Loud | Site</TITLE></HEAD><BODY><ARTICLE><P>Shouted text.</P>'
              '<P>Still going</BODY></HTML>')
EMPTY_PAGE = '<html><head><title>Nothing | Site</title></head><body><nav>x</nav></body></html>'


def test_extraction_handles_awkward_markup(spark):
    df = spark.createDataFrame([(1, PAGE), (2, DIV_PAGE), (3, UPPER_PAGE), (4, EMPTY_PAGE)], "id int, html string")
    out = {r.id: (r.article_title, r.article_text) for r in extract_articles(df).collect()}
    assert out[1] == ("Coins & Tokens rise", "First para.\nSecond para.")
    assert out[2] == ("Plain story", "One.\nTwo.")
    assert out[3] == ("Loud", "Shouted text.\nStill going")
    assert out[4] == ("Nothing", None)


def test_summary_keeps_k_sentences_in_source_order(spark):
    # a made-up article for the test, not real news
    text = ("Bitcoin rallies as traders buy. Weather was mild today. Bitcoin traders expect more gains soon. "
            "Nothing else happened. Markets closed. Bitcoin rallies again on strong buying by traders.")
    df = spark.createDataFrame([("u", "Bitcoin rallies", text)], "url string, title string, text string")
    row = summarize(df, "url", "title", "text", k=3).first()
    assert row.n_sentences == 6
    chosen = row.summary
    sentences = [s for s in text.split(". ")]
    assert chosen.startswith("Bitcoin rallies as traders buy.")
    positions = [text.index(s.rstrip(".")) for s in chosen.split(". ") if s]
    assert positions == sorted(positions)


def test_fetcher_rows_and_final_status(spark):
    def fake_fetch(url):  # stands in for an HTTP client
        if "bad" in url:
            raise IOError("connection reset")
        return (200, "<html></html>") if "ok" in url else (404, "not found")

    links = spark.createDataFrame([("http://ok/1",), ("http://gone/2",), ("http://bad/3",), ("http://ok/1",)],
                                  "news_url string")
    got = {r.url: (r.status, r.html is not None, r.error is not None)
           for r in fetch_articles(links, "news_url", fake_fetch, partitions=2).collect()}
    assert got == {"http://ok/1": (200, True, False), "http://gone/2": (404, False, False),
                   "http://bad/3": (None, False, True)}


def test_fetch_status_takes_latest_attempt(spark):
    rows = [(1, "u", 503, "2021-01-01 00:00:00", None), (2, "u", 200, "2021-01-02 00:00:00", "<p>x</p>"),
            (3, "v", 404, "2021-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "fetch_id long, url string, status int, fetched_at string, html string") \
              .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.url: (r.attempts, r.final_status, r.has_html) for r in fetch_status(df).collect()}
    assert got == {"u": (2, 200, True), "v": (1, 404, False)}
