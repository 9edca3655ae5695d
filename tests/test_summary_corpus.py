"""Corpora made from article pages: the articles and their order follow SQL, the texts their pages."""

import os
import re

import pytest

from tests.compare import spark_matches_sql
from tidecast.functions.text import clean_text
from tidecast.plans import news
from tidecast.plans.context import context


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_corpus_holds_every_labelled_article_with_a_page(spark, tables):
    location = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    corpus = news.summary_corpus_build(spark, location)
    spark_matches_sql(corpus.select("news_url", "date", "polarity", "position", "part"),
                      news.SUMMARY_CORPUS_SQL, location, ["news_url"])
    assert corpus.where(~clean_text("summary").eqNullSafe(corpus.clean_text)).count() == 0


def test_summaries_are_sentences_of_the_page_and_rejects_have_reasons(spark, tiny):
    pages = {r.url: r.article_text for r in news.article_pages(context(spark, tiny)).collect()}
    corpus = news.summary_corpus_build(spark, tiny).collect()
    assert any(r.summary for r in corpus)
    for r in corpus:
        body = pages[r.news_url] or ""
        assert (r.summary == "") == (body == "")
        sentences = re.split(r"(?<=[.!?])\s+", r.summary)
        places = [body.find(sentence) for sentence in sentences]
        assert -1 not in places and len(sentences) <= 5, r.news_url
    rejects = spark.read.parquet(context(spark, tiny).path("enrich_rejects"))
    kept = news.article_enrich(spark, tiny).where("page_status = 'extracted'").count()
    assert rejects.count() + kept == news.news_data_retrieve(spark, tiny).count()
    assert {r.page_status for r in rejects.select("page_status").distinct().collect()} <= {
        "no body", "failed", "not downloaded"}
