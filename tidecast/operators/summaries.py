"""Extractive summaries: the most telling sentences of a text, in source order.

Each sentence gets a score from four parts, each in [0, 1]:

* title overlap: share of the title's content words found in the sentence;
* keyword weight: mean over the sentence's content words of the word's count
  in the whole text divided by the text's highest word count;
* length: 1 - |words - 20| / 20, floored at 0 (about twenty words is ideal);
* position: 1 - (index / number of sentences), earlier sentences first.

score = 1.5 * title + 2.0 * keyword + 0.5 * length + 1.0 * position. The
``k`` best sentences (ties to the earlier one) are joined in their original
order.

A summary depends only on its own document, and a document is one row, so
the scoring runs as a map-only, Arrow-batched pandas function: no word or
sentence is shuffled, and a long article costs time linear in its length.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.text import STOP_WORDS

WEIGHTS = {"title": 1.5, "keyword": 2.0, "length": 0.5, "position": 1.0}
IDEAL_LENGTH = 20
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_WORD = re.compile(r"[^a-z']+")
_STOP = frozenset(STOP_WORDS)

# The scorer travels with the task, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_TYPE = T.StructType([T.StructField("n_sentences", T.IntegerType()),
                             T.StructField("summary", T.StringType())])


def _content_words(text: str) -> list[str]:
    return [w for w in _WORD.split(text.lower()) if w and w not in _STOP]


def summarize_text(title: str | None, text: str | None, k: int = 5) -> tuple[int, str | None]:
    """(number of sentences, summary) of one text by the rules above."""
    if not text:
        return 0, None
    sentences = [s for s in _SENTENCE_END.split(text.strip()) if s]
    if not sentences:
        return 0, None
    words = [_content_words(s) for s in sentences]
    counts = Counter(w for ws in words for w in ws)
    top = max(counts.values()) if counts else 1
    title_words = set(_content_words(title or ""))
    n = len(sentences)
    scored = []
    for i, (s, ws) in enumerate(zip(sentences, words)):
        title_share = len(set(ws) & title_words) / len(title_words) if title_words else 0.0
        keyword = sum(counts[w] / top for w in ws) / len(ws) if ws else 0.0
        length = max(0.0, 1 - abs(len(s.split()) - IDEAL_LENGTH) / IDEAL_LENGTH)
        position = 1 - i / n
        score = (WEIGHTS["title"] * title_share + WEIGHTS["keyword"] * keyword
                 + WEIGHTS["length"] * length + WEIGHTS["position"] * position)
        scored.append((-score, i))
    chosen = sorted(i for _, i in sorted(scored)[:k])
    return n, " ".join(sentences[i] for i in chosen)


def summary_column(title: str, text: str, k: int = 5):
    """Column struct(n_sentences, summary) computed batch by batch with pandas."""
    @F.pandas_udf(SUMMARY_TYPE)
    def run(titles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [summarize_text(t if isinstance(t, str) else None, x if isinstance(x, str) else None, k)
                for t, x in zip(titles, texts)]
        return pd.DataFrame(rows, columns=["n_sentences", "summary"])
    return run(F.col(title), F.col(text))


def summarize(docs: DataFrame, key: str, title: str, text: str, k: int = 5) -> DataFrame:
    """Per document: ``n_sentences`` and ``summary``, the k best sentences in source order."""
    return docs.select(key, summary_column(title, text, k).alias("_s")) \
               .select(key, F.col("_s.n_sentences").alias("n_sentences"), F.col("_s.summary").alias("summary"))
