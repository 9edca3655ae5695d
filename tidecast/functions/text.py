"""Text expressions for the article corpus, all native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# NLTK's English stop-word list (179 words), in its published order. Negations
# and the fragments left when apostrophes are blanked (s, t, ll, isn, ...) are
# on it, so they drop out of the corpus.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're",
    "you've", "you'll", "you'd", "your", "yours", "yourself", "yourselves", "he",
    "him", "his", "himself", "she", "she's", "her", "hers", "herself", "it", "it's",
    "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "that'll", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because",
    "as", "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above", "below",
    "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such",
    "no", "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s",
    "t", "can", "will", "just", "don", "don't", "should", "should've", "now", "d",
    "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't",
    "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn",
    "mustn't", "needn", "needn't", "shan", "shan't", "shouldn", "shouldn't", "wasn",
    "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
)

# Characters the corpus cleaner keeps: ASCII letters, the six ASCII symbols
# between 'Z' and 'a' ([ \ ] ^ _ `), and white space. Everything else,
# digits, apostrophes and accented letters included, becomes a space.
_NOT_KEPT = r"[^A-Za-z\[\\\]^_`\s]"

# ASCII punctuation except the apostrophe, plus white space: where the
# vocabulary tokenizer splits.
_TOKEN_SPLIT = r"""[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\s]+"""


def normalize_text(col: Column | str) -> Column:
    """Lower-case, then blank every character that is not kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), _NOT_KEPT, " ")


def remove_stopwords(col: Column | str, words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Split on white space, drop stop words and empty pieces, join with single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, r"\s+")
    kept = F.filter(pieces, lambda w: (w != F.lit("")) & ~w.isin(*words))
    return F.array_join(kept, " ")


def clean_text(col: Column | str) -> Column:
    """The corpus text: normalised, stop words removed; '' when nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(remove_stopwords(normalize_text(c)), F.lit(""))


def tokenize(col: Column | str) -> Column:
    """Lower-case and split on white space and ASCII punctuation but the apostrophe."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(F.coalesce(c, F.lit(""))), _TOKEN_SPLIT)
    return F.filter(pieces, lambda w: w != F.lit(""))


def pad_sequence(ids: Column | str, maxlen: int = 200, value: int = 0) -> Column:
    """Keep the last ``maxlen`` ids, or append ``value`` up to ``maxlen``."""
    c = F.col(ids) if isinstance(ids, str) else ids
    n = F.size(c)
    tail = F.slice(c, F.greatest(n - F.lit(maxlen - 1), F.lit(1)), F.lit(maxlen))
    pad = F.array_repeat(F.lit(value), F.greatest(F.lit(maxlen) - n, F.lit(0)))
    return F.when(n >= maxlen, tail).otherwise(F.concat(c, pad))
