"""Quality rules with thresholds learnt from the corpus itself.

Each document gets a few plain measures. Quantile sketches of them per
language and source are merged into sketches per language, and fences around
the middle half of each group replace fixed cut-offs: what is ordinary for a
source passes, what lies far outside is rejected. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import free_name, stored

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Measure: the least distance of a fence from the quartiles' middle, so that a
# group of near-equal documents does not reject small differences.
MEASURES = {
    "symbol_share": 0.05,  # symbols per character of words
    "repeat_share": 0.25,  # words in repeated windows, of all words
    "dup_line_share": 0.50,  # repeated lines, of all lines with words
    "mean_word_chars": 4.0,
}
FENCE = 4.0  # interquartile ranges beyond the quartiles
FULL_GROUP = 200  # documents; the fences of smaller groups lean towards their language's, the more the smaller they are


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in ``window``-word runs that the array holds twice or more, first ones included.

    ``window`` is a power of two: hashes of runs are joined from runs of half
    the length, and the last step is skipped where no half run repeats.
    """
    def covered(places: Column) -> Column:
        # each run covers the words up to the next repeated run, at most its own length
        steps = F.zip_with(F.slice(places, 2, F.size(places)), places,
                           lambda after, place: F.when(after.isNull(), window).otherwise(F.least(after - place, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(runs: Column) -> Column:
        ordered = F.array_sort(F.zip_with(runs, F.sequence(F.lit(0), F.size(runs) - 1),
                                          lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return _bound(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["run"] == x["run"]) | (F.get(s, i + 1)["run"] == x["run"])),
            lambda x: x["at"])))

    def if_repeated(runs: Column, then) -> Column:
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), then(runs)).otherwise(0)

    def joined(runs: Column, size: int) -> Column:
        return _bound(runs, lambda r: F.zip_with(
            F.slice(r, 1, F.greatest(F.size(r) - size, F.lit(0))),
            F.slice(r, size + 1, F.greatest(F.size(r) - size, F.lit(0))), lambda a, b: F.xxhash64(a, b)))

    runs, size = F.transform(words, lambda w: F.xxhash64(w)), 1
    while 2 * size < window:
        runs, size = joined(runs, size), 2 * size
    whole = lambda half: _bound(joined(half, size), lambda r: if_repeated(r, lambda x: _bound(places(x), covered)))
    return F.when(F.size(words) >= window, _bound(runs, lambda half: if_repeated(half, whole))).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word, and those
    equal to an earlier one) and ``n_repeat_words`` (see ``repeated_words``).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return F.struct(
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        _bound(words, lambda x: F.struct(
            F.size(x).cast("long").alias("n_words"),
            F.length(F.array_join(x, "")).cast("long").alias("word_chars"),
            repeated_words(x).cast("long").alias("n_repeat_words"))).alias("words"))


def group_fences(measures: DataFrame) -> DataFrame:
    """Lower and upper fence of each measure per language and source, from merged quantile sketches.

    A few documents say little about what is ordinary for their source, so its
    own fences count in proportion to its size, up to ``FULL_GROUP`` documents,
    and those of its language for the rest.
    """
    sketches = measures.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_language = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    joined = sketches.join(by_language.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))

    own = F.least(F.col("n") / FULL_GROUP, F.lit(1.0))

    def around(sketch: str, least: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest((high - low) * FENCE, F.lit(least))
        return low - reach, high + reach

    def fences(measure: str, least: float) -> Column:
        low, high = (own * a + (1 - own) * b for a, b in zip(around(measure, least), around(f"all_{measure}", least)))
        return F.struct(low.alias("low"), high.alias("high")).alias(f"{measure}_fence")

    return joined.select(F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"),
                         *[fences(m, least) for m, least in MEASURES.items()])


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated windows. Of
    the others, ``kept`` marks those whose measures all lie within the fences of
    their language and source. Null languages and sources form groups of their
    own; a null text has no words and fails. Repeated rows are judged alike.
    """
    counts = F.col("counts")
    words, chars = counts["words"]["n_words"], counts["words"]["word_chars"]
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    plain = docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("counts")).select(
        "doc_id", "lang", "source", words.alias("n_words"), chars.alias("word_chars"),
        counts["n_symbols"].alias("n_symbols"), counts["lines"]["n_dup_lines"].alias("n_dup_lines"),
        counts["words"]["n_repeat_words"].alias("n_repeat_words"), counts["lines"]["n_lines"].alias("n_lines"))
    measures = stored(plain, "quality").withColumns({
        "symbol_share": share(F.col("n_symbols"), F.col("word_chars")),
        "repeat_share": share(F.col("n_repeat_words"), F.col("n_words")),
        "dup_line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
        "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    })
    fences = group_fences(measures.where(~F.col("base_failed")))
    inside = F.lit(True)
    for measure in MEASURES:
        inside &= F.col(measure).between(F.col(f"{measure}_fence.low"), F.col(f"{measure}_fence.high"))
    judged = measures.join(fences, F.col("lang").eqNullSafe(F.col("fence_lang"))
                           & F.col("source").eqNullSafe(F.col("fence_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Documents with a null ``doc_id`` share one verdict: they stay only if all are kept.
    """
    name = free_name(docs, "judged_id")
    bad = judge_quality(docs).where(~F.col("kept")).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad[name]), "left_anti")
