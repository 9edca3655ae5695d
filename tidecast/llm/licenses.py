"""Find licence statements with ordered signature rules.

Texts that hold no keyword of any rule cost one look for each keyword. In the
others, each rule whose keyword occurs marks its places; a place that lies
inside another of the same or a better level is suppressed, so "CC BY-NC 4.0"
is not also reported as plain "CC BY-NC". The work is one projection over the
text column: nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.license_rules import RULES, Rule

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
SEPARATORS = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"
MARK = "\x01"  # never part of a word
CERTAINTY = {1: 1.0, 2: 0.8, 3: 0.4}  # score of a text whose best place is of this level
PLACE = "struct<start:int,stop:int,level:int,rule:int,label:string,base:boolean>"


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def _rule_groups(rules: Sequence[Rule]) -> Column:
    groups: dict[tuple[str, ...], list[dict]] = {}
    for number, rule in enumerate(rules):
        groups.setdefault(rule.keywords, []).append({
            "pattern": f"(?<= )(?:{rule.pattern})(?= )", "level": rule.level, "rule": number,
            "label": rule.label, "base": rule.base})
    schema = ("array<struct<keywords:array<string>,rules:"
              "array<struct<pattern:string,level:int,rule:int,label:string,base:boolean>>>>")
    return F.from_json(F.lit(json.dumps([{"keywords": k, "rules": v} for k, v in groups.items()])), schema)


def _places(words: Column, rule: Column) -> Column:
    """Where one rule matches, in words from 0; ``words`` has a space before, between and after them."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{MARK}$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(MARK), i - 1)), lambda i: i.isNotNull())
    place = lambda start, hit: F.struct(
        start.alias("start"), (start + F.size(F.split(hit, " "))).alias("stop"),
        rule["level"].alias("level"), rule["rule"].alias("rule"), rule["label"].alias("label"), rule["base"].alias("base"))
    return F.when(F.regexp_like(words, rule["pattern"]),
                  F.zip_with(starts, F.regexp_extract_all(words, rule["pattern"], F.lit(0)), place)).otherwise(
                      F.array().cast(f"array<{PLACE}>"))


def _unsuppressed(places: Column) -> Column:
    """Base places, and those that lie in no other place of the same or a better level.

    Longer places come first among those that start together, so one pass that
    keeps the furthest end of each level finds every container.
    """
    ordered = F.array_sort(places, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["stop"] != b["stop"], b["stop"] - a["stop"])
                           .when(a["level"] != b["level"], a["level"] - b["level"]).otherwise(a["rule"] - b["rule"]))
    levels = sorted(CERTAINTY)

    def step(state: Column, place: Column) -> Column:
        inside = F.lit(False)
        for level in levels:
            inside |= (place["level"] >= level) & (state[f"end{level}"] >= place["stop"])
        ends = [F.when(~place["base"] & (place["level"] == level), F.greatest(state[f"end{level}"], place["stop"]))
                .otherwise(state[f"end{level}"]).alias(f"end{level}") for level in levels]
        kept = F.when(place["base"] | ~inside, F.concat(state["kept"], F.array(place))).otherwise(state["kept"])
        return F.struct(*ends, kept.alias("kept"))

    start = F.struct(*[F.lit(-1).alias(f"end{level}") for level in levels],
                     F.array().cast(f"array<{PLACE}>").alias("kept"))
    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def license_places(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Licence statements in a text: first and last word (exclusive), level, rule number, label and whether base.

    Words are runs of digits, letters and all characters beyond ASCII. A null
    text has no places.
    """
    none = F.array().cast(f"array<{PLACE}>")

    def scan(words: Column) -> Column:
        groups = F.filter(_rule_groups(rules), lambda g: F.forall(
            g["keywords"], lambda k: F.contains(words, F.concat(F.lit(" "), k))))
        return _unsuppressed(F.flatten(F.transform(
            groups, lambda g: F.flatten(F.transform(g["rules"], lambda r: _places(words, r))))))

    def gate(lower: Column) -> Column:
        words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, SEPARATORS, " ")), F.lit(" "))
        firsts = {rule.keywords[0] for rule in rules}
        possible = F.lit(False)
        for keyword in sorted(k for k in firsts if not any(other in k for other in firsts - {k})):
            possible |= F.contains(lower, F.lit(keyword))
        return F.when(possible, _bound(words, scan)).otherwise(none)

    return _bound(F.lower(F.coalesce(text, F.lit(""))), gate)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, its licence labels and a score.

    ``n_base`` counts the places of base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest start among them, else null.
    ``base_labels`` and ``labels`` are distinct labels, sorted and joined by
    commas, empty where there are none. ``score`` is the certainty of the best
    place. ``places`` holds all of them. Repeated rows give repeated results.
    """
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    score = F.lit(0.0)
    for level in sorted(CERTAINTY, reverse=True):
        score = F.when(F.exists("places", lambda p: p["level"] == level), CERTAINTY[level]).otherwise(score)
    found = docs.select("doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
                        license_places(F.col("text"), rules).alias("places"))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        score.alias("score"), "places")
