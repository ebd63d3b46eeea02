"""Find credentials in texts through an inverted index of trigrams.

Every rule is a regular expression, from which a Boolean query is derived: alternatives of trigrams that a matching text
must contain. The index lists, for each trigram that some query asks for, the texts that have it. Intersecting these lists
leaves a few candidate texts for each rule, and only they meet the expression. A rule without fixed parts, such as
a long run of hexadecimal digits, has no such query and scans all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import row_key, saved, without


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. A match of ``pattern`` counts if its group ``group`` has ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", "[0-9a-f]+", 0, 32),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
# A part of an expression that stands for more strings than this counts as unknown.
MOST_STRINGS = 64


def fixed_parts(parsed: Iterable[tuple]) -> list[set[str]]:
    """What a parsed expression surely contains, in order: each part as all strings that may stand there.

    An empty set parts them where anything may stand, so an expression without one has a single part: all that it matches.
    """
    parts = [{""}]

    def add(inner: list[set[str]]) -> None:
        joined = {a + b for a in parts[-1] for b in inner[0]}
        parts.extend([set(), *inner] if len(joined) > MOST_STRINGS else inner[1:])
        if len(joined) <= MOST_STRINGS:
            parts[-len(inner)] = joined

    for kind, value in parsed:
        unknown, name = [{""}, set(), {""}], str(kind)
        if name == "LITERAL":
            add([{chr(value)}])
        elif name == "IN":
            add([{chr(c) for _, c in value}] if all(str(k) == "LITERAL" for k, _ in value) else unknown)
        elif name == "SUBPATTERN":
            add(fixed_parts(value[-1]))
        elif name == "BRANCH":
            ways = [fixed_parts(way) for way in value[1]]
            add([set().union(*(way[0] for way in ways))] if all(len(way) == 1 for way in ways) else unknown)
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, inner = value[0], value[1], fixed_parts(value[2])
            if (least, most) == (0, 1) and len(inner) == 1:
                add([inner[0] | {""}])
            else:
                for part in [inner] * (least > 0) + [unknown]:
                    add(part)
        elif name != "AT":
            add(unknown)
    return parts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches ``pattern`` has all trigrams of one set. No sets: nothing is known."""
    try:
        parts = fixed_parts(regex_parser.parse(pattern))
    except re.error:  # Spark's expressions know more than Python's
        return []
    best = max(parts, key=lambda part: min(map(len, part), default=0))
    sets = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in map(str.lower, best)}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_index(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The postings ``trigram``, ``row`` of all trigrams that the queries of ``rules`` name."""
    wanted = sorted({t for rule in rules for query in trigram_query(rule.pattern) for t in query})
    folded = without(texts, "folded")
    return (
        texts.select("row", F.lower("text").alias(folded))
        .select("row", F.explode(F.filter(F.array(*map(F.lit, wanted)), lambda t: F.contains(F.col(folded), t))).alias("trigram"))
        .distinct()
    )


def candidates(index: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Texts that may match an indexed rule: ``row`` and ``kinds``, the rules to try."""
    queries = [
        (rule.kind, k, trigram, len(query)) for rule in rules for k, query in enumerate(trigram_query(rule.pattern)) for trigram in sorted(query)
    ]
    asked = index.sparkSession.createDataFrame(queries, "kind string, query int, trigram string, size int")
    return (
        index.join(F.broadcast(asked), "trigram")
        .groupBy("row", "kind", "query", "size")
        .count()
        .where("count = size")
        .groupBy("row")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def match_spans(text: Column, rule: SecretRule) -> Column:
    """Places of a rule's matches: an array of (start, kind, end) in characters, the end exclusive."""
    pattern = F.lit(rule.pattern)
    found, groups = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (0, rule.group))
    # The text is what stands between the matches and the matches, in turn.
    between = F.split(text, rule.pattern, -1)
    sizes = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("all"), groups.alias("part")), lambda gap, m: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(m["all"]).alias("size"), F.char_length(m["part"]).alias("part")))
    none = F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int>>)")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(before: Column, m: Column) -> Column:
        start = before["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), (start + m["size"]).alias("end"))
        kept = F.when(m["part"] >= rule.shortest, F.concat(before["spans"], F.array(span))).otherwise(before["spans"])
        return F.struct((start + m["size"]).alias("at"), kept.alias("spans"))

    return F.aggregate(sizes, state, step, lambda done: done["spans"])


def joined_spans(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then in the order of ``kinds``; other kinds are left out."""
    order = F.array(*map(F.lit, kinds))
    rank = F.transform(
        F.filter(spans, lambda s: F.array_contains(order, s["kind"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return F.array_join(F.transform(F.array_sort(rank), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end) for each match of ``rules``, to ``documents``.

    Matches of one rule do not overlap; the leftmost counts. Places are code points of the whole ``text``. Null and empty texts
    have none. A column called ``secrets`` is replaced.
    """
    documents = documents.drop("secrets")
    row, kinds = without(documents, "secret_row"), without(documents, "secret_kinds")
    found = saved(candidates(trigram_index(documents.select(row_key("text").alias("row"), "text"), rules), rules), "secret_scan")
    tried = documents.withColumn(row, row_key("text")).join(found.select(F.col("row").alias(row), F.col("kinds").alias(kinds)), row, "left")
    none = F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int>>)")
    spans = []
    for rule in rules:
        if trigram_query(rule.pattern):
            may_match = F.array_contains(kinds, rule.kind)
        else:
            may_match = F.col("text").rlike(rule.pattern.removesuffix("+") + f"{{{rule.shortest},}}" if rule.pattern.endswith("]+") else rule.pattern)
        spans.append(F.when(may_match, match_spans(F.col("text"), rule)).otherwise(none))
    return tried.withColumn("secrets", F.concat(*spans)).drop(row, kinds)
