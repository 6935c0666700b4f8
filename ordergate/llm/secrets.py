"""Secret scanning through a trigram index, in DataFrame operations only.

Each rule's regular expression is turned into a Boolean query: every match must contain one
of some sets of trigrams.  The inverted index holds, for each trigram that a query names, the
texts that contain it.  Intersecting its postings leaves few candidates, and only they are
matched against the expression.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as regex_parser
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.llm.storage import stored

MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    The pattern must mean the same to Java and Python and never match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials assigned to a telling name, cloud access keys, and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Private key headers and the access tokens of a code host.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

Clause = frozenset[frozenset[str]]


def _clause(literals: Iterable[str]) -> Clause | None:
    """Any of the literals' trigram sets; None if a literal is too short to have one."""
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in literals}
    return None if frozenset() in sets else frozenset(s for s in sets if not any(t < s for t in sets))


def _walk(parsed, clauses: list[Clause]) -> set[str] | None:
    """The strings that a part can match, if few; else None, with its needs added to clauses."""
    run: set[str] | None = {""}
    exact = True

    def close() -> None:
        nonlocal run, exact
        if run and (clause := _clause(run)):
            clauses.append(clause)
        run, exact = {""}, False

    for op, value in parsed:
        options: set[str] | None = None
        if op is sre.LITERAL:
            options = {chr(value).lower()}
        elif op is sre.IN and all(k is sre.LITERAL for k, _ in value):
            options = {chr(c).lower() for _, c in value}
        elif op is sre.SUBPATTERN:
            options = _walk(value[3], inner := [])
            if options is None:
                close()
                clauses.extend(inner)
        elif op is sre.BRANCH:
            branches = [_walk(branch, []) for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, part = value
            options = _walk(part, inner := [])
            if options is not None and (least, most) == (0, 1):
                options = options | {""}
            elif options is None or (least, most) != (1, 1):
                close()
                clauses.extend(inner if least else [])
                options = None
        if options is None:
            close()
        elif len(run) * len(options) > MOST_LITERALS:
            close()
            run = options
        else:
            run = {a + b for a in run for b in options}
    if exact:
        return run
    close()
    return None


def trigram_query(pattern: str) -> list[Clause]:
    """What every match needs, in lower case: for each clause, one of its sets of trigrams.

    An empty list means that no trigram is mandatory.
    """
    clauses: list[Clause] = []
    whole = _walk(regex_parser.parse(pattern), clauses)
    if whole and (clause := _clause(whole)):
        clauses.append(clause)
    return list(dict.fromkeys(clauses))


def build_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Postings (trigram, text_key) of the given trigrams, letters in either case.

    Texts are named by a 64-bit hash, so copies share their postings.
    """
    names = F.array(*[F.lit(t) for t in sorted(trigrams)])
    low = texts.select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("low"))
    return low.select("text_key", F.explode(F.filter(names, lambda t: F.col("low").contains(t))).alias("trigram")).distinct()


def candidates(index: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Intersect the postings: (text_key, kinds) of texts that can match rules with trigrams."""

    def has(grams: Iterable[str]) -> Column:
        return F.forall(F.array(*[F.lit(g) for g in sorted(grams)]), lambda g: F.array_contains("trigrams", g))

    kinds = []
    for rule in rules:
        needs = F.lit(True)
        for clause in trigram_query(rule.pattern):
            one = F.lit(False)
            for grams in sorted(clause, key=sorted):
                one = one | has(grams)
            needs = needs & one
        kinds.append(F.when(needs, F.lit(rule.kind)))
    by_text = index.groupBy("text_key").agg(F.collect_set("trigram").alias("trigrams"))
    return by_text.select("text_key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


SPAN = "struct<start: bigint, place: int, kind: string, stop: bigint>"


def spans_of(text: Column, rule: Rule, place: int) -> Column:
    """All matches of a rule in a text, leftmost and non-overlapping, as (start, place, kind, stop).

    Splitting at the matches gives the texts between them, and so the matches' positions.
    """
    pattern = F.lit(rule.pattern)
    step = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("told"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        stop = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        spans = F.when(x["told"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(step, start, add)["spans"])


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add a column with every secret of each text: an array of (start, place, kind, stop).

    Positions count code points and ``stop`` is exclusive; spans come by start, then in the
    order of the rules.  A null or empty text has none.
    """
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule]]
    trigrams = {t for query in queries.values() for clause in query for grams in clause for t in grams}
    found = stored(candidates(build_index(texts, trigrams), indexed), "secret-candidates")
    row = F.struct(*[F.col(c) for c in docs.columns])
    keyed = docs.select(row.alias("doc"), F.xxhash64(F.col(text)).alias("text_key")).join(found, "text_key", "left")
    whole = F.col("doc").getField(text)
    spans = [
        F.when(F.array_contains("kinds", rule.kind), spans_of(whole, rule, i)) if queries[rule] else spans_of(whole, rule, i)
        for i, rule in enumerate(rules)
    ]
    every = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return keyed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != into], every.alias(into))


def redacted(text: Column, secrets: Column, mask: str = "<redacted>") -> Column:
    """The text with every span of ``secrets`` replaced by a mask; overlapping spans count once."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, x: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        parts = F.when(x["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.lit(mask)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], x["stop"]).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)
