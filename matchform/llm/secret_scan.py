r"""Find credentials in documents with regular expressions and a trigram index.

For each rule, the trigrams that any match must hold are derived from its
pattern as alternatives of sets.  The index lists, for each of these trigrams,
the documents that hold it.  Intersecting the lists of a set and uniting those of
the alternatives gives the documents in which the rule's expression has to run.
A rule without such trigrams, like a run of hexadecimal digits, reads all texts.

Everything runs in DataFrame functions.  Inputs: a null text is empty and has no
spans.  Repeated rows each get their own result.  Other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.arrays import in_blocks, running, with_value

SPAN = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNMENT = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=12,
)
# These match whole runs, so asking for their least length here skips the many short ones.
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{14,}")
HEX_RUN = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_RUN)

#: Documented formats of credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"ghp_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{24,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def literal_choices(pattern: str) -> list[list[str]]:
    """Alternatives of texts that a match must hold: ``a(bc|de?)f`` gives ``abcf`` or ``ad`` with ``f``.

    Reads plain characters, groups, alternatives and repeats; what it can't read
    (classes, escapes for classes) only parts the texts around it.
    """
    tree = re._parser.parse(pattern)  # the standard library's reading of the pattern

    def read(items) -> list[list[str]]:
        """Each alternative as texts with breaks between them."""
        choices = [[""]]
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                parts = [[chr(value)]]
            elif name == "SUBPATTERN":
                parts = read(value[3])
            elif name == "BRANCH":
                parts = [c for branch in value[1] for c in read(branch)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0]:
                parts = [[*c, ""] for c in read(value[2])]
            else:
                parts = [["", ""]]
            choices = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(choices, parts)]
        return choices

    return read(tree)


def trigram_query(rule: Rule) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which any document with a match holds whole; empty: read all."""
    sets = []
    for texts in literal_choices(rule.pattern):
        lower = [t.lower() for t in texts]
        sets.append(frozenset(t[i : i + 3] for t in lower for i in range(len(t) - 2)))
    return list(dict.fromkeys(sets)) if all(sets) else []


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The lists of the index as rows: ``trigram, doc_id``, for every trigram that a rule asks for."""
    trigrams = sorted({t for rule in rules for s in trigram_query(rule) for t in s})
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``candidate, kinds``: the documents that a rule's expression must read, by the index."""
    sets = [(rule.kind, n, s) for rule in rules for n, s in enumerate(trigram_query(rule))]
    wanted = F.array(*(F.struct(F.lit(t).alias("trigram"), F.lit(k).alias("kind"), F.lit(n).alias("choice"), F.lit(len(s)).alias("size")) for k, n, s in sets for t in sorted(s)))
    wanted = index.sparkSession.range(1).select(F.inline(wanted))
    whole = (
        index.join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "kind", "choice", "size")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = size")
    )
    return whole.groupBy(F.col("doc_id").alias("candidate")).agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, number: int, rule: Rule) -> Column:
    """Places of a rule's matches in ``text``, in code points: ``start, rule, end, kind``."""
    pattern = F.lit(rule.pattern)
    # Between the matches are gaps, one more than matches.
    sizes = [F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length) for group in (0, rule.group)]
    found = F.arrays_zip(F.transform(F.split(text, rule.pattern), F.length).alias("gap"), sizes[0].alias("size"), sizes[1].alias("value"))

    def places(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        long_enough = F.filter(F.arrays_zip(matches.alias("match"), ends.alias("end")), lambda m: m["match"]["value"] >= rule.least)
        return F.transform(
            long_enough,
            lambda m: F.struct((m["end"] - m["match"]["size"]).alias("start"), F.lit(number).alias("rule"), m["end"].alias("end"), F.lit(rule.kind).alias("kind")),
        )

    spans = with_value(F.filter(found, lambda m: m["size"].isNotNull()), places)
    return F.when(F.rlike(text, pattern), spans).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` and ``spans``: an array of ``start, rule, end, kind`` in that order.

    ``rule`` is the rule's place in ``rules``; spans of different rules may overlap.
    A column ``spans`` of ``docs`` is replaced.
    """
    to_read = candidates(trigram_index(docs, rules), rules)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    spans = []
    for number, rule in enumerate(rules):
        places = rule_spans(text, number, rule)
        if trigram_query(rule):
            places = F.when(F.array_contains("kinds", rule.kind), places).otherwise(F.array().cast(SPAN))
        spans.append(places)
    joined = docs.select(F.struct("*").alias("doc")).join(to_read, F.col("doc.doc_id").eqNullSafe(F.col("candidate")), "left")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "spans"]
    return joined.select(*kept, F.array_sort(F.concat(*spans)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, or each group of overlapping ones, replaced by its first one's kind in brackets."""
    segment = "struct<from:int,to:int,mark:string>"  # what stays of the text, and what follows it

    def segments(ends: Column, found: Column) -> Column:
        covered = F.concat(F.array(F.lit(0)), ends)  # how far the spans before each one reach
        all_spans = F.arrays_zip(found.alias("span"), covered.alias("from"))
        apart = F.filter(all_spans, lambda z: z["span"].isNull() | (z["span"]["start"] >= z["from"]))
        mark = lambda z: F.coalesce(F.concat(F.lit("["), z["span"]["kind"], F.lit("]")), F.lit(""))
        return F.transform(apart, lambda z: F.struct(z["from"], F.coalesce(z["span"]["start"], F.length(text)), mark(z)).cast(segment))

    def cut(block: Column) -> Column:
        first, last = F.element_at(block, 1)["from"], F.element_at(block, -1)["to"]
        part = F.substring(text, first + 1, last - first)
        kept = lambda p: F.transform(block, lambda s: F.concat(F.substring(p, s["from"] - first + 1, s["to"] - s["from"]), s["mark"]))
        return F.array_join(with_value(part, kept), "")

    ends = lambda found: running(found["end"], F.greatest)
    parts = with_value(spans, lambda found: with_value(ends(found), lambda e: segments(e, found)))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(with_value(parts, in_blocks), cut), "")).otherwise(text)


def redact_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by their kinds in brackets; null texts stay null."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), "doc_id", "text"), rules)
    text = redacted(F.col("text"), F.col("spans"))
    return found.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
