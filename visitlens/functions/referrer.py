"""Ordered first-match referrer rules.

A rule set is an ordered list of rules; a referrer gets the label of the first
rule that matches it.  ``equals`` and ``contains`` compare case-sensitively on
the untrimmed text and never match NULL; ``fallback`` matches everything.
Rules become one ``CASE WHEN`` expression, so classification stays inside
whole-stage code generation and needs no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EQUALS = "equals"
CONTAINS = "contains"
FALLBACK = "fallback"


@dataclass(frozen=True)
class Rule:
    match_kind: str
    pattern: str | None
    label: str


# The curated layer's four traffic sources, in evaluation order.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule(EQUALS, "$direct", "direct traffic"),
    Rule(CONTAINS, "opensea", "opensea"),
    Rule(CONTAINS, "abc", "abc"),
    Rule(FALLBACK, None, "other"),
)

DEFAULT_LABELS: tuple[str, ...] = tuple(rule.label for rule in DEFAULT_RULES)


def _condition(text: Column, rule: Rule) -> Column:
    """The rule's test; NULL for NULL text, which ``CASE WHEN`` treats as no match."""
    if rule.match_kind == EQUALS:
        return text == F.lit(rule.pattern)
    if rule.match_kind == CONTAINS:
        return text.contains(F.lit(rule.pattern))
    if rule.match_kind == FALLBACK:
        return F.lit(True)
    raise ValueError(f"unknown match kind {rule.match_kind!r}")


def matches(text: Column, rule: Rule) -> Column:
    """Boolean column: does ``rule`` match ``text``?  NULL text never matches."""
    return F.coalesce(_condition(text, rule), F.lit(False))


def classify(text: Column, rules: Sequence[Rule] = DEFAULT_RULES, default: str | None = None) -> Column:
    """Label of the first matching rule; ``default`` when none matches."""
    expr = None
    for rule in rules:
        if rule.match_kind == FALLBACK:
            label = F.lit(rule.label)
            return label if expr is None else expr.otherwise(label)
        cond = _condition(text, rule)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def rules_from_frame(rules: DataFrame, rule_set: str | None = None) -> dict[str, tuple[Rule, ...]]:
    """Read a rule table (rule_set, rule_order, match_kind, pattern, label) into ordered rule sets.

    The table is configuration, so it is brought to the driver once and turned
    into expressions.
    """
    if rule_set is not None:
        rules = rules.where(F.col("rule_set") == rule_set)
    rows = rules.select("rule_set", "rule_order", "rule_id", "match_kind", "pattern", "label").collect()
    by_set: dict[str, list] = {}
    for row in rows:
        by_set.setdefault(row["rule_set"], []).append(row)
    return {
        name: tuple(
            Rule(r["match_kind"], r["pattern"], r["label"])
            for r in sorted(members, key=lambda r: (r["rule_order"], r["rule_id"]))
        )
        for name, members in by_set.items()
    }


def label_sets(text: Column, rule_sets: dict[str, Iterable[Rule]]) -> Column:
    """Array of (rule_set, label) structs, one per rule set, for ``explode``/``inline``."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("rule_set"), classify(text, tuple(rules)).alias("label"))
            for name, rules in sorted(rule_sets.items())
        ]
    )
