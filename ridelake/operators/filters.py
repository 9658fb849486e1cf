"""Row filters used by the cleaning rules.

A comparison with NULL is not true, so every range rule also removes NULLs.
Rules are kept as named Column predicates so the same rule can filter rows,
count survivors in a funnel, or tag the first rule a quarantined row fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named cleaning rule; ``predicate`` is true for rows that pass."""

    name: str
    predicate: Column


def in_range(c: Column | str, lo=None, hi=None, closed: bool = True) -> Column:
    """``lo <= c <= hi`` (or strict when not ``closed``); a missing bound is open."""
    c = F.col(c) if isinstance(c, str) else c
    parts = []
    if lo is not None:
        parts.append(c >= lo if closed else c > lo)
    if hi is not None:
        parts.append(c <= hi if closed else c < hi)
    if not parts:
        return c.isNotNull()
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def all_present(*cols: str) -> Column:
    """True when every listed column is non-NULL."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def passes_all(rules: list[Rule]) -> Column:
    """True only when every rule is true (NULL counts as failing)."""
    out = F.lit(True)
    for r in rules:
        out = out & F.coalesce(r.predicate, F.lit(False))
    return out


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep rows passing every rule.

    A filter drops rows whose predicate is NULL, so the plain conjunction is
    enough here; Catalyst splits it and pushes each comparison to the scan.
    """
    if not rules:
        return df
    cond = rules[0].predicate
    for r in rules[1:]:
        cond = cond & r.predicate
    return df.where(cond)


def first_failed_rule(rules: list[Rule]) -> Column:
    """Name of the first rule a row fails, NULL when it passes them all."""
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(~F.coalesce(r.predicate, F.lit(False)), F.lit(r.name)).otherwise(out)
    return out
