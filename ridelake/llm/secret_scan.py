"""Finding secrets in texts: known forms of credentials, and strings that look random.

Known forms are matched by patterns. Random-looking strings are found by their
Shannon entropy: from runs of characters of one class (hexadecimal digits, or the
characters of Base64) a window slides over the string, and the string is reported
if some window holds more bits per character than its class allows. When the
window moves, only the character that leaves and the one that enters are counted.
Strings on the allow-list, such as public checksums and examples, are left out.

Everything is made of Spark's functions and happens within a row: texts are not
shuffled, and texts without any candidate cost one pattern each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"
WINDOW = 20
#: Logarithms are kept as whole numbers of this fraction, so that sums stay exact while the window slides.
UNIT = 1 << 20
#: Sums over at most so many elements are made in one go.
CHUNK = 256


@dataclass(frozen=True)
class Form:
    """A known form: ``pattern`` and the least length of its group ``group`` (0: the whole match)."""

    kind: str
    pattern: str
    least: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A class of ``characters`` whose strings are suspicious above so many ``bits`` a character."""

    kind: str
    characters: str
    bits: float


FORMS = (
    Form(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Form("access", "AKIA[A-Z0-9]+", 18),
    # Shorter runs would be dropped one by one; runs do not touch, so none is hidden by them.
    Form("hex", "[0-9a-f]{16,}", 16),
)
#: A window of 20 random hexadecimal digits has about 3.4 bits a character, one of Base64 about 4.0;
#: long words and joined words have 3.0 to 3.7.
CLASSES = (CharacterClass("random_hex", "0-9A-Fa-f", 3.2), CharacterClass("random_text", "A-Za-z0-9+/_=-", 3.9))
#: Strings that are no secrets: named checksums, words joined in lower case, and alphabets or the word "example".
ALLOWED = (
    "(?i)^sha(1|256|384|512)[-=_]",
    "^[a-z/_=+-]+$",
    "(?i)example|0123456789|abcdefghij|xxxxx",
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _appended(sums: Column, by: Column) -> Column:
    return F.concat(sums, F.array(F.element_at(sums, -1) + by))


def _running(numbers: Column) -> Column:
    """The sum of all elements before each one, and of all; one element more than ``numbers``."""
    zero = F.lit(0).cast("bigint")

    def within(chunks: Column, starts: Column) -> Column:
        sums = F.transform(
            chunks, lambda chunk, i: F.slice(F.aggregate(chunk, F.array(F.get(starts, i)), _appended), 1, F.size(chunk))
        )
        return F.concat(F.flatten(sums), F.array(F.element_at(starts, -1)))

    def sums(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, lambda total, n: total + n))
        return _with(F.aggregate(totals, F.array(zero), _appended), lambda starts: within(chunks, starts))

    cuts = F.sequence(F.lit(0), F.floor(F.size(numbers) / CHUNK).cast("int"))
    return _with(F.transform(cuts, lambda i: F.slice(numbers, i * CHUNK + 1, CHUNK)), sums)


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points) and ``value`` of all matches, from left to right."""

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap).cast("bigint"))
        sizes = F.transform(found, lambda value: F.char_length(value).cast("bigint"))

        def spans(before: Column, within: Column) -> Column:
            # The text up to match i is made of i + 1 gaps and i matches.
            return F.transform(
                found,
                lambda value, i: F.struct(
                    (F.get(before, i + 1) + F.get(within, i)).alias("start"),
                    (F.get(before, i + 1) + F.get(within, i + 1)).alias("end"),
                    value.alias("value"),
                ),
            )

        return _with(_running(gaps), lambda before: _with(_running(sizes), lambda within: spans(before, within)))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _count(window: Column, character: Column) -> Column:
    return F.char_length(window) - F.char_length(F.replace(window, character, F.lit("")))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Most bits a character in any ``window`` successive characters of an ASCII string at least so long."""
    # n * log2(n) for a character seen n times; a window's entropy is log2(window) less their mean.
    log = F.array(*[F.lit(n * round(UNIT * math.log2(n)) if n else 0).cast("bigint") for n in range(window + 1)])

    def slide(raw: Column) -> Column:
        def part(start: Column | int, size: int) -> Column:
            # Bytes are found at once, while characters are counted from the string's start.
            return F.substring(raw, F.lit(start) if isinstance(start, int) else start, F.lit(size)).cast("string")

        def moved(total: Column, old: Column, leaving: Column, entering: Column) -> Column:
            left, joined = _count(old, leaving), _count(old, entering)
            change = F.get(log, left - 1) - F.get(log, left) + F.get(log, joined + 1) - F.get(log, joined)
            return total + F.when(leaving == entering, 0).otherwise(change)

        def step(state: Column, at: Column) -> Column:
            total = moved(state["total"], part(at, window), part(at, 1), part(at + window, 1))
            return _with(total, lambda t: F.struct(t.alias("total"), F.least(state["least"], t).alias("least")))

        first = F.aggregate(
            F.array_distinct(F.split(part(1, window), "")),
            F.lit(0).cast("bigint"),
            lambda total, c: total + F.get(log, _count(part(1, window), c)),
        )
        moves = F.octet_length(raw) - window
        starts = F.when(moves > 0, F.sequence(F.lit(1), moves)).otherwise(F.array().cast("array<int>"))
        begin = _with(first, lambda total: F.struct(total.alias("total"), total.alias("least")))
        return F.aggregate(starts, begin, step, lambda state: state["least"])

    return math.log2(window) - _with(string.cast("binary"), slide) / (UNIT * window)


def _spans(text: Column, pattern: str, rank: int, chosen: Callable[[Column], Column]) -> Column:
    """Spans of the matches whose text is ``chosen``; texts without a match are not cut up."""
    found = F.transform(
        F.filter(_matches(text, pattern), lambda m: chosen(m["value"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(SPAN)


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forms: Sequence[Form] = FORMS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``spans`` (``kind``, ``start``, ``end``, ``known``).

    Spans are the places of the ``forms`` (``known``; matches of one form do not
    overlap) and of strings of the ``classes`` with a window of high entropy, unless
    a pattern in ``allowed`` matches them. The allow-list does not touch known forms.
    Spans are in the order of their starts, then of ``forms`` and ``classes``. Places
    count code points from 0, the end is exclusive. A NULL text is an empty one,
    without secrets. Repeated rows and rows with a NULL key are judged each on its own.
    """

    def of_form(form: Form) -> Callable[[Column], Column]:
        return lambda value: F.char_length(F.regexp_extract(value, form.pattern, form.group)) >= form.least

    def of_class(kind: CharacterClass) -> Callable[[Column], Column]:
        # Conditions are checked in turn, so entropy is worked out for what the allow-list leaves.
        def suspicious(value: Column) -> Column:
            harmless = reduce(or_, [value.rlike(pattern) for pattern in allowed], F.lit(False))
            return F.when(harmless, False).otherwise(highest_entropy(value) >= kind.bits)

        return suspicious

    body = F.col("text")
    spans = [_spans(body, form.pattern, n, of_form(form)) for n, form in enumerate(forms)]
    for n, kind in enumerate(classes, len(forms)):
        spans.append(_spans(body, f"[{kind.characters}]{{{WINDOW},}}", n, of_class(kind)))
    kinds = F.array(*[F.lit(kind.kind) for kind in (*forms, *classes)])
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select(
        F.col("id").alias(key),
        F.transform(
            F.array_sort(F.concat(F.array().cast(SPAN), *spans)),
            lambda s: F.struct(
                F.get(kinds, s["rank"]).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                (s["rank"] < len(forms)).alias("known"),
            ),
        ).alias("spans"),
    )
