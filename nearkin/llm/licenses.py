"""Find license notices in texts, in built-in expressions only and without a shuffle.

A text is reduced to its lower-cased words. Its keywords fetch the few signatures that could match,
and only their regular expressions are run. Overlapping matches are then resolved: one that lies inside
another is suppressed, and so is one that overlaps a remaining match of an earlier signature.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    lower,
    map_keys,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from nearkin.llm.license_signatures import SIGNATURES, Signature

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The only letters outside ASCII whose lower case holds an ASCII letter: the Kelvin sign and the dotted capital I.
ASCII_FOLDING_CHARS = "Kİ"

RULE_TYPE = "struct<priority: int, label: string, confidence: double, is_base: boolean, regex: string>"


def scan_licenses(
    text: Column | str, signatures: Sequence[Signature] = SIGNATURES
) -> Column:
    """Scan a whole text for ``signatures``, of which earlier ones take priority. The result is a struct:

    - ``n_words``: runs of ASCII letters, digits and non-ASCII characters.
    - ``detections``: the unsuppressed matches in text order, each with ``label``, ``confidence`` and its
      half-open range of words, ``start`` and ``end``. Of equal ranges, the earliest signature's stays.
    - ``base``: every match of a base signature, suppressed or not.
    - ``labels``: the sorted distinct labels of both.
    - ``score``: the highest confidence among both, or 0.

    A null text is empty. The result depends on the text alone, so it suits any table.
    """
    content = coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )
    for letter in ASCII_FOLDING_CHARS:
        content = replace(content, lit(letter), lit("�"))

    def scan(words: Column) -> Column:
        return _let(
            _find_matches(words, signatures),
            lambda matches: _summarise_matches(size(words), matches),
        )

    return _let(array_remove(split(lower(content), SEPARATORS), ""), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a ``value`` that is computed once, even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of numbers that are not negative, in a logarithmic number of passes."""

    def widen(totals: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, place: combine(
                total, coalesce(get(totals, place - reach), lit(0))
            ),
        )

    return _let(
        values,
        lambda known: aggregate(
            sequence(lit(0), floor(log2(size(known) + 1))), known, widen
        ),
    )


def _count_spaces(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit(" ")))).cast("bigint")


def _find_matches(words: Column, signatures: Sequence[Signature]) -> Column:
    """All matches of the signatures whose keyword is among ``words``: by start, then longest first, then priority."""
    gated = defaultdict(list)
    for priority, signature in enumerate(signatures):
        rule = signature._asdict() | {
            "priority": priority,
            "regex": f"(?<= )(?:{signature.pattern})(?= )",
        }
        for keyword in signature.keywords:
            gated[keyword].append(rule)
    rules_by_keyword = from_json(
        lit(json.dumps(gated)), f"map<string, array<{RULE_TYPE}>>"
    )

    def run_rules(keywords: Column) -> Column:
        rules = array_distinct(
            flatten(transform(keywords, lambda keyword: rules_by_keyword[keyword]))
        )
        spaced = when(
            size(keywords) > 0, concat(lit(" "), array_join(words, " "), lit(" "))
        )
        return _let(
            spaced,
            lambda text: flatten(
                transform(rules, lambda rule: _find_rule_matches(text, rule))
            ),
        )

    return sort_array(
        _let(array_intersect(words, map_keys(rules_by_keyword)), run_rules)
    )


def _find_rule_matches(spaced: Column, rule: Column) -> Column:
    """The matches of one rule. Every word follows a space, so counting spaces numbers the words."""

    def match(end: Column, inner: Column) -> Column:
        fields = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "is_base")
        ]
        return struct(
            (end - inner - 1).alias("start"),
            (-inner).alias("brevity"),
            *fields,
            end.alias("end"),
        )

    def located(inside: Column) -> Column:
        before = transform(
            F.slice(split(spaced, rule["regex"]), 1, size(inside)), _count_spaces
        )
        return zip_with(
            _prefix_scan(zip_with(before, inside, lambda gap, inner: gap + inner), add),
            inside,
            match,
        )

    return _let(
        transform(regexp_extract_all(spaced, rule["regex"], 0), _count_spaces), located
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Drop the matches that lie inside an earlier one. Those left rise strictly in both start and end."""

    def beyond_earlier(reach: Column) -> Column:
        return F.filter(
            matches,
            lambda match, place: (place == 0) | (match["end"] > get(reach, place - 1)),
        )

    return _let(_prefix_scan(matches["end"], greatest), beyond_earlier)


def _resolve_overlaps(matches: Column) -> Column:
    """Of ``_outermost`` matches, drop those that overlap one of an earlier signature."""

    def within(reach: Column) -> Column:
        def is_unbeaten(match: Column, place: Column) -> Column:
            def beats(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return overlaps & (other["priority"] < match["priority"])

            return ~exists(
                F.slice(matches, greatest(place + 1 - reach, lit(1)), 2 * reach + 1),
                beats,
            )

        return F.filter(matches, is_unbeaten)

    # Starts differ, so matches overlap only within as many places as the longest has further words.
    return _let((-array_min(matches["brevity"])).cast("int"), within)


def _summarise_matches(n_words: Column, matches: Column) -> Column:
    def public(found: Column) -> Column:
        names = ("label", "confidence", "start", "end")
        return transform(
            found, lambda match: struct(*[match[name].alias(name) for name in names])
        )

    def summarise(detections: Column) -> Column:
        base = F.filter(matches, lambda match: match["is_base"])
        both = concat(detections, base)
        return struct(
            n_words.cast("bigint").alias("n_words"),
            public(detections).alias("detections"),
            public(base).alias("base"),
            sort_array(array_distinct(both["label"])).alias("labels"),
            coalesce(array_max(both["confidence"]), lit(0.0)).alias("score"),
        )

    return _let(_let(_drop_nested_matches(matches), _resolve_overlaps), summarise)
