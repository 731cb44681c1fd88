"""PII detection with Spark expressions: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    when,
)

from tellerline.llm.expressions import bind_once, find_regex_matches


@dataclass(frozen=True)
class PiiType:
    """A PII category. `clue` is a prefilter that any matching text must pass; `normal_form` canonicalises values."""

    kind: str
    pattern: str
    clue: Callable[[Column], Column]
    normal_form: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic runtime and stack
# overflows on very long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
        normal_form=lower,
        is_valid=lambda address: lit(True),
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue=lambda text: text.rlike(r"\.[0-9]"),
        normal_form=lambda address: address,
        is_valid=_has_valid_octets,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        clue=lambda text: text.rlike("[0-9]"),
        normal_form=_extract_digits,
        is_valid=_is_card_number,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=lambda text: text.contains("+"),
        normal_form=_extract_digits,
        is_valid=lambda digits: length(digits).between(9, 15),
    ),
)


def find_pii(text: Column) -> Column:
    """Return all valid PII matches sorted by start, as `find_regex_matches` structs with `kind` and normalised `value`.

    Matches of the same kind never overlap, but matches of different kinds may. An invalid match is dropped without
    being searched for a shorter valid one. Null text has no matches.
    """

    def find_valid_matches(pii_type: PiiType) -> Column:
        def normalize_and_label(match: Column) -> Column:
            normalized = match.withField("value", pii_type.normal_form(match["value"]))
            return normalized.withField("kind", lit(pii_type.kind))

        candidates = transform(
            find_regex_matches(text, pii_type.pattern), normalize_and_label
        )
        valid_matches = F.filter(
            candidates, lambda match: pii_type.is_valid(match["value"])
        )
        return when(pii_type.clue(text), valid_matches).otherwise(array())

    return bind_once(concat(*map(find_valid_matches, PII_TYPES)), sort_array)
