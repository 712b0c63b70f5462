"""Finds e-mail addresses, IP addresses, card numbers and phone numbers with built-in Spark functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class IdentifierRule(NamedTuple):
    """A detection rule for one kind of identifier.

    `hint` prefilters texts, `pattern` finds matches, `valid` validates each match and `entity` normalises it.
    """

    name: str
    hint: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(match: Column) -> Column:
    """Check for 14 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = F.split(F.reverse(_extract_digits(match)), "")
    checksum = F.aggregate(
        F.transform(reversed_digits, to_luhn_value),
        F.lit(0),
        lambda acc, value: acc + value,
    )
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear-time and avoid
# recursion on very long runs of letters or digits.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        F.lower,
    ),
    IdentifierRule(
        "ip",
        lambda text: text.rlike(r"\.[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        lambda match: match,
    ),
    IdentifierRule(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
        _extract_digits,
    ),
    IdentifierRule(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        _extract_digits,
    ),
)


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return `kind`, `start`, `end` and `entity` for each valid match in the non-null `text` of each `document`.

    Each rule is applied independently and finds leftmost, non-overlapping matches. An invalid match is dropped without
    retrying a shorter one.
    """
    text = F.col("text")
    candidate_kinds = F.array(
        *[F.when(rule.hint(text), F.lit(rule.name)) for rule in IDENTIFIER_RULES]
    )
    candidates = texts.select(
        "document", "text", F.explode(candidate_kinds).alias("kind")
    ).where(F.col("kind").isNotNull())

    def dispatch_by_kind(build_expr: Callable[[IdentifierRule], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("kind") == rule.name, build_expr(rule))
                for rule in IDENTIFIER_RULES
            ]
        )

    matches = locate(
        candidates,
        ["document", "kind"],
        dispatch_by_kind(lambda rule: extract_matches_with_gaps(text, rule.pattern)),
    )
    valid_matches = matches.where(
        dispatch_by_kind(lambda rule: rule.valid(F.col("match")))
    )
    entity = F.concat_ws(
        ":", "kind", dispatch_by_kind(lambda rule: rule.entity(F.col("match")))
    )
    return valid_matches.select(
        "document", "kind", "start", "end", entity.alias("entity")
    )


def extract_matches_with_gaps(text: Column, pattern: str) -> Column:
    """Return an array of each `match` and the `gap` before it, ending with the trailing gap and a null match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"))


def locate(df: DataFrame, keys: list[str], matches: Column) -> DataFrame:
    """Explode the output of `extract_matches_with_gaps` into one row per match, with its code-point offsets.

    Input rows with the same keys are counted once.
    """
    exploded = df.select(*keys, F.posexplode(matches)).where(
        F.col("col.match").isNotNull()
    )
    exploded = (
        exploded.select(*keys, "pos", F.length("col.gap").alias("gap"), "col.match")
        .repartition(*keys)
        .distinct()
    )
    end = F.sum(F.col("gap") + F.length("match")).over(
        Window.partitionBy(*keys).orderBy("pos")
    )
    return exploded.select(
        *keys, "match", (end - F.length("match")).alias("start"), end.alias("end")
    )
