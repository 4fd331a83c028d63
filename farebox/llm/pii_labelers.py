"""PII kinds, the patterns that generate their candidate spans, and the labelers that vote on those spans.

All patterns run in linear time and constant stack space on any text. Where a simpler regex would backtrack or
recurse on very long input, a lookbehind or possessive quantifier is used instead; the matches are the same.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers, each written as a regex alternation.
GIVEN_NAMES = (
    "Ahmed|Ana|Anna|Antonio|Carlos|Carmen|Daniel|David|Elizabeth|Emma|Fatima|Hans|James|Jane|Jean|Jennifer|John|"
    "José|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|María|Marie|Mary|Michael|Mohammed|Paul|Peter|Pierre|Priya|"
    "Robert|Sarah|Sophie|Thomas|Ursula|Wei|William"
)
SURNAMES = (
    "Bernard|Brown|Chen|Davis|Doe|Dubois|Dupont|Fernández|Fischer|Garcia|García|González|Johnson|Jones|Khan|Kim|"
    "Lee|López|Martin|Martínez|Miller|Müller|Nguyen|Patel|Rodríguez|Schmidt|Schneider|Smith|Taylor|Wang|Weber|"
    "Williams|Wilson"
)
STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Terrace|Way"
)
NON_PERSON_TERMS = "Airport|Bank|City|Company|County|Inc|Kingdom|Ltd|Museum|Park|River|States|Station|University|York"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
CARD_ISSUERS = "2[2-7]|3[457]|4|5[1-5]|6011|62|65"
TOP_LEVEL_DOMAINS = "com|de|edu|es|fr|gov|info|io|net|org|uk"
# Context words indicating that the number or code that follows is not PII.
NEGATIVE_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|model|order|release|serial|sha[0-9]*|sku|version"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CARD_CUES = "account|amex|card|carte|karte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"


class PiiKind(NamedTuple):
    """Regexes for one PII kind: ``hint`` prefilters texts, ``pattern`` extracts candidates, labelers use the rest."""

    pattern: str
    hint: str
    cues: str
    needs_cue: bool = False
    strict_form: str | None = None
    known_starts: str | None = None
    known_ends: str | None = None


BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact|correo|courriel|e-?mail|from|mail|write",
        strict_form=r"[A-Za-z0-9][^@]*+@.*\.[A-Za-z]{2,24}",
        known_ends=TOP_LEVEL_DOMAINS,
    ),
    "ip": PiiKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="address|client|host|ip|login|server",
        strict_form=rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    ),
    "card": PiiKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        cues=_CARD_CUES,
        known_starts=CARD_ISSUERS,
    ),
    "phone": PiiKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        strict_form=r"\+[1-9].{8,20}",
    ),
    "account": PiiKind(
        r"(?<![0-9A-Za-z.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        hint="[0-9]",
        cues=_CARD_CUES,
        needs_cue=True,
        known_starts=CARD_ISSUERS,
    ),
    "address": PiiKind(
        r"(?<![0-9A-Za-z.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        hint="[0-9]",
        cues="address|adresse|deliver|dirección|lives|living|resides|ship",
        known_ends=STREET_TYPES,
        strict_form=rf".* (?:{STREET_TYPES})",
    ),
    "birth_date": PiiKind(
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        hint="[0-9]",
        cues="birth|birthday|born|dob|geboren|nacimiento|naissance",
        needs_cue=True,
    ),
    "iban": PiiKind(
        r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
        hint="[0-9]",
        cues="account|compte|cuenta|iban|konto|transfer",
        needs_cue=True,
        known_starts=IBAN_COUNTRIES,
    ),
    "local_phone": PiiKind(
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        strict_form=r"\(?[2-9][0-9]{2}[). -]+[2-9].*",
    ),
    "name": PiiKind(
        r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        hint=" ",
        cues="author|contact|dear|dr|frau|herr|mme|mr|mrs|ms|name|patient|prof|señora?|signed",
        needs_cue=True,
        known_starts=f"(?:{GIVEN_NAMES}) ",
        known_ends=SURNAMES,
    ),
    "secret": PiiKind(
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+[0-9]|A[KS]IA)(?=[0-9_-]*+[A-Za-z])[\w-]++",
        hint="[0-9K]|ASIA",
        cues="api_?key|bearer|key|passwd|password|passwort|pwd|secret|token",
        known_starts=KEY_PREFIXES,
        strict_form="[0-9a-f]+|A[KS]IA[0-9A-Z]{16}|(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]){3}.*",
    ),
    "ssn": PiiKind(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]",
        cues="security|ssn|taxpayer",
        strict_form="(?!000|666|9).{4}(?!00).{3}(?!0000).{4}",
    ),
}


def is_valid_base_value() -> Column:
    """Return whether the ``value`` of a base ``kind`` is well formed, or null for other kinds."""
    num_digits = length(_extract_digits())
    return (
        when(col("kind") == "email", True)
        .when(col("kind") == "ip", _is_full_match(KINDS["ip"].strict_form))
        .when(
            col("kind") == "card",
            when(num_digits.between(13, 19), _passes_luhn()).otherwise(False),
        )
        .when(col("kind") == "phone", num_digits.between(9, 15))
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote (1, -1, or 0 to abstain) on a span's ``kind``, ``value`` and ``before`` context."""
    value, before = col("value"), lower("before")

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?<![\p{{L}}0-9])(?:{cues})(?:[^\p{{L}}0-9]+\p{{L}}+){{0,2}}[^\p{{L}}0-9]+\z"
        )

    def vote_on_cues(kind: PiiKind) -> Column:
        return when(is_preceded_by(kind.cues), 1).when(lit(kind.needs_cue), -1)

    is_card = col("kind").isin("card", "account")
    is_iban = col("kind") == "iban"
    passes_checksum = when(is_card, _passes_luhn()).when(is_iban, _passes_mod_97())
    votes = {
        "regex_form": _vote_by_kind(
            lambda kind: _bool_to_vote(_is_full_match(kind.strict_form)), "strict_form"
        ),
        "regex_checksum": _bool_to_vote(passes_checksum),
        "regex_placeholder": when(
            regexp_replace(value, r"\W", "").rlike(r"(?i)(.)\1{7}|01234567|xxxx"), -1
        ),
        "gazetteer_start": _vote_by_kind(
            lambda kind: when(value.rlike(f"^(?:{kind.known_starts})"), 1),
            "known_starts",
        ),
        "gazetteer_end": _vote_by_kind(
            lambda kind: when(value.rlike(rf"[ .](?:{kind.known_ends})\z"), 1),
            "known_ends",
        ),
        "gazetteer_not_people": when(value.rlike(rf" (?:{NON_PERSON_TERMS})\z"), -1),
        "context_cue": _vote_by_kind(vote_on_cues, "cues"),
        "context_counter_cue": when(is_preceded_by(NEGATIVE_CUES), -1),
    }
    return {name: coalesce(vote, lit(0)) for name, vote in votes.items()}


def shape_features() -> list[Column]:
    """Return features that no labeler uses, which let the classifier decide spans with inconclusive votes."""
    value = col("value")
    return [
        length(value) >= 16,
        value.rlike(r"\p{Lu}"),
        value.contains(" "),
        col("before").rlike(r"""[:=]\s*["']?\z"""),
        col("before").rlike(r"(?:^|[.!?]\s|\n)\z"),
    ]


def _vote_by_kind(vote_fn: Callable[[PiiKind], Column], required_field: str) -> Column:
    applicable_kinds = {
        name: kind for name, kind in KINDS.items() if getattr(kind, required_field)
    }
    return coalesce(
        *[
            when(col("kind") == name, vote_fn(kind))
            for name, kind in applicable_kinds.items()
        ]
    )


def _bool_to_vote(condition: Column) -> Column:
    return 2 * condition.cast("int") - 1


def _is_full_match(pattern: str) -> Column:
    return col("value").rlike(rf"^(?:{pattern})\z")


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        split(reverse(_extract_digits()), "").cast("array<int>"), weight_digit
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97() -> Column:
    rotated = regexp_replace(replace("value", lit(" ")), r"^(.{4})(.*)\z", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
