"""PII recognizers: regex patterns that find candidates and validators that confirm them.

The patterns use possessive quantifiers and match only from the start of a run of their characters.
They find the same matches as their plain forms, but in linear time and without recursion,
regardless of run length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of ``pattern`` (a Java regex) that passes ``validator`` gets the base ``score``, and
    nearby ``context`` words raise it. If ``certain`` is set, it is reported regardless of score.
    ``cue`` is a cheap prefilter regex that must match any text containing a candidate, which lets
    most texts skip the full search.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    cue: str = "[0-9]"
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term(F.ascii(digit) - ord("0"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return F.length(digits).between(14, 19) & (
        _digit_sum(F.reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 non-space characters and a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check the ABA checksum of a nine-digit match (weights 3, 7, 1, modulo 10)."""
    return (
        _digit_sum(match, lambda digit, i: digit * F.get(F.lit([3, 7, 1]), i % 3)) % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 10 to 15 digits."""
    return F.length(_extract_digits(match)).between(10, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


_TEN_DIGIT_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
_CARD_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex")
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax", "telefon")

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context=("email", "mail", "contact"),
        cue="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context=("ip", "address", "host", "server", "client"),
        validator=is_ip_address,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        score=0.7,
        context=_CARD_WORDS,
        validator=is_card_number,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        context=_PHONE_WORDS,
        validator=is_phone_number,
        certain=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # The next two use fixed formats to catch values adjacent to another number. The variable-length
    # patterns above match both numbers as one candidate, which then fails validation.
    Recognizer(
        "payment_card",
        r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        score=0.6,
        context=_CARD_WORDS,
        validator=is_card_number,
    ),
    Recognizer(
        "telephone",
        rf"\+[0-9]{{1,3}}[ .-]?{_TEN_DIGIT_PHONE}",
        score=0.6,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        context=("iban", "account", "bank", "transfer", "konto"),
        validator=is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.5,
        context=("ssn", "social security", "taxpayer"),
        validator=is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.2,
        context=("routing", "aba", "bank"),
        validator=is_routing_number,
    ),
    Recognizer(
        "local_phone",
        rf"(?<![0-9+]|[0-9][ .-]){_TEN_DIGIT_PHONE}",
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "access_key",
        r"\bAKIA[A-Z0-9]{16}\b",
        score=0.8,
        context=("key", "access", "credentials"),
        cue="AKIA",
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_+/-]{8,}+""",
        score=0.2,
        context=("password", "passwd", "secret", "token", "api_key", "apikey"),
        validator=_has_letters_and_digits,
    ),
)

# Context words that suggest a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "version",
    "isbn",
    "sku",
    "order",
    "invoice",
    "serial",
    "part",
    "tracking",
)
