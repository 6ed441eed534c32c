"""Strict PII rules, high-recall candidate rules and feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fadeout.llm.spans import Rule, let

_DIGIT = "[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Match only at a run boundary or the end of the previous match to stay linear on long runs.
_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOTTED_QUAD = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_AT = r"(?:@| ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?)"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Way|Court)"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    return let(
        _extract_digits(value), lambda d: F.length(d).between(min_digits, 19) & _luhn(d)
    )


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_ipv6(value: Column) -> Column:
    return value.rlike(r"^(?:\w+:){7}\w+$|^(?:\w+:)+(?::\w+)+$")


def _passes_mod_97(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


RULES = (
    Rule("email", rf"{_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Rule("ip", _DOTTED_QUAD, _is_ipv4, _DIGIT),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        lambda value: _passes_luhn(value, 14),
        _DIGIT,
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_length),
)

# For these rules the validation result is a model feature; failing it does not reject a match.
CANDIDATE_RULES = (
    Rule(
        "email",
        rf"{_MAILBOX}{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        lambda value: value.rlike("[^A-Za-z0-9][A-Za-z]{2,}$"),
        r"@|at[\])}]",
    ),
    Rule(
        "ip",
        rf"{_DOTTED_QUAD}|(?<![\w:])\p{{XDigit}}{{1,4}}(?::\p{{XDigit}}{{0,4}}){{2,7}}(?![\w:])",
        lambda value: _is_ipv4(value) | _is_ipv6(value),
        "[0-9:]",
    ),
    Rule(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}"
        r"|([ .-])(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{4,5})(?![0-9])",
        lambda value: _passes_luhn(value, 13),
        _DIGIT,
    ),
    Rule(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .][0-9]{2}){3})(?![0-9])",
        _has_phone_length,
        _DIGIT,
    ),
    Rule(
        "ssn",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        lambda value: _extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)"),
        _DIGIT,
    ),
    Rule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _passes_mod_97,
        _DIGIT,
    ),
    Rule(
        "birthdate",
        rf"\b(?:[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{1,4}}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}})\b",
        lambda value: value.rlike("(?:19|20)[0-9]{2}"),
        _DIGIT,
    ),
    Rule(
        "address",
        rf"\b[0-9]{{1,5}}(?: \p{{L}}++){{1,3}}? (?i:{_STREET})\b",
        lambda value: ~value.rlike(r" \p{Ll}"),
        _DIGIT,
    ),
)

KINDS = tuple(rule.kind for rule in CANDIDATE_RULES)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e?-?mail|write|contact|reach",
    "ip": "ip|address|host|client|from",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|mobile|cell|call|fax|text|reach",
    "ssn": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta|transfer",
    "birthdate": "born|birth|birthday|dob|geboren",
    "address": "lives?|address|home|ship|moved",
}
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|part|item|ticket|version|release|released|build"
    "|section|timestamp|total|price|published|updated|checksum"
)


def candidates(text: Column) -> Column:
    """Return all candidate matches, including overlaps, as ``start, end, kind, rank, features``."""

    def match_rule(rank: int, rule: Rule) -> Column:
        return F.transform(
            rule.matches(text),
            lambda match: F.struct(
                match.alias("match"),
                F.lit(rank).alias("rank"),
                rule.check(match["value"]).alias("valid"),
                _is_preceded_by_keyword(match, _CONTEXT_KEYWORDS[rule.kind]).alias(
                    "announced"
                ),
            ),
        )

    return F.transform(
        F.concat(
            *(match_rule(rank, rule) for rank, rule in enumerate(CANDIDATE_RULES))
        ),
        lambda candidate: F.struct(
            candidate["match"]["start"].alias("start"),
            candidate["match"]["end"].alias("end"),
            F.lit(list(KINDS))[candidate["rank"]].alias("kind"),
            candidate["rank"].alias("rank"),
            F.array(
                *(feature.cast("double") for feature in _extract_features(candidate))
            ).alias("features"),
        ),
    )


def _is_preceded_by_keyword(match: Column, keywords: str) -> Column:
    return match["before"].rlike(rf"(?i)\b(?:{keywords})\b[^0-9\n]{{0,20}}\z")


def _extract_features(candidate: Column) -> list[Column]:
    value, before, after = (
        candidate["match"][name] for name in ("value", "before", "after")
    )
    format_features = [
        *(candidate["rank"] == rank for rank in range(len(KINDS))),
        candidate["valid"],
        F.length(value),
        F.length(_extract_digits(value)),
        F.ascii(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in (r"\W", r"\.", "-")),
        F.size(F.array_distinct(F.split(_extract_digits(value), ""))) <= 1,
    ]
    context_features = [
        candidate["announced"],
        _is_preceded_by_keyword(candidate["match"], _NON_PII_KEYWORDS),
        before.rlike(r"(?:\w|[0-9][./-])\z") | after.rlike(r"^(?:\w|[./-][0-9])"),
        before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]"),
        before.rlike(r"[$€£#] ?\z")
        | after.rlike(r"(?i)^ ?(?:%|(?:usd|eur|bytes|ms|km|units)\b)"),
    ]
    return format_features + context_features
