"""Reference implementation of the strict secret and PII rules, using Python's ``re`` module."""

import random
import re
from hashlib import sha256


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def scan_text(text: str | None, rules: dict) -> list[str]:
    """Return matches as ``kind:start:end`` spans, sorted by start offset and then rule order."""
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    ]
    return [span for *_, span in sorted(matches)]


def assert_report_follows_rules(report: list, texts_by_id: dict, rules: dict) -> None:
    assert sorted(row.doc_id for row in report) == sorted(texts_by_id)
    for row in report:
        expected = scan_text(texts_by_id[row.doc_id], rules)
        counts = [
            sum(span.startswith(f"{kind}:") for span in expected) for kind in rules
        ]
        digest = sha256(",".join(expected).encode()).hexdigest()
        assert list(row[1:-1]) == [*counts, digest], texts_by_id[row.doc_id]
        assert [span for span in row.spans.split(",") if span in expected] == expected


def generate_fuzz_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]
