"""Generate synthetic PII examples and hard negatives for users who have no labelled spans.

Format placeholders: ``#`` is any digit, ``%`` a digit from 2 to 9, ``~`` a letter and ``^`` a hex
digit. ``??`` is replaced by two valid check digits, and ``!!`` by two invalid ones.
"""

from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.llm.pii_candidates import CANDIDATE_RULES
from fadeout.llm.spans import let


class _ExampleTemplate(NamedTuple):
    """A sentence template with pipe-delimited choices for the prefix, value format and suffix."""

    kind: str
    personal: bool
    leads: str
    formats: str
    endings: str = "|.|, thanks.| and so on| ~~~~ ~~ ~~~~~~.|\n~~~~~ ~~~|)"

    def as_struct(self) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in self._asdict().items())
        )


_NEUTRAL_PREFIXES = "|~~~~ ~~~~~~ |~~~~~, ~~~ |See |Here it is: |~~~~~~.\n|("
_NON_PII_PREFIXES = (
    "Order |Invoice no. |Tracking number |Serial: |ISBN |SKU |Part |Item |Ticket |Build |"
    "Timestamp |The total is |Checksum "
)
_CARDS = "4#############??|5#############??|4### #### #### ##??|5###-####-####-##??|37## ###### ###??"
_PHONES = "(%##) %##-####|%##-%##-####|%##.%##.####|0%# #### ####|0% ## ## ## ##|+1 (###) %##-####"
_IBANS = (
    "DE??##################|DE?? #### #### #### #### ##|"
    "GB?? BANK #### #### #### ##|NL??BANK##########"
)
_DATES = "19%#-0%-1#|1#/0%/19%#|0%.0%.200#|% March 19%#|July 2#, 200#"
_EMAILS = "~~~.~~~~##@~~~~.example|~~~~@~~~#.example.org"
_OBFUSCATED_EMAILS = "~~~~ [at] ~~~~~ [dot] example|~.~~~~~(at)~~~~.example"
_IPV4 = "1##.1##.%#.%|%#.#.1##.%#|20#.1##.1##.1##"
_IPV6 = "2001:db8:^^^^:^^:^^^:^^^^:^:^^^^|2001:db8::^^^^:^^|fe80::^^^"
_STREETS = "%## M~~~~ Street|%# O~~ H~~~ Road|% E~~~~ Ave"

_IP_NEGATIVES = "%##.%##.9##.#|#.#.####.###|1#:2#:3#|^^:^^:^^:^^:^^:^^|#.#.#.#.#.##"
_CARD_NEGATIVES = "##############!!|4#############!!|#### #### #### ##!!"
_STREET_NEGATIVES = "% hour drive|%# ~~~~~ ~~ the road|%## ~~~~ street|% ~~~ way"
_LONG_CODES = "##############??|978########??|###########!!|#################!!"
_SHORT_CODES = "%##-%##-####|##########|0%## #######|%##-##-####|#########"
_BARE_NUMBERS = "##########|########|#########|############|###.######|19##-20##"
_EMBEDDED_NUMBERS = (
    "^^a##########f^^^|~~_#########|####-%##-%##-####-##|e%##########??b"
)
_AMOUNTS = "%## %## ###|##########|%#.###.###"

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "~": ascii_lowercase,
    "^": f"{digits}abcdef",
}

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate("email", True, f"{_NEUTRAL_PREFIXES}|Write to |Email: ", _EMAILS),
    _ExampleTemplate(
        "email", True, f"{_NEUTRAL_PREFIXES}|Contact ", _OBFUSCATED_EMAILS
    ),
    _ExampleTemplate(
        "email", False, f"{_NEUTRAL_PREFIXES}|Install ", "~~~~~@#.##.#|~~~-~~~~@#.#"
    ),
    _ExampleTemplate("ip", True, f"{_NEUTRAL_PREFIXES}|Logged in from |IP: ", _IPV4),
    _ExampleTemplate("ip", True, f"{_NEUTRAL_PREFIXES}|Client ", _IPV6),
    _ExampleTemplate("ip", False, _NEUTRAL_PREFIXES, _IP_NEGATIVES),
    _ExampleTemplate(
        "ip", False, "Version |Release |Section |Build ", "#.#.#.#|#.##.#.1##"
    ),
    _ExampleTemplate(
        "card", True, _NEUTRAL_PREFIXES, f"{_CARDS}|4##########??|4###.####.####.##??"
    ),
    _ExampleTemplate(
        "card", True, f"{_NEUTRAL_PREFIXES}|#### |%# ", _CARDS, "| 0%/2#| ###| ####"
    ),
    _ExampleTemplate(
        "card",
        True,
        "Card number: |My Visa is |By card ",
        f"{_CARDS}|4### #### #### ##!!",
    ),
    _ExampleTemplate("card", False, f"{_NEUTRAL_PREFIXES}|#### ", _CARD_NEGATIVES),
    _ExampleTemplate("card", False, _NON_PII_PREFIXES, _LONG_CODES),
    _ExampleTemplate(
        "card",
        False,
        _NEUTRAL_PREFIXES,
        "0000 0000 0000 0000|1##########??|1##########!!|000-000-0000",
    ),
    _ExampleTemplate("phone", True, _NEUTRAL_PREFIXES, _PHONES),
    _ExampleTemplate(
        "phone",
        True,
        "Call |Tel. |Phone: |Mobile ",
        f"{_PHONES}|%##%######|0%## #######",
    ),
    _ExampleTemplate("phone", False, _NEUTRAL_PREFIXES, _BARE_NUMBERS),
    _ExampleTemplate("phone", False, _NON_PII_PREFIXES, _SHORT_CODES),
    _ExampleTemplate("phone", False, _NEUTRAL_PREFIXES, _EMBEDDED_NUMBERS),
    _ExampleTemplate(
        "phone", False, f"{_NEUTRAL_PREFIXES}|$", _AMOUNTS, " USD| bytes| km| units"
    ),
    _ExampleTemplate(
        "ssn",
        True,
        _NEUTRAL_PREFIXES,
        "1##-%#-%###|4##-%#-%###|5##-#%-###%|0%#-%#-%###|7##-%#-%###",
    ),
    _ExampleTemplate(
        "ssn",
        True,
        "SSN: |Social security number is ",
        "3##-%#-%###|2##%#%###|5## %# %###",
    ),
    _ExampleTemplate(
        "ssn", False, _NEUTRAL_PREFIXES, "9##-##-####|000-##-####|###-00-####"
    ),
    _ExampleTemplate(
        "iban", True, f"{_NEUTRAL_PREFIXES}|IBAN: |Transfer it to ", _IBANS
    ),
    _ExampleTemplate(
        "iban",
        False,
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "AB!!############|DE!! #### #### #### #### ##",
    ),
    _ExampleTemplate(
        "birthdate",
        True,
        "Born on |Date of birth: |DOB |I was born |My birthday is ",
        _DATES,
    ),
    _ExampleTemplate(
        "birthdate",
        False,
        f"{_NEUTRAL_PREFIXES}|Published |Updated on |Opened on ",
        f"{_DATES}|#.##.#",
    ),
    _ExampleTemplate(
        "address", True, f"{_NEUTRAL_PREFIXES}|I live at |Ship to ", _STREETS
    ),
    _ExampleTemplate(
        "address", False, f"{_NEUTRAL_PREFIXES}|It is a ", _STREET_NEGATIVES
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` with ground-truth ``spans`` (``kind, start, end``), empty for negatives."""

    def random_choice(choices: Column, *salts: Column) -> Column:
        hash_value = F.xxhash64(F.lit(seed), "id", *salts)
        return let(choices, lambda arr: arr[F.pmod(hash_value, F.size(arr))])

    def render_field(field: str) -> Column:
        def fill_placeholder(char: Column, i: Column) -> Column:
            return random_choice(
                F.coalesce(F.try_element_at(alphabets, char), F.array(char)),
                F.lit(field),
                i,
            )

        pattern = random_choice(F.split(F.col("recipe")[field], r"\|"), F.lit(field))
        return F.array_join(
            F.transform(F.split(pattern, ""), fill_placeholder), ""
        ).alias(field)

    alphabets = F.create_map(
        *(
            F.lit(x)
            for symbol, chars in _PLACEHOLDER_ALPHABETS.items()
            for x in (symbol, chars)
        )
    )
    alphabets = F.transform_values(alphabets, lambda _, chars: F.split(chars, ""))
    templates = F.array(*(template.as_struct() for template in _EXAMPLE_TEMPLATES))
    with_template = spark.range(count).withColumn(
        "recipe", templates[F.col("id") % len(_EXAMPLE_TEMPLATES)]
    )
    fields = map(render_field, ("leads", "formats", "endings"))
    rendered = with_template.select("recipe.kind", "recipe.personal", *fields)
    start = F.length("leads")
    true_span = F.struct(
        "kind", start.alias("start"), (start + F.length("formats")).alias("end")
    )
    return rendered.select(
        F.concat("leads", _with_check_digits(F.col("formats")), "endings").alias(
            "text"
        ),
        F.filter(F.array(true_span), lambda _: F.col("personal")).alias("spans"),
    )


def _with_check_digits(value: Column) -> Column:
    def has_expected_validity(candidate: Column) -> Column:
        checks = (
            F.when(F.col("kind") == rule.kind, rule.check(candidate))
            for rule in CANDIDATE_RULES
        )
        return F.coalesce(*checks) == value.contains("??")

    candidates = F.transform(
        F.sequence(F.lit(2), F.lit(98)),
        lambda n: F.regexp_replace(
            value, F.lit(r"\?\?|!!"), F.lpad(n.cast("string"), 2, "0")
        ),
    )
    return F.when(
        value.rlike(r"\?\?|!!"), F.filter(candidates, has_expected_validity)[0]
    ).otherwise(value)
