"""Finding credentials by known formats and sliding-window entropy, in built-in functions only."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeout.llm.spans import Rule, let, find_rule_spans, span, with_redaction
from fadeout.llm.texts import select_id_and_text

RULES = (
    Rule(
        "assign",
        "(?i)(?:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*+[:=]\x20*+["']?[a-z0-9+/_.=-]+""",
        lambda match: match.rlike(r"""^[^:=]++[:=]\x20*+["']?+.{8}"""),
        needs="[:=]",
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

ENTROPY_WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """A window of these characters looks random from ``min_bits`` of entropy per character on."""

    alphabet: str
    min_bits: float


# Each bound lies about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(digits + "abcdefABCDEF", 3.0),
    CharacterClass(digits + ascii_lowercase, 3.5),
    CharacterClass(digits + ascii_uppercase, 3.5),
    CharacterClass(digits + ascii_letters + "+/_-", 3.75),
)

# Harmless strings that look random: names and paths made of words, UUIDs, integrity hashes,
# placeholders, and stretches of the alphabet.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|v?[0-9]++(?=[-_/+]|$|[A-Z][a-z]{2})|[-_/+])++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|xxxxx",
    r"(?i)abcdefgh|12345678",
)

_ENTROPY_CANDIDATE_RULE = Rule(
    "entropy", rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}={{0,2}}"
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Per row: ``doc_id``, the sorted ``spans`` of its secrets, and the ``redacted`` text.

    Findings of ``RULES`` are always reported. Besides, any unbroken string of ``WINDOW`` or more
    token characters is reported with the kind ``entropy`` if some window of one character class in
    it looks random, unless a pattern of ``allow_list`` is found in the string. Its score is the
    highest such entropy. Each row is scanned alone; a null or empty text has no spans.
    Texts of any length are read whole, other columns are ignored, and no rows give no rows.
    """

    def judged(match: Column) -> Column:
        allowed = reduce(or_, map(match["value"].rlike, allow_list), F.lit(False))
        peaks = F.array(
            *(_peak_entropy_above_threshold(match["value"], one) for one in classes)
        )
        score = F.when(~allowed, F.array_max(peaks))
        return span(
            match, F.lit(_ENTROPY_CANDIDATE_RULE.kind), F.lit(len(RULES)), score
        )

    strings = F.transform(_ENTROPY_CANDIDATE_RULE.matches(F.col("text")), judged)
    random = F.filter(strings, lambda string: string["score"].isNotNull())
    spans = F.sort_array(F.concat(find_rule_spans(F.col("text"), RULES), random))
    return with_redaction(select_id_and_text(docs).withColumn("spans", spans))


def peak_entropy(run: Column, alphabet: str, window: int = ENTROPY_WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` characters in a row; null if too short.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` sums ``n * log2(n)`` over
    its counts. A step changes two counts, and so two terms of that sum.
    """
    terms = [n * math.log2(max(n, 1)) for n in range(window + 2)]
    gain = F.lit([more - less for less, more in zip(terms, terms[1:])])
    empty = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("mass"),
        F.lit(None).cast("double").alias("least"),
    )

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            counts = state["counts"]
            entering = codes[i]
            leaving = F.get(codes, i - window)
            loss = F.when(i >= window, gain[counts[leaving] - 1]).otherwise(0.0)
            change = F.when(entering == leaving, 0.0).otherwise(
                gain[counts[entering]] - loss
            )
            mass = state["mass"] + change

            def recounted(n: Column, code: Column) -> Column:
                return (
                    n
                    + (code == entering).cast("int")
                    - code.eqNullSafe(leaving).cast("int")
                )

            return F.struct(
                F.transform(counts, recounted).alias("counts"),
                mass.alias("mass"),
                F.least(state["least"], F.when(i + 1 >= window, mass)).alias("least"),
            )

        return F.aggregate(F.transform(codes, lambda _, i: i), empty, step)["least"]

    codes = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, slide) / window


def _peak_entropy_above_threshold(
    candidate: Column, characters: CharacterClass
) -> Column:
    pattern = f"[{re.escape(characters.alphabet)}]{{{ENTROPY_WINDOW},}}"
    runs = F.regexp_extract_all(candidate, F.lit(pattern), 0)
    peaks = F.transform(runs, lambda run: peak_entropy(run, characters.alphabet))
    return F.array_max(F.filter(peaks, lambda bits: bits >= characters.min_bits))
