"""PII candidate generation and format and context feature extraction in pure Spark SQL.

All expressions operate on arrays within a single row, so no shuffle is needed. The patterns use
possessive quantifiers, and lookbehinds that anchor to the start of a run, so they match in linear
time and cannot overflow the stack on long texts.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.llm.expressions import let, exclusive_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A regex for candidate spans, applied only to texts that match the cheap prefilter ``hint``.

    A ``base`` generator's match is PII if and only if it passes the validation for its kind.
    """

    kind: str
    hint: str
    pattern: str
    base: bool = False


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_FREE = r"(?<![\w.+-])"
_NUMBER = rf"(?=\d){_FREE}"
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator("ip", _DIGIT, r"\d(?<!\d\d)\d*+(?:\.\d++){3}", base=True),
    CandidateGenerator("card", _DIGIT, r"\d(?:[ -]?\d){15,}+", base=True),
    CandidateGenerator("phone", _DIGIT, r"\+\d[ ().\d-]+\d", base=True),
    CandidateGenerator(
        "email",
        r"(?i)[\[( ](?:at[\])]|dot[\]) ])",
        rf"(?i){_FREE}[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        rf"{_NUMBER}\d{{4}}([ .-]?)\d{{4,6}}\1\d{{4,5}}(?:\1\d{{1,4}})?\b",
    ),
    CandidateGenerator(
        "phone", _DIGIT, rf"(?=[(\d]){_FREE}\(?\d(?:[ ().-]{{0,2}}\d){{6,13}}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", _DIGIT, rf"{_NUMBER}\d{{3}}[ -]?\d\d[ -]?\d{{4}}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "[0-9]|AKIA", r"(?<![\w-])(?=[\w-]{16})(?=AKIA|[\w-]*?\d)[\w-]++"
    ),
    CandidateGenerator(
        "secret",
        "[=:]",
        r"""(?i)(?<=[=: "'])(?<=(?:passw(?:or)?d|pwd|secret|token|_key)"? ?[=:] ?["']?)"""
        r"""[^\s"',;]{6,}+""",
    ),
)

# Context keywords that precede each kind of PII, and those that precede or follow non-PII values.
CUES = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|host|server|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id|national id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer",
}
NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|tracking|ref|version|commit|sha|checksum|ticket|part"
)
UNITS = "usd|eur|dollars|euros|people|views|bytes|km|ms"

# Patterns for the character count features and the format features of a candidate.
CHAR_COUNT_PATTERNS = {
    "digits": r"\d",
    "capitals": "[A-Z]",
    "small_letters": "[a-z]",
    "colons": ":",
}
FORMATS = {
    "date": r"^(?:\d{4}[-. ]\d\d[-. ]\d\d|\d\d?[-.]\d\d?[-.]\d{4}|\(?[12]\d{3}-[12]\d{3})\b",
    "amount": r"^(?:\d+\.\d+|[1-9]\d{0,2}(?:[ .]\d{3})++)$",
    "dotted": r"^\d{1,3}(?:\.\d{1,4}){3}$",
    "area_code": r"^(?:1[ .-])?(?:\(\d{2,5}\) ?\d|\d{3}[ .-]\d{3}[ .-]\d{4}$)",
    "trunk_prefix": r"^0\d{1,4}[ -]\d",
    "three_two_four": r"^\d{3}-\d\d-\d{4}$",
    "card_issuer": r"^(?:2[2-7]|3[04678]|4|5[1-5]|6)",
    "key_prefix": r"^(?:AKIA[A-Z\d]{16}$|gh[opsu]_|sk[-_]|xox[abp]-|AIza)",
    "disguised": r"(?i)[\[(]at[\])]|[\[( ]dot[\]) ]+(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "compressed": "::",
}
FEATURES = (
    *(f"is_{kind}" for kind in KINDS),
    *CHAR_COUNT_PATTERNS,
    *FORMATS,
    *("length", "checksum", "cue", "harmless_cue", "unit", "assigned"),
)


def candidates(text: Column) -> Column:
    """Return each generator's leftmost matches as (kind, base, start, end, value, before, after).

    Offsets are zero-based code point positions. Spans from different generators may overlap.
    """
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def find_matches(generator: CandidateGenerator, hint_flags: Column) -> Column:
        pattern = F.lit(generator.pattern)

        def with_gaps(values: Column) -> Column:
            result = F.struct(
                F.lit(generator.kind).alias("kind"),
                F.lit(generator.base).alias("base"),
                values.alias("values"),
                F.split(text, pattern).alias("gaps"),
            )
            return F.when(F.size(values) > 0, result)

        matches = let(F.regexp_extract_all(text, pattern, 0), with_gaps)
        return F.when(hint_flags[hints.index(generator.hint)], matches)

    results = let(
        F.array(*map(text.rlike, hints)),
        lambda hint_flags: F.array(
            *(find_matches(generator, hint_flags) for generator in GENERATORS)
        ),
    )
    return F.flatten(
        F.transform(F.filter(results, lambda x: x.isNotNull()), _locate_matches)
    )


def passes_base_check(candidate: Column) -> Column:
    """Check whether a base generator's match is valid for its kind."""
    kind = candidate["kind"]
    value = candidate["value"]
    digit_count = F.regexp_count(value, F.lit(_DIGIT))
    return (
        F.when(
            kind == "ip",
            value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4]\d|1?\d?\d?)(?:\.|$)){4}$"),
        )
        .when(kind == "card", digit_count.between(16, 19) & _passes_luhn(value))
        .when(kind == "phone", digit_count.between(8, 15))
        .otherwise(True)
    )


def features(candidate: Column) -> Column:
    """Extract a candidate's ``FEATURES`` as a struct of integers."""
    kind = candidate["kind"]
    value = candidate["value"]
    left_context = F.lower(candidate["before"])

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(rf"(?<![a-z])(?:{keywords})(?![a-z])[^\n]{{0,20}}\z")

    has_cue = F.coalesce(
        *(
            F.when(kind == name, is_preceded_by(keywords))
            for name, keywords in CUES.items()
        )
    )
    checksum_valid = F.when(kind == "iban", _passes_mod_97(value)).when(
        kind == "card", _passes_luhn(value)
    )
    feature_cols = [
        *(kind == name for name in KINDS),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in CHAR_COUNT_PATTERNS.values()
        ),
        *map(value.rlike, FORMATS.values()),
        F.length(value),
        checksum_valid.otherwise(False),
        has_cue,
        is_preceded_by(NON_PII_CUES),
        F.lower(candidate["after"]).rlike(rf"^ ?(?:{UNITS})\b"),
        left_context.rlike(r"""[=:] ?["']?\z"""),
    ]
    named_features = zip(feature_cols, FEATURES, strict=True)
    return F.struct(
        *(feature.cast("int").alias(name) for feature, name in named_features)
    )


def _locate_matches(matches: Column) -> Column:
    """Build one struct per match, deriving offsets and context from the text between matches."""
    values, gaps = matches["values"], matches["gaps"]
    strides = F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))

    def build_candidate(gap_start: Column, i: Column) -> Column:
        start = gap_start + F.length(gaps[i])
        return F.struct(
            matches["kind"].alias("kind"),
            matches["base"].alias("base"),
            start.alias("start"),
            (start + F.length(values[i])).alias("end"),
            values[i].alias("value"),
            F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
        )

    return F.transform(
        let(strides, lambda lengths: exclusive_scan(lengths, lambda a, b: a + b)),
        build_candidate,
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = F.reverse(F.regexp_extract_all(value, F.lit(_DIGIT), 0))
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda a, b: a + b)
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )
