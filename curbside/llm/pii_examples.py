"""Annotated training sentences for the default PII model. All values are synthetic.

In a template, ``#`` is a random digit, ``^`` an uppercase letter, ``~`` a lowercase letter, ``%``
a hexadecimal digit and ``*`` any letter or digit. A trailing ``!`` is a Luhn check digit, and
``??`` stands for the IBAN check digits.
"""

import random
import string

# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## at ~~~~~ dot net",
    ],
    "ip": [
        "2001:db8" + ":%%%%" * 6,
        "2001:db8::%%%%:%%%",
        "2%%%:%%%::%",
        "fe80::%%%:%%%%:%%%%:%%",
    ],
    "card": [
        "4##############!",
        "51## #### #### ###!",
        "37## ###### ####!",
        "4###.####.####.###!",
    ],
    "phone": [
        "(2##) ###-####",
        "4##-###-####",
        "6##.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE?? #### #### #### #### ##",
        "GB??^^^^##############",
        "ES??####################",
    ],
    "secret": [
        "AKIA^^^^#^^^^^^#^^^^",
        "AKIA" + "^" * 16,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 31,
    ],
}
# Templates that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ["~~~~~ at ~~~~~~.com", "~~~~ at ~~~ dot ~~~~~"],
    "ip": ["%%:%%:%%:%%:%%:%%"],
    "card": [
        "4###############",
        "#### #### #### ####",
        "#" * 16,
        "1###########!",
        "9" + "#" * 13,
    ],
    "phone": ["###-####", "##########", "### ### ###", "########", "#### ######"],
    "national_id": ["#########", "### ## ####"],
    "iban": ["FR## #### #### ####", "^^##^^^^######"],
    "secret": [
        "#" + "%" * 39,
        "%" * 31 + "#",
        "#" + "%" * 17,
        "*" * 23 + "#",
        "^#" * 20,
    ],
}
NON_PII_TEMPLATES = [
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "19##-20##",
        "(19##-20##)",
        "20##-1#-2# 1#:##:##",
        "0#:##:##",
    ),
    *(
        "1.#########",
        "2# ### ###",
        "3.###.###",
        "1#.#.##.####",
        "3##.###.###.###",
        "~~~::~~~~",
    ),
    *(
        "## ## ## ##",
        "~~~~~-~~~~-~~~~~~-20##",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        "add::face",
    ),
]
PASSWORD_TEMPLATES = ["~~~~~~##", "^~~~~#~~$~", "********", "~~~~~~~~~~~"]

PII_PREFIXES = {
    "email": ["Email: ", "write to ", "contact "],
    "ip": ["IP address ", "host ", "the client at "],
    "card": ["card number ", "Visa: ", "paid by card "],
    "phone": ["Phone: ", "call me on ", "Tel. ", "fax ", "mobile number is "],
    "national_id": ["SSN: ", "social security number ", "tax id "],
    "iban": ["IBAN: ", "to the account "],
    "secret": ['token = "', "password=", "api_key: ", "Bearer ", "the secret is "],
}
PASSWORD_PREFIXES = ["password=", "Password: ", 'pwd = "', '"secret": "']
NON_PII_PREFIXES = [
    "order no. ",
    "Invoice: ",
    "ISBN ",
    "serial ",
    "commit ",
    "checksum=",
]
NEUTRAL_PREFIXES = ["", "", "", "and ", "Note: ", 'value = "', "\n"]
UNIT_SUFFIXES = [" USD", " people", " bytes"]

_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def generate_annotated_sentences(count: int = 3_000, seed: int = 0) -> list[dict]:
    """Generate records with a ``text`` and its PII ``spans`` (kind, start, end)."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: random.Random) -> dict:
    kind = rng.choice(list(UNAMBIGUOUS_TEMPLATES))
    cases = [
        (kind, NEUTRAL_PREFIXES, UNAMBIGUOUS_TEMPLATES[kind], [""]),
        (
            kind,
            PII_PREFIXES[kind],
            UNAMBIGUOUS_TEMPLATES[kind] + AMBIGUOUS_TEMPLATES[kind],
            [""],
        ),
        ("secret", PASSWORD_PREFIXES, PASSWORD_TEMPLATES, [""]),
        (None, NEUTRAL_PREFIXES + NON_PII_PREFIXES, AMBIGUOUS_TEMPLATES[kind], [""]),
        (None, NEUTRAL_PREFIXES + NON_PII_PREFIXES, NON_PII_TEMPLATES, [""]),
        (None, PII_PREFIXES["phone"], NON_PII_TEMPLATES[:4], [""]),
        (None, PII_PREFIXES["phone"], AMBIGUOUS_TEMPLATES["phone"], UNIT_SUFFIXES),
    ]
    ((kind, *choices),) = rng.choices(cases, weights=[8, 8, 1, 8, 6, 1, 1])
    prefix, template, suffix = map(rng.choice, choices)
    left_context = _fill_template("~~~~~ ~~~ ", rng) + prefix
    value = _fill_template(template, rng)
    # Resample numbers that pass the Luhn check by chance, or they could be mislabeled as non-PII.
    while (
        not template.endswith("!")
        and template.count("#") >= 13
        and _luhn_sum(value) == 0
    ):
        value = _fill_template(template, rng)
    span = {
        "kind": kind,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    right_context = (
        '"' * prefix.endswith('"') + suffix + _fill_template(" ~~ ~~~~.", rng)
    )
    return {
        "text": left_context + value + right_context,
        "spans": [span] if kind else [],
    }


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
    )
    if "??" in value:
        rotated = (value[4:] + value[:2]).replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in rotated) + "00")
        return value.replace("??", f"{98 - number % 97:02}")
    return value.replace("!", str(-_luhn_sum(value.replace("!", "0")) % 10))


def _luhn_sum(value: str) -> int:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )
