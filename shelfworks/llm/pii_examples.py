"""Labelled sentences for training the default PII model. All values are synthetic.

Each sentence is a prefix, a value and a suffix. Unambiguous values are PII regardless of prefix.
Values that could also be an order number or a checksum are PII only after a PII-specific prefix.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from shelfworks.llm.columns import quoted
from shelfworks.llm.pii_candidates import iban_sql, luhn_sql

# Each wildcard in a template is replaced with a random character from its alphabet. A trailing !
# is replaced with a Luhn check digit, and ?? with IBAN check digits.
_WILDCARDS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "^": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# Maps each PII kind to (context prefixes, unambiguous templates, ambiguous templates).
_PII_TEMPLATES = {
    "email": (
        ("Email: ", "write to ", "contact "),
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~##(at)~~~~~.org",
            "~~~~~~ at ~~~~ dot net",
        ),
        (),
    ),
    "ip": (
        ("IP address ", "client ", "login from "),
        ("2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "fe80::%%%%:%%%:%%%%"),
        (),
    ),
    "card": (
        ("Card number: ", "my Visa ", "credit card no. "),
        (
            "4##############!",
            "5### #### #### ###!",
            "####-####-####-###!",
            "37############!",
        ),
        ("################", "#### #### #### ####"),
    ),
    "phone": (
        ("Phone: ", "call me on ", "Tel. ", "mobile number is "),
        (
            "(###) ###-####",
            "###-###-####",
            "+# (###) ###-####",
            "0##-### ## ##",
            "+## ### #######",
        ),
        ("##########", "### ### ####", "###.###.####"),
    ),
    "national_id": (
        ("SSN: ", "social security number ", "personnummer "),
        ("###-##-####",),
        ("######-####", "19######-####"),
    ),
    "iban": (
        ("IBAN: ", "bank account "),
        (
            "DE??##################",
            "SE?? #### #### #### #### ####",
            "GB?? ^^^^ #### #### #### ##",
        ),
        ("NL##^^^^##########",),
    ),
    "secret": (
        (
            'token = "',
            "api_key: ",
            "Authorization: Bearer ",
            "password=",
            "the secret is ",
        ),
        ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        ("%" * 32, "%" * 40, "%" * 64, "#" + "*" * 19, "#" + "*" * 42 + "="),
    ),
}
_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "as it says, ",
    "See (",
    "Note: ",
    'value = "',
    "7 ",
    "12. ",
)
_NON_PII_PREFIXES = (
    "Order number: ",
    "invoice ",
    "version ",
    "commit ",
    'checksum = "',
    "ISBN ",
)
_NON_PII_TEMPLATES = (
    "##",
    "####",
    "####-##-##",
    "####-####",
    "##:##:##:##",
    "#.##.#.9###",
    "9##.###.###.###",
    "978-#-###-#####-#",
    "# ### ### ###",
    "+##.##",
    "~~~~~ at ~~~~~.~~~ dot",
    "~~~~~~-~~~~-~~~~~~~-####",
)
_SUFFIXES = (
    "",
    " and so on",
    ".",
    '"',
    ", which is",
    ")",
    " 12/28",
    " 20240601",
    "\nNext",
)
_UNIT_SUFFIXES = (" kr", " bytes", " copies")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 12_000
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans`` (``kind``, ``start`` and ``end``)."""
    specs = []
    for kind, (prefixes, unambiguous, ambiguous) in _PII_TEMPLATES.items():
        specs += [
            (kind, prefixes, template, _SUFFIXES)
            for template in (*unambiguous, *ambiguous)
        ]
        specs += [
            (kind, _NEUTRAL_PREFIXES, template, _SUFFIXES) for template in unambiguous
        ]
    for template in (
        *_NON_PII_TEMPLATES,
        *(t for *_, templates in _PII_TEMPLATES.values() for t in templates),
    ):
        specs.append(("", _NEUTRAL_PREFIXES, template, _SUFFIXES + _UNIT_SUFFIXES))
        specs.append(("", _NON_PII_PREFIXES, template, _SUFFIXES))

    def array_literal_sql(values: tuple[str, ...]) -> str:
        return f"array({', '.join(map(quoted, values))})"

    def random_choice_sql(array_col: str) -> str:
        return f"{array_col}[int(pmod(xxhash64(id, '{array_col}'), size({array_col})))]"

    spec_structs_sql = ", ".join(
        f"struct({quoted(kind)}, {array_literal_sql(prefixes)}, {quoted(template)}, {array_literal_sql(suffixes)})"
        for kind, prefixes, template, suffixes in specs
    )
    wildcard_cases_sql = " ".join(
        f"WHEN '{wildcard}' THEN substr('{alphabet}', int(pmod(xxhash64(id, at), {len(alphabet)})) + 1, 1)"
        for wildcard, alphabet in _WILDCARDS.items()
    )
    fill_wildcards_sql = f"transform(split(shape, ''), (sign, at) -> CASE sign {wildcard_cases_sql} ELSE sign END)"
    luhn_checksum_sql = luhn_sql("concat(regexp_replace(value, '[^0-9]', ''), '0')")
    iban_checksum_sql = iban_sql("replace(value, '??', '00')")
    fill_check_digits_sql = f"""CASE
        WHEN contains(value, '!') THEN replace(value, '!', string((10 - {luhn_checksum_sql}) % 10))
        WHEN contains(value, '??') THEN replace(value, '??', lpad(string(98 - {iban_checksum_sql}), 2, '0'))
        ELSE value END"""
    span_sql = (
        "struct(kind, length(phrase) AS start, length(phrase) + length(value) AS `end`)"
    )
    row_spec_sql = f"array({spec_structs_sql})[int(id % {len(specs)})]"
    return (
        spark.range(num_examples, numPartitions=4)
        .selectExpr(
            "id", f"inline(array({row_spec_sql})) AS (kind, phrases, shape, endings)"
        )
        .selectExpr(
            "kind",
            f"{random_choice_sql('phrases')} AS phrase",
            f"array_join({fill_wildcards_sql}, '') AS value",
            f"{random_choice_sql('endings')} AS ending",
        )
        .selectExpr("kind", "phrase", f"{fill_check_digits_sql} AS value", "ending")
        .selectExpr(
            "concat(phrase, value, ending) AS text",
            f"if(kind = '', array(), array({span_sql})) AS spans",
        )
    )
