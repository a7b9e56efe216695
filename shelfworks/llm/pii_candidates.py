"""SQL builders for generating candidate PII spans and extracting their features.

Generators are tuned for recall, and their spans may overlap. Every regex runs in linear time and
constant stack space, so texts of any length are safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from shelfworks.llm.columns import let_sql, quoted, prefix_scan_sql

# Keywords that commonly precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|address|host|server|client|from",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|contact|reach",
    "national_id": "ssn|social security|personnummer|national id|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": "token|secret|key|apikey|password|passwd|bearer|auth",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)
# Preceding keywords and trailing units that indicate a number is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|serial|tracking|commit|checksum|sha|md5|part|build"
)
_UNITS = "kr|sek|usd|eur|km|kg|bytes|people|copies"

_CONTEXT_CHARS = 32
_EMAIL_LOCAL_PART = "[A-Za-z0-9._%+-]"
_KEY_SYMBOLS = "_+/-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn_sql(digits: str) -> str:
    """Build SQL for the Luhn checksum (mod 10) of a non-empty digit string."""
    terms_sql = f"transform(split(reverse({digits}), ''), (digit, at) -> int(digit) * (1 + at % 2))"
    return f"aggregate({terms_sql}, 0, (total, term) -> total + if(term > 9, term - 9, term)) % 10"


def iban_sql(iban: str) -> str:
    """Build SQL for the mod-97 checksum, which is 1 for a valid IBAN."""
    rearranged_sql = (
        f"split(replace(concat(substr({iban}, 5), left({iban}, 4)), ' '), '')"
    )
    merge_sql = "(rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97"
    return f"aggregate({rearranged_sql}, 0, (rest, sign) -> {merge_sql})"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches become candidate spans.

    ``only_if`` is a cheap prefilter that must hold for every text containing a match; it may
    reference ``body`` and ``has_digit``. ``valid`` validates the matched text ``found`` and its
    ``digits``. Valid matches from a ``base`` generator are redacted regardless of the model score.
    """

    kind: str
    pattern: str
    valid: str = "true"
    only_if: str = "has_digit"
    base: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_PART})){_EMAIL_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        only_if="contains(body, '@')",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        f"forall(split(found, '[.]'), part -> part RLIKE '^{_OCTET}$')",
        base=True,
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        f"length(digits) >= 13 AND length(digits) <= 19 AND {luhn_sql('digits')} = 0",
        base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) >= 9 AND length(digits) <= 15",
        base=True,
    ),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_PART}){_EMAIL_LOCAL_PART}++(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)++",
        "found RLIKE " + quoted(r"[\[(]at| dot "),
        "contains(body, '[at]') OR contains(body, '(at)') OR contains(body, ' dot ')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        "contains(found, '::') OR size(split(found, ':')) = 8",
        "contains(body, ':')",
    ),
    # Card and phone numbers that are adjacent to other digits or have no country code.
    CandidateGenerator(
        "card",
        r"(?<![0-9-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![0-9])",
        f"{luhn_sql('digits')} = 0",
    ),
    CandidateGenerator(
        "phone",
        r"(?:\+[0-9]{1,3} ?|(?<![0-9]))(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?"
        r"[0-9]{2} ?[0-9]{2}(?![0-9])",
        "length(digits) >= 9",
    ),
    CandidateGenerator(
        "national_id",
        "(?<![0-9-])(?:[0-9]{3}-[0-9]{2}|[0-9]{6}|[0-9]{8})-[0-9]{4}(?![0-9-])",
        "NOT found RLIKE '^(000|666)-|-00-|-0000$'",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        f"{iban_sql('found')} = 1",
    ),
    CandidateGenerator(
        "secret",
        rf"(?<![A-Za-z0-9{_KEY_SYMBOLS}])(?=[A-Za-z{_KEY_SYMBOLS}]*+[0-9])"
        rf"(?=[0-9{_KEY_SYMBOLS}]*+[A-Za-z])[A-Za-z0-9{_KEY_SYMBOLS}]{{16,}}+={{0,2}}",
        "found RLIKE '^(AKIA|gh[pos]_|[sp]k[-_]|xox[bp]-)'",
    ),
)


def _preceded_by_keyword_sql(keywords: str) -> str:
    """Build SQL that checks whether any keyword is among the three words before the span."""
    return "own.before RLIKE " + quoted(
        rf"(?i)(?<![a-z])(?:{keywords})(?:\W+[a-z]+){{0,2}}\W*$"
    )


# SQL expression for each feature, where ``own`` is the candidate struct.
FEATURES = {
    **{kind: f"own.kind = '{kind}'" for kind in PII_KINDS},
    "base_pattern": "own.base",
    "valid": "own.valid",
    "length": "least(length(own.found), 48) div 4",
    "digits": "least(own.digits, 20)",
    "separators": "least(regexp_count(own.found, '[ .:-]'), 8)",
    "dashed": "contains(own.found, '-')",
    "dialling_signs": "own.found RLIKE '^[+(]'",
    "leading_zero": "startswith(own.found, '0')",
    "mixed_case": "own.found RLIKE '[a-z]' AND own.found RLIKE '[A-Z]'",
    "announced": "CASE own.kind "
    + " ".join(
        f"WHEN '{kind}' THEN {_preceded_by_keyword_sql(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    + " END",
    "impersonal": _preceded_by_keyword_sql(_NON_PII_KEYWORDS),
    "assigned": "own.before RLIKE " + quoted("""[=:] *["']?$"""),
    "beside_digits": "own.before RLIKE '[0-9][ .,-]?$' OR own.after RLIKE '^[ .,-]?[0-9]'",
    "inside_word": "own.before RLIKE '[A-Za-z]$' OR own.after RLIKE '^[A-Za-z@]'",
    "before_unit": "own.after RLIKE " + quoted(rf"(?i)^ ?(?:{_UNITS})\b"),
}


def candidates_sql(text: str) -> str:
    """Build SQL for the array of all candidate spans in a text, in generator order.

    Each has ``kind``, ``start`` and exclusive ``end`` in code points, ``base`` and ``features``.
    """
    candidate_struct_sql = f"""named_struct(
        'kind', own.kind, 'start', own.`end` - length(own.found), 'end', own.`end`,
        'base', own.base AND own.valid,
        'features', array({", ".join(f"int({sql})" for sql in FEATURES.values())}))"""
    all_matches_sql = let_sql(
        f"flatten(array({', '.join(map(_matches_sql, CANDIDATE_GENERATORS))}))",
        body=f"coalesce({text}, '')",
        has_digit="body RLIKE '[0-9]'",
    )
    return f"transform({all_matches_sql}, own -> {candidate_struct_sql})"


def _matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for a generator's matches, using the text between them for context and offsets."""
    pattern = quoted(generator.pattern)
    match_struct_sql = let_sql(
        f"""named_struct(
            'kind', '{generator.kind}', 'found', found, 'digits', length(digits), 'end', ends[nth],
            'base', {generator.base}, 'valid', {generator.valid},
            'before', substr(gaps[nth], -{_CONTEXT_CHARS}),
            'after', substr(gaps[nth + 1], 1, {_CONTEXT_CHARS}))""",
        digits="regexp_replace(found, '[^0-9]+', '')",
    )
    offset_deltas_sql = (
        "transform(matches, (found, nth) -> length(gaps[nth]) + length(found))"
    )
    match_array_sql = let_sql(
        f"transform(matches, (found, nth) -> {match_struct_sql})",
        matches=f"regexp_extract_all(body, {pattern}, 0)",
        gaps=f"if(size(matches) = 0, NULL, split(body, {pattern}))",
        ends=prefix_scan_sql(offset_deltas_sql, "{} + {}"),
    )
    return f"if({generator.only_if}, {match_array_sql}, array())"
