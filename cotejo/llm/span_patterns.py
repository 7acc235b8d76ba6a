"""Spark SQL expressions that find candidate PII spans in a ``text`` column and compute their features.

Everything operates on arrays within a row, so no text is shuffled, and runs in near-linear time. Patterns use
possessive quantifiers and start only at the boundary of a run, so long runs can't overflow the stack or be rescanned.
"""

from __future__ import annotations

from cotejo.llm.boosting import N_LEVELS

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
_CONTEXT_CHARACTERS = 32


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_sql: str) -> str:
    """Build an array's prefix scan by recursive doubling. ``combine_sql`` merges the values ``own`` and ``earlier``."""
    step = let_sql(
        "earlier",
        "get(totals, i - shiftleft(1, level))",
        f"if(earlier IS NULL, own, {combine_sql})",
    )
    levels = f"sequence(0, int(log2(size({values}) + 1)))"
    return f"aggregate({levels}, {values}, (totals, level) -> transform(totals, (own, i) -> {step}))"


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def passes_luhn(digits: str, min_length: int, max_length: int) -> str:
    weighted = let_sql(
        "d",
        f"ascii(substr({digits}, -place, 1)) - 48",
        "if(place % 2 = 1, d, 2 * d - if(d > 4, 9, 0))",
    )
    checksum = f"aggregate(sequence(1, length({digits})), 0, (checksum, place) -> checksum + {weighted})"
    return f"if(length({digits}) >= {min_length} AND length({digits}) <= {max_length}, {checksum} % 10 = 0, false)"


_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DOTTED_QUAD = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"

# Per kind: a cheap prefilter that must hold for any match, a regex, and a validator for each match ``m``.
# Validated matches always count as PII.
RULES = {
    "email": ("contains(text, '@')", _EMAIL, "true"),
    "ip": (
        "has_digit",
        _DOTTED_QUAD,
        "forall(split(m.value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": (
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        let_sql("digits", extract_digits("m.value"), passes_luhn("digits", 16, 19)),
    ),
    "phone": (
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{extract_digits('m.value')} RLIKE '^[0-9]{{8,15}}$'",
    ),
}

_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
# True for any text that contains a match of ``_AT``.
_EMAIL_PREFILTER = r"contains(text, '@') OR text RLIKE r'[ \[(](?i:at)[ \])]'"

# High-recall candidate generators, as (kind, cheap prefilter, regex). Their matches may overlap.
GENERATORS = (
    (
        "email",
        _EMAIL_PREFILTER,
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+(?:{_DOT}[\p{{L}}0-9]{{1,32}}+){{0,2}}"
        rf"{_AT}[\p{{L}}0-9-]{{1,63}}+(?:{_DOT}[\p{{L}}0-9-]{{1,63}}+){{1,6}}",
    ),
    (
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])",
    ),
    (
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    ("card", "has_digit", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
    ("card", "has_digit", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    (
        "phone",
        "has_digit",
        r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
    (
        "national_id",
        "has_digit",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    (
        "secret",
        "true",
        r"(?<![\w+/-])(?=[a-z]{0,127}+[A-Z0-9])[\w+/-]{20,256}+={0,2}(?![\w+/-])",
    ),
    (
        "secret",
        "contains(text, '=') OR contains(text, ':')",
        r"(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27=:]{6,256}+",
    ),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "tarjeta", "carte", "karte"),
    "phone": (
        "phone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "call",
        "whatsapp",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "contraseña",
        "passwort",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "part",
    "ticket",
    "version",
    "commit",
    "sha256",
    "md5",
    "total",
)


def _preceded_by_keyword_sql(keywords: tuple[str, ...]) -> str:
    return rf"lower(m.before) RLIKE r'(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^0-9\n]{{0,12}}$'"


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(m.value, r'{pattern}')"


def _rlike_sql(pattern: str, field: str = "value") -> str:
    return f"m.{field} RLIKE r'{pattern}'"


# Feature expressions over a match ``m`` and its extracted ``digits``.
FEATURES = {
    "kind": "m.kind",
    "length": "length(m.value)",
    "digits": "length(digits)",
    "capitals": _regexp_count_sql("[A-Z]"),
    "small_letters": _regexp_count_sql("[a-z]"),
    "spaces": _regexp_count_sql(" "),
    "dots": _regexp_count_sql("[.]"),
    "hyphens": _regexp_count_sql("-"),
    "colons": _regexp_count_sql(":"),
    "slashes": _regexp_count_sql("/"),
    "brackets": _regexp_count_sql(r"[\[(]"),
    "digit_groups": _regexp_count_sql("[0-9]+"),
    "first_group": "length(regexp_extract(m.value, '[0-9]+', 0))",
    "last_group": r"length(regexp_extract(m.value, r'[\p{L}0-9]*$', 0))",
    "luhn": passes_luhn("digits", 13, 19),
    "card_issuer": _rlike_sql("^[3-6]"),
    "dialling_prefix": _rlike_sql("^[+0]"),
    "above_255": _rlike_sql("25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}"),
    "hexadecimal": _rlike_sql(r"^[\p{XDigit}:]+$"),
    "elided_zeros": _rlike_sql("::"),
    "date": _rlike_sql(
        r"(?:19|20)[0-9]{2}[./-][01][0-9][./-]|[./-][0-3][0-9][./-](?:19|20)[0-9]{2}"
    ),
    "at_sign": _rlike_sql("@"),
    "common_domain": _rlike_sql(r"(?i)\b(?:com|org|net|edu|gov|io|de|es|fr|uk)$"),
    "key_prefix": _rlike_sql("^(?:AKIA|ASIA|AIza|gh[pos]_|xox[abp]-|sk[-_])"),
    "announced": f"CASE m.kind {' '.join(f'WHEN {n} THEN {_preceded_by_keyword_sql(CONTEXT_KEYWORDS[k])}' for n, k in enumerate(KINDS))} END",
    "announced_harmless": _preceded_by_keyword_sql(NON_PII_KEYWORDS),
    "assigned": _rlike_sql(r"[=:] ?[\x22\x27]?$", "before"),
    "joined_before": _rlike_sql(r"(?:[\p{L}0-9]|[0-9][./-]|[$€£#])$", "before"),
    "joined_after": _rlike_sql(r"^(?:[\p{L}0-9%]|[.,:/-][0-9])", "after"),
}


def _find_matches_sql(kind: str, prefilter: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches, with their code point offsets and surrounding context."""
    match = f"""named_struct(
        'kind', {KINDS.index(kind)}, 'start', ends[n] - length(value), 'end', ends[n], 'value', value,
        'before', substr(gaps[n], -least(length(gaps[n]), {_CONTEXT_CHARACTERS})),
        'after', substr(gaps[n + 1], 1, {_CONTEXT_CHARACTERS}))"""
    body = let_sql(
        "ends",
        prefix_scan_sql("steps", "own + earlier"),
        f"transform(found, (value, n) -> {match})",
    )
    body = let_sql(
        "steps", "transform(found, (value, n) -> length(gaps[n]) + length(value))", body
    )
    body = f"if(size(found) = 0, array(), {let_sql('gaps', f"split(text, r'{pattern}')", body)})"
    return f"if({prefilter}, {let_sql('found', f"regexp_extract_all(text, r'{pattern}', 0)", body)}, array())"


def _concat_matches_sql(arrays: list[str]) -> str:
    return let_sql("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(arrays)})")


def rule_matches_sql() -> str:
    """Build SQL for the ``RULES`` matches that pass validation. ``kind`` is an index into ``KINDS``."""
    return _concat_matches_sql(
        [
            f"filter({_find_matches_sql(kind, prefilter, pattern)}, m -> {validator})"
            for kind, (prefilter, pattern, validator) in RULES.items()
        ]
    )


def candidates() -> str:
    """Build SQL for the matches of all ``GENERATORS``: ``kind``, ``start``, ``end`` and the integer ``features``."""
    clipped_features = ", ".join(
        f"least(int({feature}), {N_LEVELS - 1})" for feature in FEATURES.values()
    )
    features = let_sql(
        "digits", extract_digits("m.value"), f"array({clipped_features})"
    )
    candidate = f"named_struct('kind', m.kind, 'start', m.start, 'end', m.end, 'features', {features})"
    return f"transform({_concat_matches_sql([_find_matches_sql(*generator) for generator in GENERATORS])}, m -> {candidate})"
