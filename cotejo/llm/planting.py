"""Synthetic training data for the PII detector: random values of known kind, injected into phrases from the corpus.

All values are generated from the formats below. Non-PII lookalikes are injected as hard negatives, so the trees must
use format and context to distinguish a phone number from an order number, or a key from a checksum.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, struct, xxhash64

from cotejo.functions.literals import typed_literal
from cotejo.llm.corpus import sample_by_hash, select_texts
from cotejo.llm.span_patterns import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    let_sql,
    passes_luhn,
)
from cotejo.storage import materialize

# The values each format placeholder is sampled from. A trailing § is the Luhn check digit.
_PLACEHOLDERS = {
    "#": list(string.digits),
    "%": list("23456789"),
    "~": list(string.ascii_lowercase),
    "^": list(string.ascii_uppercase),
    "&": list("0123456789abcdef"),
    "*": list(string.ascii_uppercase + "234567"),
    "?": list(string.ascii_letters + string.digits),
    "¤": [str(octet) for octet in range(256)],
    "¶": ["com", "org", "net", "de", "fr", "es", "info", "nl"],
}

# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "email": "~~~~.~~~~~@~~~~~.¶|~~é~@~~ü~~.¶|~~~~## @ ~~~~~~.¶|~~~~~ [at] ~~~~~ [dot] ¶|~~~(at)~~~~~~(dot)¶"
    "|~~~~[at]~~~~.¶|~~~~~~ at ~~~~~ dot com|~~~~ dot ~~~ at ~~~~~~~ dot org",
    "ip": "¤.¤.¤.¤|¤[.]¤[.]¤[.]¤|¤.¤.¤[.]¤|2###:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&|2###:&&&::&&&&:&&&|fe80::&&&&:&",
    "card": "4##############§|5### #### #### ###§|37############§|34## ###### ####§|4###########§|4###.####.####.###§"
    "|36###########§|4###-####-####-###§",
    "phone": "+1 (%##) %##-####|+%# ## #### ####|(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##"
    "|0%# #### ####|0%#/#######|1-%##-%##-####|00%# ### #######",
    "national_id": "%##-##-####|1##-##-####|0##-##-####",
    "secret": f"AKIA{'*' * 16}|AKIA{'^' * 16}|ghp_{'?' * 36}|sk-{'?' * 32}|AIza{'?' * 35}|xoxb-###########-{'?' * 24}",
}
# Formats that are PII only after a context keyword.
_AMBIGUOUS_FORMATS = {
    "email": "~~~~~ at ~~~~~~.¶",
    "phone": "%#########|%## ### ###|%##-####|%## %## ####",
    "national_id": "%########|%## ## ####",
    "secret": f"{'&' * 18}|{'&' * 32}|{'&' * 40}|{'&' * 64}|{'?' * 24}|{'?' * 10}|^~~~~~##!|~~~~~~#",
}
# Formats that are never PII: dates, times, amounts, ISBNs, versions, paths, long words and the like.
_NON_PII_FORMATS = (
    "19##-0%-1#|1#.0%.20##|0%/2#/20##|20##-0%-1# 1#:3#|1#:2#:3#|19##-20##|(19##-19##)"
    "|% ### ### ###|%#.###.###|%.########"
    "|978-#-###-#####-#|978##########|%#####|3##.¤.%##.¤|¤.¤.¤.¤.¤"
    "|1###############|9### #### #### ####|## ## ## ## ## ##"
    f"|~~~::~~~|/~~~/~~~~~#/~~~~~~/~~~~#|^{'~' * 21}|^{'~' * 28}|{'^' * 20}|{'^' * 26}|~~~^~~~~~^~~~~~~^~~~~~"
    "|^^^^^_^^^^^^_^^^^^^^^|^~~~~-~~~-~~~~~~-20##|~~~~~~~~|^~~~~~~.|~~~~~ at ~~~~.^~~|https://~~~~~~.¶/~~~~"
)
# Pairs of (separator between keyword and value, suffix after the value).
_KEYWORD_DELIMITERS = ((": ", ""), ("=", ""), (' = "', '"'), (" ", ""), (" is ", ","))
_MAX_PHRASES = 2000


def _templates() -> list[dict]:
    """Return each format with the keywords that may precede it and its PII kind in that context."""
    rows = []
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        rows += [
            (kind, keywords, fmt)
            for fmt in formats.split("|")
            for keywords in (CONTEXT_KEYWORDS[kind], [""])
        ]
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        for fmt in formats.split("|"):
            rows += [
                (kind, CONTEXT_KEYWORDS[kind], fmt),
                (None, NON_PII_KEYWORDS, fmt),
                (None, [""], fmt),
            ]
    rows += [
        (None, keywords, fmt)
        for fmt in _NON_PII_FORMATS.split("|")
        for keywords in (NON_PII_KEYWORDS, [""])
    ]
    return [dict(zip(("kind", "cues", "form"), row)) for row in rows]


def _random_choice_sql(options: str, salt: str) -> str:
    return f"{options}[int(pmod(xxhash64(seed, {salt}), size({options})))]"


def generate_synthetic_examples(docs: DataFrame, n_examples: int) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and annotated ``spans``, or none if ``docs`` is empty.

    Phrases come from a bounded random sample of the documents and are stripped to letters and basic punctuation, so
    that they introduce no unannotated PII.
    """
    phrase_col = expr(
        r"regexp_replace(substr(text, length(text) div 2, 120), r'[^\p{L} ,.\n]|\.(?=\S)', '') AS phrase"
    )
    sample = sample_by_hash(
        select_texts(docs).select("doc_id", phrase_col),
        struct("doc_id", "phrase"),
        min(n_examples, _MAX_PHRASES),
    )
    phrases = materialize(sample, "phrases")
    repeat_indices = sequence(lit(1), lit(n_examples // max(phrases.count(), 1)))
    lookup_cols = {
        "templates": typed_literal(
            _templates(),
            "array<struct<kind: string, cues: array<string>, form: string>>",
        ),
        "links": typed_literal(_KEYWORD_DELIMITERS, "array<array<string>>"),
        "alphabets": typed_literal(_PLACEHOLDERS, "map<string, array<string>>"),
    }
    placeholder_value = _random_choice_sql("alphabets[mark]", "place")
    filled_template = f"transform(split(template.form, ''), (mark, place) -> coalesce({placeholder_value}, mark))"
    is_luhn_valid = let_sql(
        "digits",
        f"concat({extract_digits('draft')}, check)",
        passes_luhn("digits", 1, 19),
    )
    check_digit = f"filter(split('0123456789', ''), check -> {is_luhn_valid})[0]"
    value = f"if(endswith(draft, '§'), replace(draft, '§', {check_digit}), draft)"
    span_struct = "named_struct('kind', template.kind, 'start', length(lead), 'end', length(lead) + length(value))"
    return (
        phrases.select("doc_id", "phrase", explode(repeat_indices).alias("use"))
        .withColumns({"seed": xxhash64("doc_id", "phrase", "use"), **lookup_cols})
        .selectExpr(
            "*",
            f"{_random_choice_sql('templates', '-1')} AS template",
            f"{_random_choice_sql('links', '-2')} AS link",
        )
        .selectExpr(
            "*",
            f"array_join({filled_template}, '') AS draft",
            f"{_random_choice_sql('template.cues', '-3')} AS cue",
        )
        .selectExpr(
            "*",
            f"{value} AS value",
            "concat(rtrim(concat(substr(phrase, 1, 60), ' ', cue)), link[0]) AS lead",
        )
        .selectExpr(
            "concat(lead, value, link[1], ' ', substr(phrase, 61)) AS text",
            f"if(template.kind IS NULL, array(), array({span_struct})) AS spans",
        )
    )
