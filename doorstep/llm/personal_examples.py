"""A small synthetic dataset of labelled PII, for teams that have no labelled text of their own yet.

Every value is generated from a template and surrounded by words of random letters. The tagger only
uses token shapes and a few cue words, so it needs neither real personal data nor real prose.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: # is a digit, ^ an uppercase letter, ? either of those, ~ a hex digit and * any
# letter or digit; {n} generates n of them. A standalone w is a random word, and W a capitalized
# one. | separates alternatives.
# Each entry holds the PII kind, the cue words that may precede a value, and the value templates.
PII_TEMPLATES = [
    ("name", "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Señor|Señora", "W|W W|W ^. W|W W-W"),
    (
        "name",
        "my name is|Name:|Patient:|signed by|written by|Sincerely,",
        "W W|W ^. W|W W-W",
    ),
    (
        "address",
        "|Address:|lives at",
        "## W Street|### W W Road|# W Avenue|#### W Lane",
    ),
    ("email", "|Email:|write to", "w [at] w [dot] com|w.w (at) w (dot) org|w[at]w.com"),
    ("phone", "|call|Phone:|Tel.|fax", "(###) ###-####|###-###-####|###.###.####"),
    (
        "phone",
        "call|Phone:|Tel.|mobile",
        "### #### ####|## ## ## ## ##|####/#{7}|###-####",
    ),
    (
        "ip",
        "|host|from",
        "~{4}:~{4}:~{4}:~{4}:~{4}:~{4}:~{4}:~{4}|####:~{3}::~{4}:~{3}:~{4}",
    ),
    ("national_id", "|SSN|SSN:", "###-##-####"),
    ("national_id", "passport|passport number|SSN:", "^#{8}|#{9}"),
    (
        "account",
        "|IBAN|IBAN:",
        "^^## #### #### #### #### ##|^^#{20}|^^## ^{4} #### #### #### ##",
    ),
    (
        "secret",
        "token =|api_key =|secret:|key =|Bearer|TOKEN:",
        "~{32}|~{40}|~{64}|*{24}|w_*{36}",
    ),
    ("secret", "password:|password =|passwd:", "*{10}|W####|w##W|*{16}"),
    (
        "secret",
        "|export",
        "password=*{12}|password=~{20}|PASSWD=w##|token=~{32}|API_KEY=*{24}",
    ),
    ("secret", "", "^{4}?{15}#|^{8}#^{11}|^{4}#^{7}?{8}|^^_*{36}"),
]

# Hard negatives: values that resemble PII but are not.
NON_PII_TEMPLATES = (
    "####-##-##|##.##.####|##:##:##|#.#|#.##.#|version #|###|####|#,###|$##.##|##%|(####)|###-###|"
    "#{6}|#{10}|#{13}|#{16}|#### #### #### ####|###.###.##.###|+##|ISBN ###-#-###-#####-#|^^-####|"
    'commit ~{40}|sha ~{64}|~{8}-~{4}-~{4}-~{4}-~{12}|https://w.com/w|w.w|w_w = ##|w = "w"|'
    "W W|W W W|W ^. w|the W W, W #.#|^^ ^^-^^ #.#|^{3}|^{9}!! ^{4}!!|w&&& w%%%|w$$$|## W w|## w|"
    "the key w|a token w|secret w|password w|name w|name. W|call w|the street w|by W|w is W|at W|"
    "W. W.|W. W w|w. ^. W|w. ^. W w|At W W W|w: (#) w|(a) w|w: (b) W|(iv) w|#) w|#. W|^. W w|"
    "w # w # w|# W ####|W #, ####|W: W-W W|W W-W W|^^# #.#|^{5}#|^#, ^#,|[#, ##, ###]|(#, ##)|"
    '# # ## ####|#.## ##. .###|### != ###|w=w|w=##|w_w=W|w=~{8}|key=w|token=W|written w "W"|'
    "name [w]|@ (at) w|^{20}|http://w.w.org/w/^{7}-#.#|at https://w.org/^^^/#.#/|W = w#(w)(w#(W))|"
    'w: "w(w).__w__[\'w\'].__w__(W,|w: "__w__()"'
)

# Tokens that may appear next to a value without being part of it; left to the regex detectors.
DISTRACTOR_TEMPLATES = (
    "#{16}|#{13}|###.##.###.##|##.###.#.###|w.##@w#.w.com|w@w.org|w$$$|w%%%|^{5}!!|-|/"
)

# Source code fragments, which share many symbols with addresses and secrets.
CODE_TEMPLATES = (
    "w|w|w|#|##|=|>>>|...|>|==|w:|w()|w(w)|w(#)|w(w,|w)|#)|w#,|(w)|[w]|[w|w]|<w>|w_w|__w__|w.w()|"
    "w.w(w).w|w.__w__(w)|w['w']|w[#]|w=#,|'{#}'.w(w)|\"w\"|\"w()\"|W.w_w(W,|w(w(#))|w.w(#)<w>()"
)

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "?": string.ascii_uppercase + string.digits,
    "~": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"([#^?~*])(?:\{(\d+)\})?|(?<![^\W_])([wW])(?![^\W_])")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def generate_examples(
    spark: SparkSession, num_rows: int = 4_800, seed: int = 0
) -> DataFrame:
    """Generate short texts with PII ``spans`` (``kind``, ``start``, ``end``); half have none."""
    rng = random.Random(seed)
    texts, spans = [], []
    for i in range(num_rows):
        before = _random_filler_text(rng)
        after = _random_filler_text(rng)
        if i % 2:
            texts.append(
                f"{before} {_fill_template(NON_PII_TEMPLATES, rng)}{rng.choice(' .,')} {after}"
            )
            spans.append([])
            continue
        kind, cues, templates = PII_TEMPLATES[i // 2 % len(PII_TEMPLATES)]
        quote = rng.choice(["", '"', "'"]) if kind == "secret" else ""
        prefix = f"{before} {rng.choice(cues.split('|'))} {quote}"
        value = _fill_template(templates, rng)
        suffix = rng.choice(".," if after[:1].isupper() else "   .,")
        texts.append(f"{prefix}{value}{quote}{suffix} {after}")
        spans.append([(kind, len(prefix), len(prefix) + len(value))])
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, _SPANS_TYPE)})
    )


def _fill_template(templates: str, rng: random.Random) -> str:
    def fill(placeholder: re.Match) -> str:
        symbol, count, word = placeholder.groups()
        if word:
            return _random_word(rng, 2).title() if word == "W" else _random_word(rng, 2)
        return "".join(rng.choices(_ALPHABETS[symbol], k=int(count or 1)))

    return _PLACEHOLDER.sub(fill, rng.choice(templates.split("|")))


def _random_word(rng: random.Random, min_length: int) -> str:
    length = rng.randint(min_length, rng.choice([4, 8, 8, 12, 12, 40]))
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def _random_filler_text(rng: random.Random) -> str:
    """Generate a few words that imitate prose or, less often, code, a heading, a menu or markup."""
    if rng.random() < 0.15:
        return " ".join(
            _fill_template(CODE_TEMPLATES, rng) for _ in range(rng.randint(1, 7))
        )
    apply_case = rng.choice([str.title, str.title, str.upper, *[str.lower] * 7])
    markup = rng.choice(["!!", "**", "##", *[""] * 20])
    words = []
    for _ in range(rng.randrange(12 if apply_case is str.title else 7)):
        word = apply_case(_random_word(rng, 1)) + rng.choice(
            ["", "", "", "", "", ",", "."]
        )
        starts_sentence = words[-1].endswith(".") if words else rng.random() < 0.5
        words.append((word.capitalize() if starts_sentence else word) + markup)
    if rng.random() < 0.4:
        words.insert(
            rng.randint(0, len(words)), _fill_template(DISTRACTOR_TEMPLATES, rng)
        )
    return " ".join(words)
