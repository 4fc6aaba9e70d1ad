"""Generate annotated sentences from templates, to train a detector without labelled real text.

All values are synthetic. Besides PII, the sentences contain hard negatives: dates, amounts, codes
and hashes that resemble it.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Possible values for each format placeholder; `!` is the Luhn check digit of the preceding digits.
_PLACEHOLDERS = {
    "#": string.digits,
    "&": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "=": string.ascii_uppercase + "23456789",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "~": [str(number) for number in range(256)],
}

# Each entry is (PII kind or None for negative examples, value formats, context phrases).
_TEMPLATES = (
    (
        "email",
        "?????.??@????.org|????##@mail#.??????.com|????é?@???ü??.de|????? [at] ????? [dot] com|"
        "???.????(at)?????.net|?????? at ????? dot org|????? @ ??????.com",
        "{}|email {}|write to {}|contact: {}|<{}>",
    ),
    (
        None,
        "????@2x.png|???-????@3x.jpg|?????@#.##.#|????-???@#.#.#",
        "{}|install {}|src={}",
    ),
    (
        "ip",
        "~.~.~.~|~[.]~[.]~[.]~|~.~.~[.]~|2001:%%%:%%%%::%%%%|fe80::%%%%:%%%:%%%%:%%%%|"
        "2%%%:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%",
        "{}|from {}|host {}|IP address: {}|client {}",
    ),
    (
        None,
        "#.#.9##.9##|1#:##:##|#:##:##|9##.###.###.###|#.###.9##.###",
        "{}|version {}|at {}",
    ),
    (
        "card",
        "4##############!|5### #### #### ###!|4###-####-####-###!|4###.####.####.###!|"
        "37## ###### ####!|34############!|4###########!|36## ###### ###!",
        "{}|card {}|Visa: {}|paid with {}|{} 0#/2#|#### {}|{} ###",
    ),
    (
        None,
        "978##########|978-#-##-######-#|17###########|1###############",
        "{}|ISBN {}|ref {}",
    ),
    (
        None,
        "&###############|&### #### #### ####|&###########",
        "order {}|tracking {}|serial {}",
    ),
    (
        "phone",
        "(&##) &##-####|&##-&##-####|&##.&##.####|+1 (&##) &##-####|+1-&##-&##-####|"
        "0&# #### ####|0& ## ## ## ##|0&##/#######|00&# &## ### ####|+&# (0)&# #######",
        "{}|call {}|Tel. {}|phone: {}|fax {}|mobile {}",
    ),
    ("phone", "+1 (&##) &##-####|(&##) &##-####|&##-&##-####", "{} ####|{} ~.~|## {}"),
    ("phone", "&#########|&##-####|&## ### ###", "call {}|phone: {}|tel {}"),
    (
        None,
        "20##-0#-1#|1#.0#.20##|0#/2#/19##|19##-20##|20##-0#-2# 1#:##|& ### ###|&#.###.###|"
        "&## ### ###|&#########|&######|&########|#.#######|&#.######|&## &## &## &##|&####-####",
        "{}|on {}|total {}|{} USD|{} bytes|order {}|invoice no. {}|about {} people",
    ),
    (
        None,
        "&##-&##-####|&##-##-####|0#########|&##-####",
        "part {}|SKU {}|ticket {}|pages {}",
    ),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### #### #### ###|"
        "ES######################|NL## ^^^^ #### #### ##",
        "{}|IBAN {}|account: {}|transfer to {}",
    ),
    (
        None,
        "^^##^^^^####|^^##########|^^#########^^",
        "{}|model {}|serial {}|tracking {}",
    ),
    ("national_id", "&##-##-####", "{}|SSN {}|social security number {}"),
    (
        "national_id",
        "&## ## ####|&########",
        "SSN: {}|social security no. {}|taxpayer {}",
    ),
    (
        "secret",
        "AKIA================|AKIA^^^^^^^^^^^^^^^^|ghp_#***********************************|"
        "sk-#*******************************|xoxb-##########-************************",
        "{}|key {}|use {}|token: {}",
    ),
    (
        "secret",
        f"?#{'%' * 38}|#?{'%' * 30}|{'%' * 16}a#|?#**********|??????##|^#{'*' * 22}",
        'token = "{}"|password={}|api_key: {}|secret {}|Bearer {}|my password is {}',
    ),
    (
        None,
        f"a#{'%' * 38}|#b{'%' * 30}|%%%%%%c#|??????##|^^^-####-??|{'^' * 20}|????_20##_??|"
        "%%%%%%d#-%%%%-4%%%-%%%%-%%%%%%%%%%%%|^????-##|##-????-old",
        '{}|commit {}|checksum: {}|build {}|see {}|name = "{}"|id={}',
    ),
)

_FILLER_WORDS = (
    "the of and to in is was for on that with as it by this are be or an we you they not from "
    "der die und mit le la les des el los que por report, later. here; again: thanks! team note"
).split()


def generate_examples(
    spark: SparkSession, n_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Return synthetic sentences as `text, spans`, with the `kind, start, end` of any PII."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    sentences = [_generate_sentence(rng) for _ in range(n_sentences)]
    return spark.createDataFrame(pa.Table.from_pylist(sentences, schema))


def _generate_sentence(rng: random.Random) -> dict[str, object]:
    kind, formats, phrases = rng.choice(_TEMPLATES)
    value = _fill_template(rng.choice(formats.split("|")), "".join(_PLACEHOLDERS), rng)
    prefix, suffix = _fill_template(rng.choice(phrases.split("|")), "#~", rng).split(
        "{}"
    )
    before = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(6)), prefix])
    after = " ".join(
        [suffix + rng.choice(["", "", ".", ","]), *rng.choices(_FILLER_WORDS, k=3)]
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before + value)}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, placeholders: str, rng: random.Random) -> str:
    filled = "".join(
        rng.choice(_PLACEHOLDERS[c]) if c in placeholders else c for c in template
    )
    digits = [int(c) for c in reversed(filled) if c.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return filled.replace("!", str(-luhn_sum % 10))
