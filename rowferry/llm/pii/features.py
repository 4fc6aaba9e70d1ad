"""Extract model features from a candidate span's format and surrounding context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.llm.pii.candidates import PII_KINDS, largest_number, passes_luhn

# Keywords that typically precede each kind of PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|host|server|address|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|paid|carte|karte|tarjeta",
    "phone": "phone|tel|telephone|telefon|call|mobile|cell|fax|reach",
    "iban": "iban|account|bank|transfer|konto",
    "national_id": "ssn|social security|taxpayer|national id",
    "secret": "password|passwd|pwd|secret|token|key|bearer|credential",
}
# Keywords that precede a non-PII number or code, and units that follow one.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|sku|serial|part|model|version|build|ticket|tracking|ref|reference|"
    "commit|sha|checksum|hash|total|price|population|date|dated|pages|zip|timestamp"
)
_UNITS = "usd|eur|dollars|euros|bytes|km|kg|people|items|ms"

# Patterns whose match counts are used as format features.
_COUNT_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", "[0-9]+", r"\.", "-", " ", ":", "/")
# Formats: international and bracketed phone numbers, card issuer prefixes, hexadecimal, access keys
# of well-known services, dates, thousands separators and file extensions.
_FORMAT_PATTERNS = (
    r"^(\+|00)",
    r"\([0-9]+\)",
    "^0",
    "^[3-6]",
    "^[0-9a-f]+$",
    "^(AKIA|ASIA|gh[pos]_|sk[-_]|xox[abp]-|AIza)",
    r"^((19|20)[0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](19|20)[0-9]{2})",
    "^[0-9]{1,3}([ .][0-9]{3})++$",
    r"\.(png|jpe?g|gif|svg|js|css|[0-9]+)$",
)


def features(candidate: Column) -> Column:
    """Return the feature vector for one candidate from `find_candidate_spans`."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?<![a-z])({keywords})(?![a-z])")

    format_features = [
        *(kind == name for name in PII_KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.coalesce(largest_number(value) <= 255, F.lit(False)),
        passes_luhn(value),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"[0-9][ ().:/-]{0,2}$"),
        before.rlike(r"[0-9a-z][.:/-]?$"),
        after.rlike(r"^[ ().:/-]{0,2}[0-9]"),
        after.rlike(r"^[.:/-]?[0-9a-z]"),
        after.rlike(rf"^ ?({_UNITS})(?![a-z])"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
