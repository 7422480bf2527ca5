"""PII detection in text using regex matching, checksum validation and context-based confidence scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ienami.llm.words import apply_text_udf

# The context window extends CONTEXT_WIDTH characters on each side of a span. A keyword for the PII type raises the
# score, and a keyword that suggests a non-sensitive number lowers it.
CONTEXT_WIDTH = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)
MIN_SCORE = 0.5
# Country codes grouped by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    `clue` is an RE2 prefilter that lets most texts skip the full search. It must match every text `pattern` matches.
    `score` is the base score of a validated match, before context adjustments.
    """

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: tuple[str, ...]

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each leftmost, non-overlapping match that passes validation."""
        pattern = regex.compile(self.pattern)
        positive_re, negative_re = (
            regex.compile(_build_keyword_pattern(words))
            for words in (self.context, NEGATIVE_CONTEXT_WORDS)
        )
        for text_idx in np.flatnonzero(pc.match_substring_regex(texts, self.clue)):
            text = texts[text_idx].as_py()
            for match in pattern.finditer(text):
                if self.confirm(match[0]):
                    start, end = match.span()
                    window = f"{text[max(start - CONTEXT_WIDTH, 0) : start]} {text[end : end + CONTEXT_WIDTH]}"
                    adjustment = CONTEXT_BONUS * bool(
                        positive_re.search(window)
                    ) - CONTEXT_PENALTY * bool(negative_re.search(window))
                    yield text_idx, Span(
                        self.kind,
                        start,
                        end,
                        round(min(self.score + adjustment, 1.0), 2),
                    )


def is_card_number(match: str) -> bool:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(match: str) -> bool:
    """Check that the match has 15 to 34 characters, excluding spaces, and passes the IBAN mod-97 check."""
    iban = match.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def is_individual_number(match: str) -> bool:
    """Validate the check digit of a 12-digit Japanese Individual Number."""
    *payload, check_digit = _extract_digits(match)
    remainder = (
        sum(digit * (i % 6 + 2) for i, digit in enumerate(reversed(payload))) % 11
    )
    return check_digit == (0 if remainder <= 1 else 11 - remainder)


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match).packed[0] != 0
    except ValueError:
        return False


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _build_iban_pattern() -> str:
    """Build an IBAN regex that uses country-specific lengths to avoid capturing trailing text.

    The variable-length fallback keeps matching groups as long as they contain a digit.
    """
    country_patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})"
    return rf"(?a)\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return f"(?i)(?<![a-z])(?:{'|'.join(map(regex.escape, words)) or '(?!)'})(?![a-z])"


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
    "電話",
    "携帯",
)

# Email, IPv4, card, phone and IBAN scores never fall below MIN_SCORE, whatever the context. Types with a base score of
# 0.3 need a nearby context keyword to reach it. Lookbehinds and possessive quantifiers keep matching linear-time.
RECOGNIZERS = (
    Recognizer(
        "email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail", "メール"),
    ),
    Recognizer(
        "ip",
        clue=r"\.[0-9]+\.[0-9]+\.",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_is_ipv4,
        score=0.7,
        context=("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        clue="[0-9]([ -]?[0-9]){12}",
        pattern="[0-9](?:[ -]?[0-9]++)++",
        confirm=is_card_number,
        score=0.8,
        context=(
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
            "カード",
        ),
    ),
    Recognizer(
        "phone",
        clue=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda match: 9 <= len(_extract_digits(match)) <= 15,
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        clue="[A-Z]{2}[0-9]{2}",
        pattern=_build_iban_pattern(),
        confirm=is_iban,
        score=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto", "口座"),
    ),
    Recognizer(
        "ipv6",
        clue="[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        pattern=r"(?a)(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_is_ipv6,
        score=0.6,
        context=("address", "client", "host", "ip", "ipv6", "server"),
    ),
    Recognizer(
        "local_phone",
        clue="[0-9][ .-][0-9]{4}",
        pattern=r"(?<![0-9+][ ().-]{0,2})(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{2,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        confirm=lambda match: 10 <= len(_extract_digits(match)) <= 11,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "social_security_number",
        clue="-[0-9]{2}-[0-9]{4}",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=_is_social_security_number,
        score=0.3,
        context=("social security", "ssn"),
    ),
    Recognizer(
        "individual_number",
        clue="([0-9]{4}[ -]?){3}",
        pattern="(?<![0-9][ -]?)[0-9]{4}(?:[ -]?[0-9]{4}){2}(?![ -]?[0-9])",
        confirm=is_individual_number,
        score=0.3,
        context=("individual number", "my number", "マイナンバー", "個人番号"),
    ),
    Recognizer(
        "secret",
        clue="[0-9][A-Za-z0-9_]{10}|[A-Za-z0-9_]{10}[0-9]",
        pattern=r"(?a)\b(?=[A-Za-z_]*+[0-9])\w{20,}+",
        confirm=lambda match: not match.isdigit() and len(set(match)) >= 10,
        score=0.3,
        context=("apikey", "bearer", "key", "password", "secret", "token"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `spans` column with the kind, start, end and score of each PII match in the full text.

    Spans are ordered by recognizer, then by start offset, and spans of different types may overlap. A match that fails
    validation is dropped without rescanning any part of it. Null or empty text has no spans. All rows and other
    columns are preserved, an existing `spans` column is overwritten, and no shuffle is required.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_spans_per_text(texts, recognizers, min_score), pa.list_(span_type)
        )

    return docs.withColumn("spans", apply_text_udf(detect_spans, _SPANS_SCHEMA))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a placeholder for its type, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's type. Null text and text without PII are
    left unchanged. All rows and other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            texts, _find_spans_per_text(texts, recognizers, min_score)
        )
        return pa.array(
            [
                _redact(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact_batch, "string"), "text")
    )


def _find_spans_per_text(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_per_text = [[] for _ in range(len(texts))]
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(r.clue for r in recognizers))
    )
    candidate_texts = texts.take(candidate_indices)
    for recognizer in recognizers:
        for idx, span in recognizer.spans(candidate_texts):
            if span.score >= min_score:
                spans_per_text[candidate_indices[idx]].append(span)
    return spans_per_text


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
