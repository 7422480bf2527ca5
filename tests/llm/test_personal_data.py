"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import hashlib
import random
import re

from ienami.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows, collect_rows


def extract_digits(match):
    return [int(char) for char in re.sub(r"\D", "", match)]


def is_luhn_valid(digits):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_pii_report_matches_reference_rules(spark, medium_dir, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        "0",
        "255",
        "256",
        " ",
        "-",
        "+1",
        "(",
        "4111",
        "1111",
        "é",
        "😀",
        "\n",
    ]
    fragments += ["4111111111111111", "10.0.0.1", "+81 3 5555 0100"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)] + [None, ""]
    texts += [row["text"] for row in read_rows(medium_dir, "documents")]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    report = collect_rows(queries.personal_data_report(spark, data_dir))
    assert len(report) == len(texts)
    for row in report:
        text = texts[row["doc_id"]] or ""
        spans = {
            kind: [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        }
        joined_spans = ",".join(span for matches in spans.values() for span in matches)
        assert [row[f"n_{kind}"] for kind in spans] == [
            len(matches) for matches in spans.values()
        ]
        assert row["base_sha256"] == hashlib.sha256(
            joined_spans.encode()
        ).hexdigest() and row["spans"].startswith(joined_spans)


def test_redaction_uses_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 TODAY": "pay to [IBAN] TODAY",
        "pay to GB82WEST12345698765432.": "pay to [IBAN].",
        "pay to GB83 WEST 1234 5698 7654 32": None,
        "card 4111 1111 1111 1112": None,
        "order 4111-1111-1111-1111": "order [CARD]",
        "Tel: 03-5555-0100": "Tel: [LOCAL_PHONE]",
        "part 03-5555-0100": None,
        "call about order 03-5555-0100": None,
        "個人番号は1234 5678 9018です": "個人番号は[INDIVIDUAL_NUMBER]です",
        "個人番号は1234 5678 9017です": None,
        "SSN 123-45-6789": "SSN [SOCIAL_SECURITY_NUMBER]",
        "SSN 666-45-6789": None,
        "from 2001:db8::8a2e:370 at 12:30:45": "from [IPV6] at 12:30:45",
        'api_key = "0123456789abcdef0123456789abcdef"': 'api_key = "[SECRET]"',
        "commit 0123456789abcdef0123456789abcdef": None,
        "😀 x@10.0.0.1.example 😀": "😀 [EMAIL] 😀",
    }
    redacted = collect_as_map(
        pii.redact_pii(documents(spark, enumerate(expected))), "doc_id", "text"
    )
    assert [redacted[doc_id] for doc_id in range(len(expected))] == [
        masked or original for original, masked in expected.items()
    ]


def test_iban_match_ends_at_country_specific_length(spark):
    def make_iban(country, bban):
        check_digits = (
            98 - int("".join(str(int(char, 36)) for char in f"{bban}{country}00")) % 97
        )
        return " ".join(re.findall(".{1,4}", f"{country}{check_digits:02}{bban}"))

    bbans = {
        "DE": "123456780012345678",
        "ES": "12345678901234567890",
        "MT": "TEST011000012345ABCDEFG001S",
    }
    texts = [
        f"send {make_iban(*account)}{suffix}"
        for account in bbans.items()
        for suffix in ("", " 50 EUR", " 2025")
    ]
    texts.append(f"send {make_iban('ZZ', '1234567890123')} today")
    redacted = collect_as_map(
        pii.redact_pii(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    expected = ["send [IBAN]", "send [IBAN] 50 EUR", "send [IBAN] 2025"] * 3 + [
        "send [IBAN] today"
    ]
    assert [redacted[doc_id] for doc_id in range(len(texts))] == expected


def test_context_raises_or_lowers_confidence_score(spark):
    docs = documents(
        spark, enumerate(["version 10.0.0.1", "at 10.0.0.1", "server 10.0.0.1"])
    )
    spans = collect_as_map(pii.detect_pii(docs), "doc_id", "spans")
    assert [spans[doc_id][0]["score"] for doc_id in range(3)] == [0.5, 0.7, 1.0]


def test_redaction_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    long_rows = [
        (doc_id, fragment * 300_000 + " a@b.example")
        for doc_id, fragment in enumerate(["a", "7", "a@", "+1", "9.9.999 "])
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + long_rows))
    redacted_df = pii.redact_pii(docs)
    assert redacted_df.columns == pii.detect_pii(docs).columns == docs.columns
    masked_rows = [
        (doc_id, text.replace("a@b.example", "[EMAIL]")) for doc_id, text in long_rows
    ]
    assert [
        (row["doc_id"], row["text"]) for row in collect_rows(redacted_df)
    ] == EDGE_CASE_ROWS + masked_rows
