"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from reachcast.llm.personal_data import find_personal_data, mask_personal_data
from reachcast.llm.plans import personal_data_spans
from tests.helpers import read_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_parsers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@@...+-  ()a0127é\n",
        "255",
        "256",
        "0001",
        "x.org",
        "4111 1111",
        "1.2.",
        "+1 555",
    ]
    fragments += ["tel:", "[at]", "\U0001f600", "11111111", "a@b.c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(6000)]
    spans_by_doc = dict(
        find_personal_data(make_documents_df(spark, texts))
        .select("doc_id", "spans")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.is_base
        ] == reference_pii_spans(text), text
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == set(
        REFERENCE_PII_PATTERNS
    )


MASKING_CASES = {
    "Write to jo.doe+x@mail.example.org.": "Write to [EMAIL].",
    "jo [at] example [dot] org or jo(at)example.org": "[EMAIL] or [EMAIL]",
    "\U0001f600 10.0.0.255, 10.0.0.256": "\U0001f600 [IP], 10.0.0.256",
    "4111-1111-1111-1111, 4111-1111-1111-1112": "[CARD], 4111-1111-1111-1112",
    "+1 (202) 555-0100 4111111111111111 4111 1111 1111 1111 7": "[PHONE] [CARD] [CARD] 7",
    "Tel: (030) 555 0100 or +1 (202) 555-0100": "Tel: [PHONE] or [PHONE]",
    "IBAN GB82 WEST 1234 5698 7654 32 PLEASE": "IBAN [ACCOUNT] PLEASE",
    "Account no. 12-345678": "Account no. [ACCOUNT]",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "at 221B Old Mill Street, second floor": "at [ADDRESS], second floor",
    "ftp://jo:hunter2@files.example.org/a": "ftp://[LOGIN]/a",
    'secret token = "0a1b2c3d4e5f6a7b"': 'secret token = "[SECRET]"',
    "key AKIA" + "EXAMPLE0" * 2: "key [SECRET]",
}
NON_PII_TEXTS = [
    "A token gesture, the secret garden, and a hotel 5551234 miles away.",
    "Version 2.0 of 1999, on account of 12 delays down the street.",
    "IBAN GB00 WEST 1234 5698 7654 32, SSN 000-12-3456, https://example.org:8080/a, @home",
]


def test_masking_replaces_only_pii_values(spark):
    texts = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        (None, "a@b.c"),
        (None, "a@b.c"),
        "1" * 50_000,
    ]
    docs_df = make_documents_df(spark, texts)
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    replacements = {**MASKING_CASES, "a@b.c": "[EMAIL]"}
    expected = [
        (row.doc_id, replacements.get(row.text, row.text)) for row in docs_df.collect()
    ]
    rows = masked_df.collect()
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_empty_input_produces_empty_output(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_personal_data_spans_counts_and_checksums_base_spans(spark, small_dir):
    rows_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, small_dir).collect()
    }
    for doc in read_rows(small_dir, "documents"):
        spans, row = reference_pii_spans(doc["text"]), rows_by_doc[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
