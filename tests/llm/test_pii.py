"""Tests for PII detection and redaction. All addresses, phone and card numbers are synthetic."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm.mentions import find_known_spans, find_mentions
from sitetally.llm.pii import redact_personal_data
from sitetally.llm.queries import personal_data
from tests.compare import collect_multiset
from tests.llm.corpora import make_documents_df, make_edge_case_documents

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits))
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    valid_lengths = {"card": range(14, 20), "phone": range(10, 16)}
    return (
        pii_type == "email"
        or len(digits) in valid_lengths[pii_type]
        and (pii_type == "phone" or luhn_sum % 10 == 0)
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- ()é0", "a@b.c", "1.2", ".255", "256", "+1555", CARD_NUMBER]
        )
    )
)
def test_linear_scan_matches_reference_regexes(parts):
    text = "".join(parts)
    assert list(find_known_spans(text)) == [
        (*match.span(), pii_type)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "1.", "a@", "a.", "+1", "(1", "a-"):
        list(find_mentions(fragment * 100_000 + "x"))
    assert time.process_time() - start_time < 20


def test_reports_span_counts_and_code_point_offsets(spark, tmp_path):
    text = f"🙂 10.0.0.1@example.org, 300.1.1.1, {CARD_NUMBER}, 4111111111111112, +1 (555) 010-0199"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "email:2:22,ip:2:10,card:35:54,phone:74:91"
    assert sorted(personal_data(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_bootstrapped_patterns_discover_identifiers_iteratively(spark):
    cases = [
        (f"Call me on +44 20 7946 {i:04}.", "Call me on [PHONE].") for i in range(200)
    ]
    for i in range(20):
        cases.append((f"call me on 555-01{i:02}", "call me on [PHONE]"))
        cases.append((f"Our hotline: 555-01{i:02}", "Our hotline: [PHONE]"))
        cases.append(2 * (f"order number 2024-{i:04}",))
    cases.append(("our hotline 0800 12345 is free", "our hotline [PHONE] is free"))
    cases += 50 * [("order number +1 555 010 0199", "order number [PHONE]")]
    cases.append(("é 10.0.0.1@example.org é", "é [EMAIL] é"))
    cases += [(text, text) for _, text in make_edge_case_documents(0)]

    doc_ids = [None if i % 7 == 0 else i // 3 for i in range(len(cases))]
    input_df, expected_df = (
        make_documents_df(spark, zip(doc_ids, texts)) for texts in zip(*cases)
    )
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.dtypes == expected_df.dtypes and collect_multiset(
        redacted_df
    ) == collect_multiset(expected_df)
