"""All names, addresses, numbers and credentials here are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.corpus import read_documents
from playmart.llm.pii import (
    estimate_labels,
    find_pii,
    fit_pii_model,
    redact_pii,
    run_pii_scan,
)
from playmart.llm.pii_rules import PII_KINDS, find_candidate_spans
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

MASKING_CASES = {
    "Write to ann.lee@example.org or 10.0.0.255!": "Write to [EMAIL] or [IP]!",
    "😀 4111 1111 1111 1111, +49 (30) 555-0142": "😀 [CARD], [PHONE]",
    "+411111111117": "[PHONE]",
    "Dear John Smith, welcome.": "Dear [NAME], welcome.",
    "She lives at 12 Maple Street now.": "She lives at [ADDRESS] now.",
    "Please call (202) 555-0143 today.": "Please call [LOCAL_PHONE] today.",
    "His SSN is 219-09-9999.": "His SSN is [ID_NUMBER].",
    "Pay to IBAN DE89 3704 0044 0532 0130 00.": "Pay to IBAN [IBAN].",
    'token = "9b0b3c6a43eb78aa99cbd7049c57"': 'token = "[SECRET]"',
    "She was born on 1984-02-29.": "She was born on [BIRTH_DATE].",
    "Contact bob [at] gmail [dot] com": "Contact [SPELLED_EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "We flew from New York to the Grand Canyon on 2021-07-04.",
    "See commit 9b0b3c6a43eb78aa99cbd7049c57 and order 88213345.",
    "Neither 999.1.1.1 nor 4111 1111 1111 1112 nor +12 34 is real.",
]


def find_rule_based_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(match):
        digits = extract_digits(match)[::-1]
        checksum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (\né07", "b.c", "1.2", "300", "0000", "411111111117"])
    )
)
def test_rule_based_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [
        span[:3] for span in find_candidate_spans(text) if PII_KINDS[span.kind].certain
    ]
    assert actual == find_rule_based_spans(text)


def test_scans_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "a.", "1 ", "+1", "a@", "a-1"):
        list(find_candidate_spans(fragment * 60_000 + "@("))
    assert time.process_time() - start_time < 20


def test_expectation_maximisation_identifies_unreliable_labeler():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.5, 0.02], [0.01, 0.02, 0.3, 0.5]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    patterns, pattern_ids, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    probabilities, reliabilities = estimate_labels(
        patterns, counts, np.array([True, True, True, False])
    )
    assert reliabilities == pytest.approx([0.97, 0.94, 0.42, 0.98], abs=0.06)
    majority_vote = votes[:, :3].sum(axis=1) > votes[:, 3]
    assert ((probabilities[pattern_ids] > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.05


def test_sample_scan_reports_only_rule_based_spans_and_secrets(spark, sample_data):
    texts = dict(read_documents(spark, sample_data("sf0.01")).collect())
    rows = run_pii_scan(spark, sample_data("sf0.01")).collect()
    assert len(rows) == len(texts) and sum(row.n_email for row in rows) > 5
    for row in rows:
        spans = sorted(
            find_rule_based_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert [
            span for span in row.spans.split(",") if span and "secret" not in span
        ] == formatted_spans
        assert row.spans.count("secret") >= texts[row.doc_id].count(' token = "')


def test_redacts_pii_and_preserves_other_text(spark):
    rows = [*enumerate([*MASKING_CASES, *NON_PII_TEXTS]), *edge_case_rows()]
    documents_df = with_clashing_columns(create_corpus_df(spark, rows))
    model = fit_pii_model(documents_df)
    redacted_df = redact_pii(documents_df, model)
    assert redacted_df.columns == documents_df.columns
    assert to_multiset(redacted_df.select("text")) == to_multiset(
        (MASKING_CASES.get(row[1], row[1]),) for row in rows
    )

    pii_df = find_pii(documents_df, model)
    assert pii_df.filter("size(pii) = 0").count() == len(NON_PII_TEXTS) + len(
        edge_case_rows()
    )
    assert_columns_preserved(pii_df, replaced=["pii"])


def test_model_fit_on_empty_corpus_finds_rule_based_spans(spark):
    model = fit_pii_model(create_corpus_df(spark, []))
    assert find_pii(create_corpus_df(spark, []), model).isEmpty()
    assert model.spans("at a@b.c") == [("email", 3, 8, 1.0, True)]
