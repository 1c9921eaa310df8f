import itertools
import random
import textwrap

import pytest

from playmart.llm.corpus import read_documents
from playmart.llm.license_notices import GRANTS, NAMES
from playmart.llm.licenses import fit_license_model, run_license_scan, scan_licenses
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Phrasings that do not appear in the training notices.
NOTICE_VARIANTS = {
    "This code may be used under the terms of the MIT license.": ["mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache"],
    "Photos: CC BY-SA 4.0\nWords: cc by-nc 4.0": ["cc-by-nc", "cc-by-sa"],
    "Covered by the GNU Lesser General Public License, v3 or later": ["lgpl"],
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "The rights of all passengers with reserved seats are protected.": [],
    "Ich fahre mit dem Rad.": [],
    "Apache helicopters flew under the bridge.": [],
}
SAMPLE_NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "gpl": "This work is licensed under the GNU General Public License, version 3.",
    "mit": "Released under the MIT License.",
    "proprietary": "All rights reserved.",
}


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return fit_license_model(read_documents(spark, sample_data("sf0.01")))


def test_detects_all_sample_notices_without_false_positives(spark, sample_data):
    texts = dict(read_documents(spark, sample_data("sf0.1")).collect())
    rows = run_license_scan(spark, sample_data("sf0.1")).collect()
    assert len(rows) == len(texts) and sum(bool(row.licenses) for row in rows) > 200
    for row in rows:
        text = texts[row.doc_id]
        expected_families = {
            family for family, notice in SAMPLE_NOTICES.items() if notice in text
        }
        assert (
            expected_families <= set(row.licenses.split(",")) <= {"", *SAMPLE_NOTICES}
        )
        if not any(
            keyword in text.lower()
            for keyword in ("licens", "rights", "reserved", "under ")
        ):
            assert not row.notices


def test_classifies_notice_variants_and_unknown_licenses(spark, model):
    texts = [*NOTICE_VARIANTS, "Licensed under the Frobnitz Community License."]
    *variant_rows, unknown_row = sorted(
        scan_licenses(create_corpus_df(spark, enumerate(texts)), model).collect()
    )
    assert {row.text: row.licenses for row in variant_rows} == NOTICE_VARIANTS
    assert [(notice.family, notice.confirmed) for notice in unknown_row.notices] == [
        ("unknown", False)
    ]


def test_confirms_line_wrapped_grants(spark, model):
    expected = {
        textwrap.indent(textwrap.fill(grant, width), prefix): [family]
        for family, grants in GRANTS.items()
        for grant, width, prefix in itertools.product(grants, (30, 72, 80), ("", " * "))
    }
    rows = scan_licenses(create_corpus_df(spark, enumerate(expected)), model).collect()
    assert {row.text: row.licenses for row in rows} == expected
    assert all(notice.confirmed for row in rows for notice in row.notices)


def test_confirms_multiple_licenses_on_one_line(spark, model):
    expected = {
        f"Released under the {NAMES[a][0]} or the {NAMES[b][0]}.": sorted([a, b])
        for a, b in itertools.permutations(NAMES, 2)
    }
    families = ["bsd", "isc", "lgpl", "mit"]
    filler = f". {random_text(random.Random(1), 200)}. "
    expected[filler.join(GRANTS[family][-1] for family in families)] = families
    rows = scan_licenses(create_corpus_df(spark, enumerate(expected)), model).collect()
    assert {row.text: row.licenses for row in rows} == expected


def test_detects_notice_at_end_of_long_text(spark, model):
    text = f"😀{random_text(random.Random(0), 100_000)}\n{SAMPLE_NOTICES['mit']}\n"
    (notice,) = (
        scan_licenses(create_corpus_df(spark, [(1, text)]), model).first().notices
    )
    assert text[notice.start : notice.end] == SAMPLE_NOTICES["mit"]
    assert notice.probability > 0.9 and notice.template_match == 1


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_edge_case_rows_and_empty_input_have_no_notices(spark, rows):
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    scanned_df = scan_licenses(docs_df, fit_license_model(docs_df))
    assert scanned_df.filter("size(notices) + size(licenses) = 0").count() == len(rows)
    if rows:
        assert_columns_preserved(scanned_df, replaced=["notices", "licenses"])
