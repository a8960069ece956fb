"""Test license detection on the sample and on synthetic statements not in the templates."""

import pytest

from nextpick.llm.licenses import (
    ScanSettings,
    fit_license_model,
    find_license_paragraphs,
    scan_licenses,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, texts_by_id
from tests.support import run_sql_to_pandas, collect_sorted_rows

SAMPLE_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}
LICENSE_STATEMENTS = {
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "// Widgets is released under the MIT license, see LICENSE.txt": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "Photo by A. Person, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Figures are licensed under CC BY 4.0": "CC-BY",
    "It is licensed under the GNU Lesser General Public License, version 3": "LGPL",
    "The code is licensed under the GNU General Public License, version 2": "GPL",
    "She studied at MIT and later lost her driving license.": "unknown",
    "All seats are reserved, and the rights of the general public are limited.": "unknown",
    "The Apache helicopter flew under the bridge.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_license_model(spark.read.parquet(f"{sample}/documents.parquet"))


def test_detected_licenses_match_sample_license_lines(spark, sample, model):
    result = scan_licenses(spark.read.parquet(f"{sample}/documents.parquet"), model)
    expected = [
        (
            doc_id,
            sorted(
                SAMPLE_LINES[x] for x in SAMPLE_LINES if x in " ".join(text.split())
            ),
        )
        for doc_id, text in run_sql_to_pandas(
            sample, "SELECT doc_id, text FROM documents ORDER BY 1"
        ).values
    ]
    assert sum(bool(families) for _, families in expected) > 20
    assert collect_sorted_rows(result.select("doc_id", "families")) == expected


def test_classifies_unseen_statements_without_false_positives(spark, model):
    result = scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS)), model)
    assert [row[1] for row in collect_sorted_rows(result)] == list(
        LICENSE_STATEMENTS.values()
    )


def test_handles_edge_case_rows_and_multiple_licenses(spark, model):
    multi_license_text = (
        f"{LONG_TEXT}\n\nAll rights reserved.\nReleased under the MIT License.\n" * 2
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, multi_license_text)])
    expected = dict.fromkeys(texts_by_id(EDGE_CASE_ROWS), []) | {
        1: ["MIT", "proprietary"]
    }
    assert (
        dict(
            collect_sorted_rows(scan_licenses(docs, model).select("doc_id", "families"))
        )
        == expected
    )
    paragraphs = find_license_paragraphs(docs, model).where(
        "confirmed AND probability > 0.8"
    )
    assert collect_sorted_rows(paragraphs.select("paragraph_no")) == [
        (2,),
        (3,),
        (6,),
        (7,),
    ]


def test_handles_custom_notices_wrapped_paragraphs_and_empty_corpus(
    spark, assert_native
):
    notices = {
        "house": ["For use within the house only."],
        "open": ["Anyone may copy this."],
    }
    model = fit_license_model(
        documents(spark, []), notices, ScanSettings(separator=r"\n\n")
    )
    docs = documents(spark, [(1, "Title\n\nFor use\nwithin the\nhouse only")])
    result = scan_licenses(docs, model)
    assert collect_sorted_rows(result.select("doc_id", "license")) == [(1, "house")]
    assert_native(result)
    assert scan_licenses(documents(spark, []), model).isEmpty()
