import textwrap

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipewatch.llm import jobs, licenses
from swipewatch.llm.license_templates import BSD_DISCLAIMER, COMMON_TEMPLATES, NOTICES
from swipewatch.llm.licenses import TemplateIndex, align, scan_licenses
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INDEX = TemplateIndex(COMMON_TEMPLATES)
MIT = dict(NOTICES)["MIT"]
WORDS = st.lists(st.sampled_from("abc"), max_size=12)


def scan(*texts: str) -> list[list[licenses.Match]]:
    return INDEX.scan(pa.array(texts), 0.85)


@given(WORDS, WORDS, st.integers(-4, 4), st.integers(0, 16))
def test_banded_alignment_matches_full_score_matrix(template, words, diagonal, band):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for row, template_word in enumerate(template):
        for col, word in enumerate(words):
            if abs(col - row - diagonal) <= band:
                match_score = scores[row][col] + (2 if word == template_word else -1)
                gap_score = max(scores[row][col + 1], scores[row + 1][col]) - 1
                scores[row + 1][col + 1] = max(0, match_score, gap_score)
    assert align(template, words, diagonal, band).score == max(map(max, scores))


def test_each_template_matches_only_its_own_license():
    results = scan(
        *(
            f"{generate_text(1, 30)}. {text}. {generate_text(2, 30)}"
            for _, text in COMMON_TEMPLATES
        )
    )
    actual = [
        [(match.license, match.coverage) for match in matches] for matches in results
    ]
    assert actual == [[(name, 1)] for name, _ in COMMON_TEMPLATES]


@pytest.mark.parametrize("step", [5, 1 << 16])
def test_reports_coverage_and_span_of_edited_and_reflowed_notice(step, monkeypatch):
    monkeypatch.setattr(licenses, "STEP_BYTES", step)
    edited = (
        MIT.replace("any person", "any living human").replace("merge, ", "").upper()
    )
    notice = "\n * ".join(textwrap.wrap(edited, 40))
    text = f"Ünïcode {generate_text(1, 50)}\n/* {notice} */ {generate_text(2, 50)}"
    ((match,),) = scan(text)
    assert (match.license, match.matched_words, match.coverage) == ("MIT", 47, 47 / 49)
    assert text.encode()[match.start : match.end].decode() == notice


def test_reports_all_repeated_and_distinct_notices():
    (matches,) = scan("All rights reserved. " * 3 + "Licensed under CC BY-NC 4.0.")
    assert [match.license for match in matches] == [
        *["all-rights-reserved"] * 3,
        "CC-BY-NC-4.0",
    ]


@pytest.mark.parametrize("copies", [2, 3, 10])
# The copyright line is fictional test data.
@pytest.mark.parametrize(
    "lead", ["", "Copyright (c) 2020 Example Corporation and contributors\n"]
)
def test_reports_all_adjacent_copies_of_each_template(copies, lead):
    results = scan(*(f"{lead}{text}\n" * copies for _, text in COMMON_TEMPLATES))
    actual = [
        [(match.license, match.coverage) for match in matches] for matches in results
    ]
    assert actual == [[(name, 1)] * copies for name, _ in COMMON_TEMPLATES]


def test_finds_edited_notice_among_fragments_and_verbatim_copies():
    (matches,) = scan(
        "\n".join([MIT, MIT[:150], MIT.replace("merge, ", ""), MIT[150:], MIT])
    )
    assert [match.matched_words for match in matches] == [49, 48, 49]


@pytest.mark.parametrize("chosen", [(0, 1), (0, 1, 3), (0, 1, 2, 3)])
def test_bsd_match_spans_full_text_and_identifies_variant(chosen):
    # The copyright holder is fictional test data.
    clauses = [
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement: This product includes software developed by Example Ltd.",
        "Neither the name of Example Ltd nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ]
    text = "\n * ".join(
        [dict(NOTICES)["BSD"], *(clauses[i] for i in chosen), BSD_DISCLAIMER]
    )
    ((match,),) = scan(text)
    assert (match.license, match.start, match.end) == (
        f"BSD-{len(chosen)}-Clause",
        0,
        len(text),
    )


def test_modified_condition_lowers_coverage():
    full_text = max((text for name, text in COMMON_TEMPLATES if name == "MIT"), key=len)
    (intact,), (modified,) = scan(
        full_text, full_text.replace("shall be included", "may be omitted")
    )
    assert (intact.matched_words, intact.coverage, intact.end) == (
        163,
        1,
        len(full_text),
    )
    assert (modified.license, modified.coverage) == ("MIT", 161 / 163)


def test_ignores_fragments_and_notices_split_across_texts():
    texts = (
        MIT[:120],
        "Seats were reserved for all rights holders",
        "All rights",
        "reserved",
    )
    assert not any(scan(*texts))


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="needs"):
        TemplateIndex([("MIT", "MIT")])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*build_edge_case_rows(), (30, f"{generate_text(3, 60_000)} {MIT}")]
    scanned = scan_licenses(with_conflicting_columns(corpus(spark, rows))).collect()
    assert len(scanned) == len(rows) and {row.start for row in scanned} == {"start"}
    assert [
        (row.doc_id, match.license) for row in scanned for match in row.matches
    ] == [(30, "MIT")]


def test_handles_empty_corpus(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_job_matches_substring_search_for_license_names(spark, data_dir):
    license_ids = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "all-rights-reserved",
    }
    docs = jobs.read_corpus(spark, data_dir).collect()
    expected = {
        (d.doc_id, license_ids[name])
        for d in docs
        for name in license_ids
        if name in (d.text or "")
    }
    notices = jobs.license_notices(spark, data_dir).collect()
    assert (
        {(row.doc_id, row.license) for row in notices if row.license}
        == expected
        != set()
    )
    assert {row.doc_id for row in notices} == {doc.doc_id for doc in docs}
