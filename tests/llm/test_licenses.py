"""Tests for patience alignment and license scanning. The license statements are synthetic."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from techtide.llm import queries
from techtide.llm.license_templates import Template, standard_templates
from techtide.llm.licenses import LicenseScanner, scan_licenses
from techtide.llm.patience import align, longest_increasing_subsequence
from tests.comparison import rows
from tests.llm.corpora import make_documents, random_text, read_table_rows

SCANNER = LicenseScanner(standard_templates(), 0.8)


def detect_licenses(text: str) -> list[str]:
    return [notice.license for notice in SCANNER.scan([text.encode()])[0]]


def get_license_notice(name: str) -> str:
    template_text = next(
        text for license_id, text in standard_templates() if license_id == name
    )
    return " ".join(template_text.replace("[", "").replace("]", "").split())


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        c
        for n in range(8)
        for c in map(list, combinations(values, n))
        if c == sorted(c)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdefg", max_size=15), st.text("abcdefg", max_size=15))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def test_aligns_repeated_word_when_unique_between_anchors():
    text = "1 the 2 anchor 3 the 4".split()
    template = "5 the 6 anchor 7 the 8".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license():
    for name, template_text in standard_templates():
        notice = template_text.replace("[", "").replace("]", "")
        assert detect_licenses(f"Some words before. {notice} And after.") == [name]


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("# RELEASED under\n# the mit-license", ["MIT"]),
        ("Licensed under the terms of the MIT License", ["MIT"]),
        ("Released under the Pirate License.", []),
        ("Er kam mit dem Zug. The license was under the seat.", []),
        ("License MIT the under licensed", []),
        ("all of us know about the one or two rights reserved", []),
        ("Licensed under the MIT License. " * 3, ["MIT"] * 3),
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        ("Licensed under the MIT License or the ISC License.", ["ISC", "MIT"]),
        (
            "Licensed under the Apache License, Version 2.0. Mit dem Zug.",
            ["Apache-2.0"],
        ),
        (
            "Licensed under the ISC License. Licensed under CC BY 4.0",
            ["CC-BY-4.0", "ISC"],
        ),
    ],
)
def test_detects_statements_only_when_words_align(text, licenses):
    assert detect_licenses(text) == licenses


@pytest.mark.parametrize("length", [7, 12, 60, 5_000])
@pytest.mark.parametrize(
    ("name", "before"),
    [
        ("MIT", "sublicense"),
        ("BSD-3-Clause", "nor the names"),
        ("GPL-3.0", "under the terms"),
        ("GPL-2.0", "either version"),
    ],
)
def test_matches_full_notice_across_long_insertion(name, before, length):
    # The inserted words are synthetic test data.
    text = (
        get_license_notice(name)
        .replace(before, f"{random_text(1, length)} {before}")
        .rstrip(".")
    )
    assert SCANNER.scan([text.encode()]) == [[(name, 1.0, 0, len(text))]]


def test_does_not_merge_separate_notices_or_unrelated_words_across_long_gap():
    bsd2_notice = get_license_notice("BSD-2-Clause")
    filler = random_text(1, 12)
    bsd3_notice = get_license_notice("BSD-3-Clause").replace(
        "the copyright holder", filler
    )
    assert detect_licenses(f"{bsd2_notice} {filler} {bsd3_notice}") == [
        "BSD-3-Clause",
        "BSD-2-Clause",
    ]
    assert detect_licenses(f"{bsd3_notice} {filler} {bsd2_notice}") == [
        "BSD-3-Clause",
        "BSD-2-Clause",
    ]
    assert (
        detect_licenses(
            f"Licensed under the GNU General Public License {random_text(1, 9)} 3"
        )
        == []
    )


def test_notice_span_starts_at_nearest_candidate():
    false_starts = "permission denied " * 2_000
    text = false_starts + get_license_notice("MIT").replace(
        "is hereby", f"{random_text(1, 60)} is hereby"
    )
    assert SCANNER.scan([text.encode()]) == [
        [("MIT", 1.0, len(false_starts), len(text))]
    ]


def test_reports_span_and_coverage_of_edited_notice(spark):
    template = Template("Own", "one two [three] four five six seven eight nine ten")
    notice = "One, three four and also five CHANGED seven eight nine ten"
    long_text = f"{random_text(1, 200_000)} 🙂 {notice}."
    docs_df = make_documents(
        spark, [(1, long_text), (2, None), (2, None), (None, ""), (3, "two three four")]
    )
    result_df = scan_licenses(docs_df.withColumnRenamed("label", "license"), [template])
    assert rows(result_df.select("doc_id", "license", "coverage")) == [
        (None, None, 0.0),
        (1, "Own", 0.8),
        (2, None, 0.0),
        (2, None, 0.0),
        (3, None, 0.0),
    ]
    [span] = result_df.where("doc_id = 1").first().notices
    assert long_text[span.start : span.stop] == notice


def test_license_notices_query_matches_substring_search(spark, small_dir):
    phrases = {
        "Apache-2.0": "under the apache license version 2 0",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    actual = dict(
        queries.license_notices(spark, small_dir).select("doc_id", "licenses").collect()
    )
    for row in read_table_rows(small_dir, "documents"):
        normalized = " ".join(
            "".join(c if c.isalnum() else " " for c in row["text"].lower()).split()
        )
        assert actual[row["doc_id"]] == ",".join(
            name for name in phrases if phrases[name] in normalized
        )
