"""Tests for license detection."""

import random
from itertools import combinations, pairwise

import pytest

from quarterbook.llm import jobs
from quarterbook.llm.licenses import (
    LicenseMatcher,
    normalised_words,
    read_templates,
    scan_licenses,
)
from tests.helpers import physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    generate_text,
    sample_rows,
)

TEMPLATES = read_templates()
MATCHER = LicenseMatcher(TEMPLATES, 0.9)
RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": RESERVED,
}


def detected_licenses(text):
    return sorted(match.license for match in MATCHER.matches(text))


def dice(words, other_words):
    bigrams = set(pairwise(words))
    other_bigrams = set(pairwise(other_words))
    return 2 * len(bigrams & other_bigrams) / (len(bigrams) + len(other_bigrams))


@pytest.mark.parametrize("name", TEMPLATES)
def test_embedded_template_matches_only_its_own_license(name):
    for template in TEMPLATES[name]:
        (match,) = MATCHER.matches(
            f"{generate_text(1, 200)} {template} {generate_text(2, 200)}"
        )
        assert match[:3] == (name, 1.0, 200)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" * RELEASED UNDER THE\n * ＭＩＴ LICENCE", ["MIT"]),
        ("under the GNU General Public License v2", ["GPL-2.0"]),
        ("© 2020 X. All rights reserved. Under the MIT License", [RESERVED, "MIT"]),
        ("All rights reserved. All rights reserved.", [RESERVED, RESERVED]),
        ("Licensed under the terms of the Apache 2.0 License", ["Apache-2.0"]),
        ("under the terms of the BSD 3-Clause License", ["BSD-3-Clause"]),
        (
            "under the terms of the GNU General Public License version 2 as published",
            ["GPL-2.0"],
        ),
        ("under the terms of the GNU Lesser General Public License", []),
        ("under the terms of the Apache License, Version 1.1", []),
        ("Released under the Made-Up License.", []),
        ("Licensed under CC BY-NC 9.0", []),
        ("They met under the MIT dome, and all rights were reserved.", []),
    ],
)
def test_detects_license_notices(text, expected):
    assert detected_licenses(text) == expected


@pytest.mark.parametrize(
    "name",
    """AGPL-3.0 Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1
    LGPL-3.0 MPL-1.1 MPL-2.0""".split(),
)
def test_detects_long_license_from_truncated_and_edited_text(name):
    for template in TEMPLATES[name][-2:]:
        # The truncation and word substitutions are synthetic.
        words = normalised_words(template)[30:-30]
        words[50::100] = ["changed"] * len(words[50::100])
        (match,) = MATCHER.matches(" ".join(words))
        assert match.license == name and match.end - match.start > 800


def test_edited_text_is_scored_by_bigram_dice_coefficient():
    template = TEMPLATES["BSD-3-Clause"][-1]
    edited = template.replace("the copyright holder nor", "Made-Up Labs nor").replace(
        "3. ", ""
    )
    (match,) = MATCHER.matches(edited)
    assert match.license == "BSD-3-Clause"
    assert (
        0.9
        < match.dice
        == dice(normalised_words(edited), normalised_words(template))
        < 1
    )


@pytest.mark.parametrize("gap", [0, 10, 40, 50, 100, 200])
@pytest.mark.parametrize("copies", [2, 4])
@pytest.mark.parametrize("name_words", [2, 15])
def test_detects_multiple_edited_copies(gap, copies, name_words):
    template = TEMPLATES["BSD-3-Clause"][-1]
    words = []
    expected = []
    for i in range(copies):
        # The copyright holder names are synthetic.
        owner = generate_text(100 + i, name_words)
        edited = normalised_words(
            template.replace("the copyright holder nor", f"{owner} nor")
        )
        words += normalised_words(generate_text(i, gap)) + edited
        similarity = dice(edited, normalised_words(template))
        expected.append(
            ("BSD-3-Clause", similarity, len(words) - len(edited), len(words))
        )
    assert sorted(MATCHER.matches(" ".join(words))) == sorted(expected)


def test_distinguishes_adjacent_similar_licenses():
    rng = random.Random(0)
    for seed in range(200):
        names = rng.choices(["BSD-2-Clause", "BSD-3-Clause", "MIT"], k=4)
        words = []
        for name in names:
            edited = normalised_words(TEMPLATES[name][-1])
            # The word substitutions are synthetic.
            for i in rng.sample(range(len(edited)), rng.randrange(4)):
                edited[i] = "changed"
            words += [generate_text(seed, rng.choice([0, 3, 10, 50])), *edited]
        matches = sorted(
            MATCHER.matches(" ".join(words)), key=lambda match: match.start
        )
        assert [match.license for match in matches] == names


@pytest.mark.parametrize("threshold", [0.6, 0.75, 0.9])
def test_text_matches_iff_any_window_meets_threshold(threshold):
    rng = random.Random(1)
    template = list("abcdefabghij")
    matcher = LicenseMatcher({"X": [" ".join(template)]}, threshold)
    for _ in range(200):
        words = [
            rng.choice("abcxyz") if rng.random() < 0.25 else word
            for word in template * 3
        ]
        windows = combinations(range(len(words) + 1), 2)
        max_dice = max(dice(words[start:end], template) for start, end in windows)
        matches = matcher.matches(" ".join(words))
        assert bool(matches) == (max_dice >= threshold)
        for match in matches:
            assert (
                threshold
                <= match.dice
                == dice(words[match.start : match.end], template)
            )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_bounds_cause_no_false_negatives(threshold):
    words = [f"w{first}{second}" for first in "abc" for second in "abcdefghij"] + [
        "end"
    ]
    matcher = LicenseMatcher({"X": [" ".join(words)]}, threshold)
    for length in range(2, len(words) + 1):
        meets_threshold = dice(words[:length], words) >= threshold
        assert bool(matcher.matches(" ".join(words[:length]))) == meets_threshold


def test_scan_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, f"{generate_text(3, 60_000)} Released under the MIT License."),
    ]
    result = scan_licenses(make_documents(spark, rows))
    expected = [
        (50, "MIT", 1.0),
        *((doc_id, None, None) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert collect_tuples(result, "doc_id", "license", "dice") == sort_rows(expected)
    assert "Exchange" not in physical_plan(result)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_detects_licenses_in_sample_data(spark, sample_dir):
    result = dict(
        collect_tuples(jobs.document_licenses(spark, sample_dir), "doc_id", "matches")
    )
    assert any(result.values())
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        expected = {name for notice, name in NOTICES.items() if notice in text}
        detected = {match.license for match in result[doc_id]}
        assert expected <= detected <= set(NOTICES.values())
        assert not detected or "icense" in text or "reserved" in text
