"""Tests for license signature rules, keyword prefiltering and overlap resolution."""

import re

import pytest

from curbside.llm.licenses import Rule, default_rules, parse_rules, scan_licenses
from curbside.llm.queries import BASE_SIGNATURES
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows

# Synthetic notices mapped to their expected license labels.
LICENSES_BY_NOTICE = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GPLv2 or (at your option) any later version": ["gpl-2-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY-NC-SA 3.0, text: CC BY 4.0": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0"],
    'The BSD 3-Clause "New" or "Revised" License': ["bsd-3-clause"],
    "Dual-licensed: MPL 2.0 or\nEclipse Public License - v 2.0": ["epl-2", "mpl-2"],
    "Data under the Open Database License (ODbL)": ["odbl"],
    "Copyright (c) 1999 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Rad; an Apache helicopter flew by; the commit licenses nothing.": [],
    "under the mit licensed": ["mit"],
    "occ by ncs": [],
}


def test_detects_expected_licenses_in_notices(documents):
    scanned = scan_licenses(documents(list(enumerate(LICENSES_BY_NOTICE)))).collect()
    assert {row.text: row.licenses for row in scanned} == LICENSES_BY_NOTICE
    assert all(
        0 < row.confidence <= 1 if row.licenses else row.confidence == 0
        for row in scanned
    )


def test_prefilter_has_no_false_negatives(documents):
    rules = default_rules()
    rules_without_prefilter = [
        Rule(rule.label, rule.priority, re.sub("[<>]", "", rule.signature))
        for rule in rules
    ]
    docs = documents(
        list(enumerate([*LICENSES_BY_NOTICE, *(rule.expression for rule in rules)]))
    )
    fields = [
        "doc_id",
        "detections.label",
        "detections.start",
        "detections.end",
        "licenses",
    ]
    expected = scan_licenses(docs, rules_without_prefilter).select(fields).collect()
    assert_same_rows(scan_licenses(docs).select(fields), expected)


def test_every_rule_has_required_keywords():
    rules = default_rules()
    assert len(set(rules)) == len(rules) > 200
    assert set(BASE_SIGNATURES) <= {rule.signature for rule in rules}
    for rule in rules:
        re.compile(rule.expression)
        outside_groups = rule.signature
        while "(" in outside_groups:
            outside_groups = re.sub(r"\([^()]*\)(\?|\{\d+,\d+\})?", " ", outside_groups)
        required = [
            word[1:-1]
            for word in outside_groups.split()
            if re.fullmatch(r"<\w+>", word)
        ]
        assert "|" not in outside_groups and rule.keywords == required != [], rule


@pytest.mark.parametrize(
    ("text", "standing"),
    [
        ("a b", [("inner", 0, 2)]),
        ("a b c", [("outer", 0, 3)]),
        ("a b c d", [("stronger", 2, 4)]),
        ("e e e", [("earlier", 0, 2)]),
        ("a b x c d", [("inner", 0, 2), ("stronger", 3, 5)]),
    ],
)
def test_overlaps_resolve_by_containment_then_priority_then_order(
    documents, text, standing
):
    rules = parse_rules("""
        inner    99  <a> b
        outer    10  <a> b c
        stronger 20  c <d>
        earlier  50  <e> e
        later    50  e <e>
        """)
    detections = scan_licenses(documents([(1, text)]), rules).first().detections
    assert [
        (d.label, d.start, d.end) for d in detections if not d.suppressed
    ] == standing


def test_counts_words_and_detects_trailing_notice_in_edge_case_rows(documents):
    rows = [
        (doc_id, text and f"{text} CC-BY-NC") for doc_id, text in make_edge_case_rows()
    ]
    scanned_df = scan_licenses(documents(rows)).selectExpr(
        "n_words", "array_max(detections.start)"
    )
    word_counts = [len(brute_force.extract_normalized_words(text)) for _, text in rows]
    assert_same_rows(
        scanned_df, [(count, count - 3 if count else None) for count in word_counts]
    )
