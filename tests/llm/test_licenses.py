import re
import string

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from stakegraph.llm import queries
from stakegraph.llm.license_rules import RULES
from stakegraph.llm.licenses import Match, LicenseScanner, suppress_overlaps
from stakegraph.llm.texts import Texts
from tests.llm import samples

BASE_RULES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0 mit",
    "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0 mit",
    "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT-0) AND Zlib AND ISC": "gpl-2.0-or-later isc mit-0 zlib",
    "SPDX-License-Identifier: GPL-2.0+": "gpl-2.0-or-later",
    "LGPL-2.1+ or under Apache-2.0+, but GPL-3.0+exception": "apache-2.0 gpl-3.0 lgpl-2.1-or-later",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License,\n * Version 2.0": "apache-2.0",
    "the GNU Lesser General Public License, version 2.1": "gpl lgpl-2.1",
    "GNU Affero General Public Licence v3.0": "agpl-3.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "Dual licensed: BSD-3-Clause or GPLv3": "bsd-3-clause gpl-3.0",
    "© 2021 Exemple SA. Tous droits réservés.": "copyright reserved",
    "Er kam mit dem Zug; the Apache helicopter submitted a driving license.": "",
    "acc by xgpl 3 overall rights reserved": "",
}


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice[:30])
def test_scan_returns_expected_labels(notice):
    (detections,) = LicenseScanner(RULES).scan(Texts.of(pa.array([notice])))[
        "detections"
    ]
    assert sorted({label for label, *_ in detections}) == NOTICES[notice].split()


def make_matching_notices(rule):
    """Return a strategy for texts that match ``rule``, using a fixed placeholder for wildcard words."""
    pattern = rule.pattern.replace("(?!or |and )", "").replace("[^ ]+", "word")
    return st.from_regex(pattern, fullmatch=True, alphabet=set(pattern + string.digits))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 50))
def test_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 50]:
        assert f" {rule.keyword}" in " " + data.draw(make_matching_notices(rule))


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 50))
def test_scan_matches_brute_force(first, data):
    rules = RULES[first : first + 50]
    text = " so ".join(data.draw(make_matching_notices(rule)) for rule in rules) + " "
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f"(?:^|(?<= ))(?=({rule.pattern})[+]? )", text):
            start, end = match.span(len(match.groups()))
            matches.append(
                Match(
                    text.count(" ", 0, start), text.count(" ", 0, end) + 1, rule_index
                )
            )
    base_matches = [match for match in matches if RULES[match.rule].base]
    expected = sorted(
        base_matches + suppress_overlaps(set(matches) - set(base_matches))
    )
    (detections,) = LicenseScanner(RULES).scan(Texts.of(pa.array([text])))["detections"]
    assert [detection[:3] for detection in detections] == [
        (RULES[rule].label, start, end) for start, end, rule in expected
    ]
    assert len(detections) >= 0.9 * len(rules)


def test_overlaps_are_resolved_by_containment_then_priority():
    inner = Match(1, 3, rule=0)
    outer = Match(0, 4, rule=5)
    tied = Match(0, 4, rule=6)
    overlapping = Match(3, 6, rule=7)
    disjoint = Match(5, 8, rule=9)
    assert sorted(suppress_overlaps([disjoint, overlapping, tied, outer, inner])) == [
        outer,
        disjoint,
    ]


def test_report_finds_every_base_phrase(spark, data_root, tmp_path):
    edge_cases = [
        "cc",
        "by",
        "CC-BY cc_by",
        "écc by",
        "All\nRights…reserved all rights, reserved",
        "cc by " * 2000,
    ]
    edge_cases += ["1+1 cc by 2+ +3 c++ 4++ cc by 5", "+ cc+by 6+"]
    synthetic_rows = enumerate([*edge_cases, *NOTICES], 5000)
    rows = samples.with_edge_case_texts(
        [*samples.load_sample_rows(data_root, "sf0.01"), *synthetic_rows]
    )
    report = {
        row.doc_id: row
        for row in queries.license_labels(
            spark, samples.write_data_folder(tmp_path, rows)
        ).collect()
    }
    for doc_id, text in rows:
        words = tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", samples.ascii_lower(text))
        )
        label_by_position = {
            i: BASE_RULES[key]
            for key in BASE_RULES
            for i in range(len(words))
            if words[i : i + len(key)] == key
        }
        labels, row = sorted(set(label_by_position.values())), report[doc_id]
        first = min(label_by_position, default=None)
        last = max(label_by_position, default=None)
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1 if row.labels else row.score == 0
        )
