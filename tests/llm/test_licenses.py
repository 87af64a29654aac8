import re
from functools import cache

import pytest

from acclaim.llm.license_templates import TEMPLATES, LicenseTemplate
from acclaim.llm.licenses import find_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
)


@cache
def shingles(text):
    words = brute_force.terms(text)
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_template_at_every_offset_without_python_udfs(spark, capsys):
    def format_as_comment(text):
        return " * " + text.upper().replace(" ", "\n * ")

    cases = [(template, offset) for template in TEMPLATES for offset in range(12)]
    rows = [
        (
            doc_id,
            f"{prose(doc_id, offset)}{format_as_comment(template.text)} {prose(-doc_id, offset % 5)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    licenses_df = find_licenses(documents(spark, rows))
    assert to_multiset(licenses_df) == to_multiset(
        (doc_id, template.license, 1.0) for doc_id, (template, _) in enumerate(cases)
    )
    licenses_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_detects_spdx_tags_and_common_notices_preferring_longest_match(spark):
    tags = {
        "GPL-2.0-only": "GPL-2.0",
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-2.0": None,
        "MPL-1.1": None,
    }
    tags |= {name: name for name in {template.license for template in TEMPLATES}}
    notices = {
        f"// SPDX-License-Identifier: {tag}": name for tag, name in tags.items()
    } | {
        "Licensed under the Apache 2.0 license": "Apache-2.0",
        "GNU General Public License v3.0": "GPL-3.0",
        "GNU Lesser General Public License v2.1": "LGPL-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "AGPL-3.0",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "CC-BY-NC-SA-4.0",
    }
    licenses_df = find_licenses(documents(spark, enumerate(notices))).select(
        "doc_id", "license"
    )
    assert to_multiset(licenses_df) == to_multiset(
        (doc_id, name) for doc_id, name in enumerate(notices.values()) if name
    )


def test_template_scores_match_brute_force(spark):
    template_texts = [" ".join(template.text.split()) for template in TEMPLATES]
    expected = []
    rows = list(
        enumerate(
            replace_random_words(text, seed, min(seed, len(text.split())))
            for text in template_texts
            for seed in range(4)
        )
    )
    for doc_id, text in rows:
        doc_shingles, best_by_license = shingles(text), {}
        counts = [
            (
                template,
                len(shingles(template.text) & doc_shingles),
                len(shingles(template.text)),
            )
            for template in TEMPLATES
        ]
        matches = [
            (template, overlap / size, 2 * overlap - size)
            for template, overlap, size in counts
            if overlap / size >= 0.8
        ]
        for template, containment, score in matches:
            if template.family is None or score == max(
                other_score
                for other, _, other_score in matches
                if other.family == template.family
            ):
                best_by_license[template.license] = max(
                    containment, best_by_license.get(template.license, 0)
                )
        expected += [(doc_id, *entry) for entry in best_by_license.items()]
    assert to_multiset(find_licenses(documents(spark, rows))) == to_multiset(expected)


def test_containment_is_exact_and_ignores_scattered_matches(spark):
    template_text = prose(1, 100)
    rows = [
        (
            num_edits,
            f"{prose(2, 333)} {replace_random_words(template_text, num_edits, num_edits)} {prose(3, 50)}",
        )
        for num_edits in range(14)
    ]
    template_shingles = shingles(template_text)
    containments = [
        (
            doc_id,
            "own",
            len(template_shingles & shingles(text)) / len(template_shingles),
        )
        for doc_id, text in rows
    ]
    words = template_text.split()
    scattered_row = (99, " ".join([*words[:50], prose(4, 2000), *words[50:]]))
    licenses_df = find_licenses(
        documents(spark, [*rows, scattered_row]),
        [LicenseTemplate("own", template_text)],
    )
    assert (
        to_multiset(licenses_df)
        == to_multiset(row for row in containments if row[2] >= 0.8)
        != to_multiset(containments)
    )


def test_handles_edge_case_rows_and_multiple_licenses_per_document(spark):
    notice = "Under the MIT license, or CC BY 4.0."
    rows = [
        (1, notice),
        (1, notice),
        (None, f"{prose(5, 30_000)} All rights reserved"),
        *make_edge_case_rows(),
    ]
    expected = [
        (1, "MIT", 1.0),
        (1, "CC-BY-4.0", 1.0),
        (None, "LicenseRef-All-Rights-Reserved", 1.0),
    ]
    assert to_multiset(find_licenses(documents(spark, rows))) == to_multiset(expected)


def test_empty_input_returns_no_licenses_and_short_template_is_rejected(spark):
    assert find_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])
