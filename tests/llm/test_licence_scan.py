"""Tests that licence detection tolerates reformatting and that the pruned search matches a brute-force comparison."""

import random
import re
import textwrap
from itertools import combinations, pairwise
from operator import itemgetter

import pytest

from fundlake.llm import queries
from fundlake.llm.licence_scan import find_licence_matches, scan_licences
from fundlake.llm.licence_templates import TEMPLATES, Template
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    prose,
    table,
)
from tests.support import assert_rows_equal, read_dicts

MIT = TEMPLATES[0].text
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def dice(text: str, template: str) -> tuple[int, float]:
    text_bigrams, template_bigrams = (
        set(pairwise(re.findall("[a-z0-9]+", content))) for content in (text, template)
    )
    return len(text_bigrams & template_bigrams), 2 * len(
        text_bigrams & template_bigrams
    ) / (len(text_bigrams) + len(template_bigrams))


def test_detected_licences_match_notices_in_sample(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_licences(spark, sample_dir).collect()
    }
    docs = read_dicts(f"{sample_dir}/documents.parquet")
    assert len(rows_by_id) == len(docs) and any(
        row.licence for row in rows_by_id.values()
    )
    for doc in docs:
        expected = [
            NOTICES[line] for line in doc["text"].split("\n") if line in NOTICES
        ]
        assert [
            match.licence for match in rows_by_id[doc["doc_id"]].matches
        ] == expected


def test_each_embedded_template_matches_only_its_own_licence(spark):
    texts = [
        f"{prose(1, 30)}.\n{template.text}\n{prose(2, 30)}" for template in TEMPLATES
    ]
    rows = collect_sorted(scan_licences(create_documents_df(spark, texts)))
    actual = [[(match.licence, match.dice) for match in row.matches] for row in rows]
    assert actual == [[(template.licence, 1.0)] for template in TEMPLATES]


def test_detects_licence_despite_reformatting_and_small_edits(spark):
    commented = textwrap.indent(
        textwrap.fill(MIT.replace('"AS IS"', "“as is”").swapcase(), 40), " * "
    )
    edited = MIT.replace("AUTHORS OR\nCOPYRIGHT HOLDERS", "Made Up Company").replace(
        "merge, ", ""
    )
    two_notices = (
        "© Ñandú. All rights reserved. This file is distributed under the MIT licence"
    )
    texts = [
        commented,
        edited,
        MIT[:400],
        two_notices,
        "We read the license of the work.",
        "Licensed under the Foo License.",
    ]
    rows = collect_sorted(scan_licences(create_documents_df(spark, texts)))
    assert [row.licence for row in rows] == [
        "MIT",
        "MIT",
        None,
        "All-Rights-Reserved",
        None,
        None,
    ]
    assert rows[0].dice == 1 and 0.9 < rows[1].dice < 1
    passages = [
        two_notices.encode()[match.start : match.end].decode()
        for match in rows[3].matches
    ]
    assert passages == [
        "All rights reserved",
        "This file is distributed under the MIT licence",
    ]


def test_detects_licence_from_spdx_identifier(spark):
    cases = {
        "MIT": "MIT",
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-2.1-only": "LGPL-2.1",
        "BSD-4-Clause": None,
    }
    texts = [
        f"// SPDX-License-Identifier: {identifier}\nint main() {{}}"
        for identifier in cases
    ]
    assert [
        row.licence
        for row in collect_sorted(scan_licences(create_documents_df(spark, texts)))
    ] == list(cases.values())


def test_insertion_length_is_limited_only_by_dice_threshold(spark):
    template_text = f"{prose(1, 150)}\n{prose(2, 150)}"
    texts = [
        template_text.replace("\n", f"\n{prose(3, n_words)}\n")
        for n_words in (30, 60, 140, 160)
    ]
    rows = collect_sorted(
        scan_licences(
            create_documents_df(spark, texts),
            templates=[Template("T", "permissive", template_text)],
        )
    )
    assert [row.dice for row in rows] == [
        *(dice(text, template_text)[1] for text in texts[:3]),
        None,
    ]


def test_best_score_matches_brute_force(spark):
    rng = random.Random(4)
    templates = [
        Template(f"T{size}", "permissive", prose(size, size))
        for size in (4, 9, 15, 24, 40)
    ]

    def generate_document() -> str:
        words = [
            *prose(50, 6).split(),
            *rng.choice(templates).text.split(),
            *prose(51, 6).split(),
        ]
        noisy_words = [word if rng.random() > 0.04 else "other" for word in words]
        return "".join(word + rng.choice("   \n") for word in noisy_words)

    def compute_best_score(text: str) -> float:
        lines = text.split("\n")
        passages = [
            "\n".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        scores = [
            max(
                (dice(passage, template.text) for passage in passages),
                key=itemgetter(1),
            )
            for template in templates
        ]
        return max(
            (overlap * score for overlap, score in scores if score >= 0.8), default=0
        )

    texts = [generate_document() for _ in range(60)]
    template_texts = {template.licence: template.text for template in templates}
    rows = collect_sorted(
        scan_licences(create_documents_df(spark, texts), templates=templates)
    )
    assert 10 < sum(bool(row.matches) for row in rows) < 60
    for row in rows:
        scores = [
            dice(row.text[match.start : match.end], template_texts[match.licence])
            for match in row.matches
        ]
        assert [score for _, score in scores] == [match.dice for match in row.matches]
        assert max(
            (overlap * score for overlap, score in scores), default=0
        ) == compute_best_score(row.text)


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved.",
        f"{LONG_TEXT}\n{MIT}",
        "All rights reserved.\n" * 3000,
    ]
    docs_df = table(
        spark,
        [(None, text, 0) for text in texts],
        "doc_id long, text string, licence int",
    )
    result_df = scan_licences(docs_df).selectExpr("licence", "size(matches)")
    assert_rows_equal(
        result_df,
        [(None, 0)] * (len(texts) - 2) + [("MIT", 1), ("All-Rights-Reserved", 3000)],
    )
    assert scan_licences(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        find_licence_matches("text", [Template("X", "permissive", "word")])
