import random
import re
import textwrap

import pytest

from matchflow.llm import queries
from matchflow.llm.license_templates import standard_templates, build_template_table
from matchflow.llm.licenses import find_licenses, mark_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
    uses_python_execution,
    stored_rows,
)


def dice(left_text: str, right_text: str) -> float:
    left, right = (
        set(zip(words, words[1:])) for words in (left_text.split(), right_text.split())
    )
    return 2 * len(left & right) / (len(left) + len(right) or 1)


def brute_force_licenses(
    text: str, templates: list[tuple[str, str]], min_dice: float
) -> dict[str, float]:
    """Find licenses in single-line text by scoring every template against the full text and every sliding window."""
    words = text.split()
    matches = sorted(
        (-score, start - end, name, start, end)
        for name, template_text in templates
        for start, end in [
            (0, len(words)),
            *enumerate(range(len(template_text.split()), len(words) + 1)),
        ]
        if (score := dice(" ".join(words[start:end]), template_text)) >= min_dice
    )
    best_scores = {}
    for rank, (score, _, name, start, end) in enumerate(matches):
        if all(
            2 * (min(end, other_end) - max(start, other_start))
            < max(end - start, other_end - other_start)
            for *_, other_start, other_end in matches[:rank]
        ):
            best_scores.setdefault(name, -score)
    return best_scores


def get_license_text(name: str) -> str:
    return max(
        (text for key, text in standard_templates() if key == name), key=len
    ).replace(". ", ".\n\n")


def found(df) -> dict[tuple, float]:
    return {(row.doc_id, row.license): row.dice for row in df.collect()}


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, tight_limits, min_dice):
    rng = random.Random(5)
    templates = [
        (f"L{n:02d}", prose(n, rng.randint(2, 30), vocabulary=6)) for n in range(25)
    ]

    def generate_variant(seed: int) -> str:
        words = rng.choice(templates)[1].split()
        return " ".join(
            [*words[rng.randrange(4) :], prose(seed, rng.randrange(6), vocabulary=9)]
        )

    texts = {n: generate_variant(n) for n in range(150)}
    best_scores = {
        n: brute_force_licenses(text, templates, min_dice) for n, text in texts.items()
    }
    expected = {
        (n, name): score for n in texts for name, score in best_scores[n].items()
    }
    assert (
        found(
            find_licenses(
                documents(spark, texts.items()),
                build_template_table(spark, templates),
                min_dice,
            )
        )
        == expected
    )


def test_identifies_licenses_from_notices_headers_and_full_texts(spark):
    longest_templates = {
        name: text
        for name, text in sorted(
            standard_templates(), key=lambda template: len(template[1])
        )
    }
    header = textwrap.indent(textwrap.fill(longest_templates["GPL-2.0"], 60), " * ")
    texts = {
        1: f"{prose(1, 300)}\nLICENSED under the MIT Licence!\n{prose(2, 300)}",
        2: f"{prose(3, 30)}. Licensed under CC BY-NC 4.0. {prose(4, 30)}. All rights reserved.",
        3: f"/* A tool\n *\n{header}\n */\n{prose(5, 400)}",
        4: "Copyright (c) 2020 Somebody\n\n"
        + longest_templates["BSD-2-Clause"].replace(". ", ".\n\n"),
        5: "This work is licensed under the Frobnicator License.\nThe license was released under the bridge.",
    }
    assert found(find_licenses(documents(spark, texts.items()))) == dict.fromkeys(
        [
            (1, "MIT"),
            (2, "CC-BY-NC-4.0"),
            (2, "All-Rights-Reserved"),
            (3, "GPL-2.0"),
            (4, "BSD-2-Clause"),
        ],
        1.0,
    )


def test_finds_multi_paragraph_license_at_any_offset(spark):
    cases = [
        (name, offset)
        for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
        for offset in (0, 160, 250, 3000)
    ]
    texts = [
        f"{prose(1, offset)}\n\n{get_license_text(name)}\n\n{prose(2, 3000 - offset)}"
        for name, offset in cases
    ]
    expected = {(n, name): 1.0 for n, (name, _) in enumerate(cases)}
    assert found(find_licenses(documents(spark, enumerate(texts)))) == expected


def test_finds_notice_inside_longer_sentence(spark):
    rows = [
        (
            1,
            "This project is licensed under the MIT License - see the LICENSE file for details",
        ),
        (
            2,
            f"{prose(1, 40)} licensed under CC BY-NC 4.0 and the code released under\nthe ISC License {prose(2, 40)}",
        ),
        (
            3,
            f"{prose(3, 40)} released under the GNU General Public License, version 2, {prose(4, 40)}",
        ),
        (
            3,
            f"{prose(3, 40)} released under the GNU General Public License, version 3, {prose(4, 40)}",
        ),
    ]
    assert found(find_licenses(documents(spark, rows))) == dict.fromkeys(
        [(1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "ISC"), (3, "GPL-2.0"), (3, "GPL-3.0")],
        1.0,
    )


def test_long_license_does_not_suppress_adjacent_matches(spark):
    parts = [
        "Under the Apache License, Version 2.0.",
        get_license_text("BSD-2-Clause"),
        get_license_text("BSD-3-Clause"),
    ]
    matches = find_licenses(
        documents(spark, [(1, "\n".join([prose(1, 300), *parts, prose(2, 300)]))])
    )
    assert found(matches) == {
        (1, "Apache-2.0"): 12 / 13,
        (1, "BSD-2-Clause"): 1.0,
        (1, "BSD-3-Clause"): 1.0,
    }


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    notice = "free to use"
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{prose(9, 30_000)}\n{notice}"),
        (10, notice),
        (10, notice),
        (None, notice.title()),
    ]
    templates = [
        ("B", notice),
        ("A", "Free, to use"),
        ("C", None),
        (None, "x y"),
        ("D", "word"),
    ]
    matches = find_licenses(
        documents(spark, rows, clashing=True), build_template_table(spark, templates)
    )
    assert found(matches) == {(doc_id, "A"): 1 for doc_id in (9, 10, None)}
    assert find_licenses(no_docs).isEmpty()
    assert find_licenses(
        documents(spark, rows), build_template_table(spark, [])
    ).isEmpty()


def test_marks_rows_with_null_or_duplicate_ids_independently(spark, no_docs):
    notices = "Released under the MIT License. All rights reserved."
    expected_by_text = {notices: ["All-Rights-Reserved", "MIT"], "plain": [], None: []}
    rows = [(doc_id, text) for doc_id in (1, 1, None) for text in expected_by_text]
    marked = mark_licenses(
        documents(spark, rows, clashing=True).selectExpr("*", "7 AS licenses")
    ).collect()
    assert len(marked) == len(rows) and preserves_conflicting_columns(marked)
    assert all(row.licenses == expected_by_text[row.text] for row in marked)
    assert {(row.license, row.dice) for row in marked} == {
        ("All-Rights-Reserved", 1.0),
        (None, None),
    }
    assert mark_licenses(no_docs).isEmpty()


def test_job_finds_all_notices_without_python_udfs(spark, data_dir):
    keywords = {
        "All-Rights-Reserved": "rights reserved",
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
    }
    keywords |= {"GPL-3.0": "GNU", "MIT": "MIT License"}
    expected = {
        row["doc_id"]: ",".join(
            name
            for name, keyword in keywords.items()
            if re.search(rf"\b{keyword}\b", row["text"])
        )
        for row in stored_rows(data_dir, "documents")
    }
    report = queries.document_licenses(spark, data_dir)
    assert dict(
        report.select("doc_id", "licenses").collect()
    ) == expected and not uses_python_execution(report)
