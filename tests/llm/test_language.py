import random

import numpy as np
import pytest

from matchflow.llm import language, queries
from matchflow.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_identified_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    stored_rows,
)

# Ten synthetic languages with disjoint alphabets, more than fit in one byte of a bitmask.
ALPHABETS = dict(
    zip(
        "abcdefghij",
        ["abc", "def", "ghi", "jkl", "mno", "pqr", "äöü", "αβγ", "абв", "日本語"],
    )
)


def generate_text(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 6))) for _ in range(60)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rows = [(n, generate_text(lang, n), lang) for lang in ALPHABETS for n in range(20)]
    mislabelled_row = (50, generate_text("b", 50), "a")
    invalid_rows = [(51, None, "a"), (52, "123", "z"), (53, "xyz", None)]
    return train_language_filters(
        documents(spark, [*rows, mislabelled_row, *invalid_rows]), sample_docs=15
    )


def test_identifies_unseen_texts_case_insensitively(filters):
    assert sorted(filters.languages) == sorted(ALPHABETS)
    predictions = filters.identify(
        [generate_text(lang, 99).upper() for lang in ALPHABETS]
    )
    assert [lang for lang, _ in predictions] == list(ALPHABETS)
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text_and_ignores_other_texts_in_batch(filters):
    mixed_text = " ".join([generate_text("c", 1)] * 100 + [generate_text("d", 2)] * 300)
    ((lang, score),) = filters.identify([mixed_text])
    assert lang == "d" and score == pytest.approx(0.75, abs=0.06)
    assert filters.identify(["", "abc", mixed_text, "!"])[2] == (lang, score)


def test_score_corrects_for_filter_false_positive_rate():
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    longest_ngram_hashes = [hashes for hashes, _ in language._hash_ngrams([text])][-1]
    random_hashes = np.random.default_rng(1).integers(0, 2**64, 130_000, np.uint64)
    filters = LanguageFilters.of(
        {"full": random_hashes, "sparse": longest_ngram_hashes[:1500]}
    )
    assert filters.false_positive_rates[0] > 0.04
    assert filters.identify([text]) == [("sparse", pytest.approx(0.025, abs=0.005))]


def test_breaks_ties_by_training_row_count(filters):
    assert filters.identify(["ω"]) == [("a", 0.0)]


def test_handles_edge_cases_and_empty_input(filters, odd_docs, no_docs):
    rows = identify_languages(odd_docs, filters).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(rows)
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }
    assert identify_languages(no_docs, train_language_filters(no_docs)).isEmpty()


def test_drops_only_texts_with_unidentified_language(spark, filters, odd_docs):
    docs = documents(
        spark,
        [
            (1, generate_text("e", 77)),
            (2, "12345"),
            (3, None),
            (4, "שלום עולם"),
            (5, generate_text("j", 78)),
        ],
    )
    assert sorted(
        row.doc_id for row in filter_identified_languages(docs, filters).collect()
    ) == [1, 5]
    assert (
        filter_identified_languages(odd_docs, train_language_filters(odd_docs)).count()
        == len(EDGE_CASE_ROWS) - 3
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(data_dir, "documents")}
    held_out = [
        row
        for row in queries.document_languages(spark, data_dir).collect()
        if row.held_out
    ]
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_job_does_not_leak_held_out_labels_into_training(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir, "documents")
    relabelled = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        sorted(queries.document_languages(spark, path).collect())
        for path in (data_dir, str(tmp_path))
    )
    assert before == after
