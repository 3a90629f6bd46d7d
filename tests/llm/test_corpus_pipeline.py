import hashlib
import itertools
import random
import string

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    prose,
)

BENCHMARK_QUESTION = prose(50, 30)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    clean_texts = {n: prose(n, 400) for n in range(5)}
    rejected_texts = {
        10: "1234 5678",
        11: "שלום עולם",
        12: clean_texts[2].upper(),
        13: f"{prose(13, 200)} {BENCHMARK_QUESTION}",
    }
    # This is a dummy password for testing.
    texts_with_secrets = {20: f"{prose(20, 200)}\npassword=hunter2hunter2"}
    rows = [
        (n, text, None if n == 11 else "en")
        for n, text in (clean_texts | rejected_texts | texts_with_secrets).items()
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")

    expected = clean_texts | {20: f"{prose(20, 200)}\n[ASSIGN]"}
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in expected.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in result} == digests
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


@pytest.mark.parametrize("labelled", [400, 6000])
def test_keeps_large_alphabet_language_and_drops_noise(spark, corpus_dir, labelled):
    # The language and the noise are synthetic. The language's 4,000 letters follow Zipf's law.
    rng = random.Random(1)
    letters = [chr(0x4E00 + n) for n in range(4000)]
    weights = list(itertools.accumulate(1 / rank for rank in range(1, 4001)))

    def generate_text() -> str:
        return "".join(rng.choices(letters, cum_weights=weights, k=300))

    clean_docs = [(generate_text(), "zh") for _ in range(labelled)] + [
        (prose(n, 200), "en") for n in range(50)
    ]
    clean_docs += [(generate_text(), None) for _ in range(50)] + [
        (f"{generate_text()} {prose(99, 15)}", None)
    ]
    noise_texts = [
        "1234 5678",
        "שלום עולם",
        *(
            "".join(rng.choices(alphabet, k=600))
            for alphabet in (letters, string.ascii_lowercase)
        ),
    ]
    rows = [
        (n, text, lang)
        for n, (text, lang) in enumerate(
            [*clean_docs, *((text, None) for text in noise_texts)]
        )
    ]
    result = (
        corpus_pipeline.keep_known_languages(spark, documents(spark, rows), corpus_dir)
        .select("doc_id")
        .collect()
    )
    assert len(result) == len(clean_docs)
    assert {row.doc_id for row in result} == set(range(len(clean_docs)))


@pytest.mark.parametrize(
    ("name", "dropped"), list(zip(dict(corpus_pipeline.STAGES), [3, 3, 0, 0, 0]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True).selectExpr(
        "*", "lang AS source", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) - dropped
    if stage is not corpus_pipeline.encode_tokens:
        assert result.dtypes == docs.dtypes and preserves_conflicting_columns(rows)
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
