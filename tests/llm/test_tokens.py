import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import queries
from matchflow.llm.byte_bpe import ByteBpe
from matchflow.llm.tokens import Tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, preserves_conflicting_columns, stored_rows

# Edge cases for chunk boundaries: contractions, repeated characters, whitespace, multi-byte characters and a special token.
FRAGMENTS = [
    "'",
    "s",
    "ll",
    "'re",
    " ",
    "   ",
    "\n",
    "\n\n",
    "a",
    "a" * 37,
    "the",
    "0",
    "1" * 21,
    "!",
    "=" * 70,
]
FRAGMENTS += [
    "é",
    "日本語",
    "😀",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
    "<|endof",
    " word",
    "ab" * 40,
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def bpe(vocabulary) -> ByteBpe:
    return ByteBpe(vocabulary.read_text())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=150).map("".join),
    st.integers(1, 200),
)
def test_chunked_encoding_matches_full_text_encoding(bpe, library, text, leaf_chars):
    ids = bpe.encode(text, leaf_chars)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.decode(ids) == text


@pytest.mark.parametrize(
    "text",
    ["a" * 20_001, "x" + "0" * 9_000, " " * 5_001 + "z", "\n" * 4_003, "語本" * 3_001],
)
def test_windows_expand_to_cover_long_unsplit_runs(bpe, library, text):
    assert (
        bpe.encode(text, 333).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_for_all_tokens_and_characters(bpe, library):
    tokens = "\t".join(
        bpe.decode(np.array([token_id])) for token_id in range(library.get_vocab_size())
    )
    characters = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x3_4000)
        if not 0xD800 <= code_point < 0xE000
    )
    for text in (tokens, characters, " " * 1_100_000 + "x"):
        assert np.array_equal(
            bpe.encode(text, 2**20), library.encode(text, add_special_tokens=False).ids
        )


def test_decoding_matches_reference_for_invalid_ids(bpe, library):
    ids = [*library.encode("😀 語").ids[1:], 50_256, 60_000, 255]
    assert bpe.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(vocabulary.with_name("word_bpe_49k.json").read_text())


@pytest.mark.parametrize(("leaf_chars", "task_chars"), [(8_192, 65_536), (100, 300)])
def test_handles_edge_case_rows(
    spark, library, odd_docs, no_docs, leaf_chars, task_chars
):
    tokenizer = Tokenizer(spark)
    encoded_df = tokenizer.encode(odd_docs, leaf_chars, task_chars)
    rows = encoded_df.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_conflicting_columns(rows)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    assert tokenizer.encode(no_docs).isEmpty()


def test_job_matches_reference_tokenizer(spark, library, data_dir):
    expected = set()
    for row in stored_rows(data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, data_dir).collect())) == expected
    )
