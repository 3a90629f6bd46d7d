"""BPE encoding by tree concatenation, and decoding.

Long texts are bisected recursively, ignoring word boundaries. The parts are encoded independently (in separate tasks
for very long texts) and merged pairwise by re-encoding an expanding window around each split point.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    posexplode,
    sort_array,
    struct,
)

from matchflow.llm.byte_bpe import TOKEN_DTYPE, ByteBpe, bisect_text, tokenizer_for
from matchflow.llm.frames import (
    content_key,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from matchflow.llm.tasks import map_texts, prepare_workers
from matchflow.operators.messages import evaluate_once
from matchflow.storage.folders import Folder

_LEAF_CHARS = 8_192
_TASK_CHARS = 65_536


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


class Tokenizer:
    """A byte-level BPE tokenizer for DataFrames, loaded from a ``tokenizer.json`` at any path Spark can read."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_json = Folder(spark, path or default_tokenizer_path()).read_text()
        prepare_workers(spark)
        self._bpe = spark.sparkContext.broadcast(tokenizer_for(tokenizer_json))

    def encode(
        self,
        docs: DataFrame,
        leaf_chars: int = _LEAF_CHARS,
        task_chars: int = _TASK_CHARS,
    ) -> DataFrame:
        """Add ``token_ids``, identical to encoding each full text in a single pass. No special tokens are added.

        Texts are bisected down to ``leaf_chars``. Only texts longer than ``task_chars`` are shuffled, so that parts of
        that size are encoded in parallel. Null text is treated as empty and has no tokens. All rows are returned,
        regardless of id and including duplicates, and empty input produces empty output.
        """
        short_df, long_df = self._encode_by_length(docs, leaf_chars, task_chars)
        # Without evaluate_once, Spark chains the encoder into every Python UDF that reads the ids and reruns it for each.
        return short_df.union(long_df).withColumn(
            "token_ids", evaluate_once(col("token_ids"))
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids to text, including special tokens. Null decodes to an empty string."""
        bpe = self._bpe

        def decode_ids(lists: pa.Array) -> pa.Array:
            return _decode_token_ids(bpe.value, lists)

        return arrow_udf(decode_ids, "string")(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode as in :meth:`encode`, and also add the :func:`packed_ids` and the ``decoded_text``.

        All three columns are computed by one Python worker per task. A separate decode step would need a second worker
        with its own copy of the vocabulary.
        """
        bpe = self._bpe

        def pack_and_decode(lists: pa.Array) -> pa.Array:
            columns = [
                lists,
                _pack_token_ids(lists),
                _decode_token_ids(bpe.value, lists),
            ]
            return pa.StructArray.from_arrays(
                columns, ["token_ids", "packed_ids", "decoded_text"]
            )

        round_trip_udf = arrow_udf(
            pack_and_decode,
            "token_ids array<int>, packed_ids binary, decoded_text string",
        )
        short_df, long_df = self._encode_by_length(docs, _LEAF_CHARS, _TASK_CHARS)
        return with_struct_fields(short_df, round_trip_udf("token_ids")).union(
            with_struct_fields(long_df, round_trip_udf("token_ids"))
        )

    def _encode_by_length(
        self, docs: DataFrame, leaf_chars: int, task_chars: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames with ``token_ids``: texts short enough for a single task, and longer texts."""
        if min(leaf_chars, task_chars) < 1:
            raise ValueError("a part has at least one character")
        bpe = self._bpe

        def encode_texts(texts: list[str]) -> list[np.ndarray]:
            return [bpe.value.encode(text, leaf_chars) for text in texts]

        is_long = length(text_or_empty()) > task_chars
        short_df = docs.filter(~is_long).withColumn(
            "token_ids", map_texts(docs.sparkSession, encode_texts, "array<int>")
        )
        return short_df, self._encode_in_parallel(
            docs.filter(is_long), leaf_chars, task_chars
        )

    def _encode_in_parallel(
        self, docs: DataFrame, leaf_chars: int, task_chars: int
    ) -> DataFrame:
        bpe = self._bpe

        def encode_parts(texts: list[str]) -> list[bytes]:
            return [bpe.value.encode(text, leaf_chars).tobytes() for text in texts]

        def merge_parts(documents: pa.Array) -> pa.Array:
            parts_per_doc = (
                [np.frombuffer(part, TOKEN_DTYPE) for part in parts]
                for parts in documents.to_pylist()
            )
            return pa.array(
                [bpe.value.concatenate(parts) for parts in parts_per_doc],
                pa.list_(pa.int32()),
            )

        text_parts = map_texts(
            docs.sparkSession,
            lambda texts: [bisect_text(t, task_chars) for t in texts],
            "array<string>",
        )
        parts_df = docs.select(
            content_key().alias("key"), posexplode(text_parts).alias("place", "text")
        ).distinct()
        encoded_df = parts_df.select(
            "key",
            "place",
            map_texts(docs.sparkSession, encode_parts, "binary").alias("tokens"),
        )
        sorted_parts = sort_array(collect_list(struct("place", "tokens")))["tokens"]
        grouped_df = encoded_df.repartition("key").groupBy("key").agg(sorted_parts)

        key_col = temp_column_name("key")
        tokens_col = temp_column_name("tokens")
        joined_df = docs.join(
            grouped_df.toDF(key_col, tokens_col).hint("merge"),
            content_key() == col(key_col),
        )
        return joined_df.withColumn(
            "token_ids", arrow_udf(merge_parts, "array<int>")(tokens_col)
        ).drop(key_col, tokens_col)


def packed_ids(token_ids: Column | str) -> Column:
    """Pack each array of token ids as little-endian 32-bit integers, the format that training code memory-maps."""
    return arrow_udf(_pack_token_ids, "binary")(token_ids)


def _pack_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.astype("<u4").tobytes() for ids in _to_id_arrays(lists)], pa.binary()
    )


def _decode_token_ids(bpe: ByteBpe, lists: pa.Array) -> pa.Array:
    return pa.array(map(bpe.decode, _to_id_arrays(lists)), pa.string())


def _to_id_arrays(lists: pa.Array) -> list[np.ndarray]:
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return np.split(lists.flatten().fill_null(-1).to_numpy(), ends)[:-1]
