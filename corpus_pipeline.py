"""Turn raw documents into training tokens: language ID, deduplication, decontamination, redaction and tokenization.

Each stage consumes the output of the previous one. All but the last return the ``documents`` columns and pass extra
columns through unchanged. Texts are processed without truncation, and empty input produces empty output.

The first stage drops texts that are null, empty or contain no letters. The second deduplicates rows by id and keeps
rows with a null id. Later stages process each row independently and treat null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from matchflow.llm import credentials, decontamination, language, simhash
from matchflow.llm.frames import materialize
from matchflow.llm.queries import token_digests
from matchflow.llm.tables import read_documents, read_table
from matchflow.llm.tokens import Tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labeled languages."""
    return language.filter_identified_languages(
        docs, language.train_language_filters(docs), min_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``."""
    redacted = credentials.redact_secrets(docs, credentials.train_secret_tagger(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests for verifying the round trip."""
    return (
        Tokenizer(spark)
        .round_trip(docs)
        .select("doc_id", *token_digests(), "token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
