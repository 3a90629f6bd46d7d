"""End-to-end corpus jobs: each applies one operator to the tables in a data directory and returns a per-row report.

When an operator outputs text or a token list, the report contains its SHA-256 so that runs can be compared without
storing another copy of the corpus. Jobs that can be expressed in DuckDB have an equivalent ``<JOB>_SQL`` query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from matchflow.llm import (
    credentials,
    decontamination,
    language,
    licenses,
    neighbours,
    pii,
    pii_formats,
    sharding,
    simhash,
)
from matchflow.llm.frames import text_or_empty
from matchflow.llm.substrings import remove_repeats
from matchflow.llm.tables import read_documents, read_table
from matchflow.llm.tokens import Tokenizer

SHARDS = 8
NEIGHBOURS = 5
QUERY_EVERY = 50
QUANTIZATION_SCALE = 256


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule matches, plus all rule and model spans."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        pii.find_personal_data(docs, pii.train_pii_model(docs)), pii_formats.RULE_KINDS
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the rule matches, plus all rule and tagger spans."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        credentials.find_secrets(docs, credentials.train_secret_tagger(docs)),
        credentials.RULE_KINDS,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    quantized = neighbours.quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return neighbours.top_k_inner_product(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT asked.vec_id AS query_id, held.vec_id, list_inner_product(asked.vector, held.vector)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS held ON asked.vec_id <> held.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards. This strategy leaves ``grown_shard`` null."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return sharding.assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on 75% of the labels; the rest are ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    filters = language.train_language_filters(docs.filter("NOT held_out"))
    return language.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    return (
        Tokenizer(spark)
        .round_trip(read_documents(spark, data_dir))
        .select("doc_id", *token_digests())
    )


def token_digests() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns from a tokenizer's round-trip output."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching ``license`` and ``dice`` score (null if none), and all its ``licenses``."""
    return licenses.mark_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "license", "dice", "array_join(licenses, ',') AS licenses"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of three.
    """
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and their maximum ``coverage``."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(benchmark_items) > 0 AS contaminated",
        "bigint(size(benchmark_items)) AS n_items",
        "coalesce(array_max(benchmark_items.coverage), 0) AS coverage",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word shingles shared with an earlier document, and hash the remaining text."""
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               unnest([sha256(array_to_string(words[n:n + 49], ' ')) FOR n IN range(1, len(words) - 48)]) AS opens
        FROM texts
    ),
    judged AS (SELECT *, opens IS NOT NULL AND min(doc_id) OVER (PARTITION BY opens) < doc_id AS repeats FROM places),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""


def _build_span_report(scanned_docs: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return scanned_docs.select(
        "doc_id",
        *map(count_rule_spans, rule_kinds),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
