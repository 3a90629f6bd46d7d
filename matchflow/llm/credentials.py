"""Detection and redaction of passwords, keys and tokens.

Strict regex rules detect the unambiguous cases. In addition, a conditional random field (CRF) assigns each token a BIO
tag (begin, inside or outside a secret) based on its shape, its neighbours and the file type.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from matchflow.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from matchflow.llm.frames import temp_column_name, with_struct_fields
from matchflow.llm.secret_examples import examples
from matchflow.llm.spans import (
    FINDINGS_SCHEMA,
    Span,
    build_findings,
    fill_unchanged_texts,
)
from matchflow.llm.synthetic import SyntheticTextGenerator, sample_excerpts
from matchflow.llm.tasks import map_texts
from matchflow.llm.token_features import FEATURE_VALUES, TokenBatch

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "secret")

# Each rule's regex and the minimum length of its capture group.
_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}


def find_rule_spans(texts: list[str]) -> list[list[Span]]:
    """For each text, return every rule's leftmost non-overlapping matches that meet its minimum length."""
    spans = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    for kind, (pattern, min_length) in _RULES.items():
        # Prefilter with Arrow's much faster regex engine, then extract positions only from the matching texts.
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[text_idx], re.ASCII)
            spans[text_idx] += (
                Span(kind, *match.span(), True)
                for match in matches
                if len(match[1]) >= min_length
            )
    return spans


@dataclass(frozen=True)
class SecretTagger:
    """A secret detector backed by a trained CRF. Tagged spans shorter than ``min_length`` characters are ignored."""

    crf: ChainCrf
    min_length: int = 6

    def scan(self, texts: list[str]) -> list[tuple[list[Span], str | None]]:
        """Return the findings for each text: all rule spans, plus any CRF spans they do not fully cover."""
        spans = find_rule_spans(texts)
        rule_masks = [np.zeros(len(text), bool) for text in texts]
        for mask, text_spans in zip(rule_masks, spans):
            for span in text_spans:
                mask[span.start : span.end] = True
        for text_idx, start, end in self.tag(texts):
            if not rule_masks[text_idx][start:end].all():
                spans[text_idx].append(Span("secret", start, end, False))
        return [
            build_findings(text, text_spans, KINDS)
            for text, text_spans in zip(texts, spans)
        ]

    def tag(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start and end of each span on the Viterbi path."""
        tokens = TokenBatch(texts)
        scores = self.crf.scores(tokens.features())
        # A secret may span multiple lines, but never a space.
        scores[tokens.follows_space(), INSIDE] = -np.inf
        tags = self.crf.decode(scores, tokens.offsets)
        # The last token of each text is a newline terminator that is not part of the original text.
        tags[tokens.offsets[1:] - 1] = OUTSIDE
        is_continuation = np.append(
            False, (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE)
        )
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
        last_tokens = np.flatnonzero(
            (tags != OUTSIDE) & ~np.append(is_continuation[1:], False)
        )
        spans = np.column_stack(
            [
                tokens.texts[first_tokens],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            ]
        )
        return map(tuple, spans[spans[:, 2] - spans[:, 1] >= self.min_length].tolist())


def train_secret_tagger(
    docs: DataFrame, sample_size: int = 1_000, num_examples: int = 6_000, seed: int = 0
) -> SecretTagger:
    """Train the CRF on ``num_examples`` synthetic files built from excerpts of at most ``sample_size`` documents."""
    excerpts = sample_excerpts(docs, sample_size)
    clean_excerpts = [
        excerpt
        for excerpt, spans in zip(excerpts, find_rule_spans(excerpts))
        if not spans
    ]
    texts, secret_spans = zip(
        *examples(SyntheticTextGenerator(clean_excerpts, seed), num_examples)
    )
    tokens = TokenBatch(list(texts))
    starts, ends = np.array([(secret.start, secret.stop) for secret in secret_spans])[
        tokens.texts
    ].T
    in_secret = (starts <= tokens.starts) & (tokens.starts < ends)
    tags = np.where(
        in_secret, np.where(tokens.starts == starts, BEGIN, INSIDE), OUTSIDE
    )
    return SecretTagger(
        ChainCrf.fit(
            np.column_stack(list(tokens.features())),
            tags,
            tokens.offsets,
            FEATURE_VALUES,
        )
    )


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Scan each full text and add ``spans`` of detected secrets and ``redacted_text`` with a placeholder for each.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_rule`` flag for regex
    matches; an ``assign`` span includes the setting's name. Spans are sorted by start, then by kind. Null and empty
    texts have no spans and are left unchanged. All rows are preserved, including duplicates and regardless of id,
    and no shuffle is needed.
    """
    return fill_unchanged_texts(
        with_struct_fields(
            docs, map_texts(docs.sparkSession, tagger.scan, FINDINGS_SCHEMA)
        )
    )


def redact_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Redact the ``text`` column as in :func:`find_secrets`, preserving the rows and columns of ``docs``."""
    findings_col = temp_column_name("found")
    scanned = docs.withColumn(
        findings_col, map_texts(docs.sparkSession, tagger.scan, FINDINGS_SCHEMA)
    )
    return scanned.withColumn(
        "text", coalesce(col(findings_col)["redacted_text"], "text")
    ).drop(findings_col)
