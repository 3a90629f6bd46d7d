"""Sensitive text spans: the result type and redaction logic shared by the PII and secret scanners."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

FINDINGS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>, redacted_text string"


class Span(NamedTuple):
    """A code point range ``[start, end)`` detected by either a rule or a model."""

    kind: str
    start: int
    end: int
    by_rule: bool


def build_findings(
    text: str, spans: Iterable[Span], kinds: Sequence[str]
) -> tuple[list[Span], str | None]:
    """Build a ``FINDINGS_SCHEMA`` value: spans sorted by start and kind, and the redacted text (None if unchanged)."""
    sorted_spans = sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )
    return sorted_spans, redact(text, sorted_spans) if sorted_spans else None


def redact(text: str, sorted_spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share the first one's placeholder."""
    parts, position = [], 0
    for span in sorted_spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def fill_unchanged_texts(scanned_df: DataFrame) -> DataFrame:
    """Fill null ``redacted_text`` with ``text``, since Python workers do not return texts that have no findings."""
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))
