"""PII detection and redaction.

Strict rules detect the unambiguous cases. For the rest, permissive patterns generate overlapping candidate spans,
boosted trees score each by format and context, and a per-kind threshold on the calibrated probability selects the
spans to redact.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from matchflow.llm.boosting import BoostedTrees, Calibration
from matchflow.llm.frames import with_struct_fields
from matchflow.llm.pii_examples import examples
from matchflow.llm.pii_formats import (
    FORMAT_VALIDATORS,
    KINDS,
    find_candidate_spans,
    find_rule_spans,
)
from matchflow.llm.spans import (
    FINDINGS_SCHEMA,
    Span,
    build_findings,
    fill_unchanged_texts,
)
from matchflow.llm.synthetic import SyntheticTextGenerator, sample_excerpts
from matchflow.llm.tasks import map_texts

# Keywords near a candidate that indicate each kind of PII, and keywords that indicate a non-PII value.
_CONTEXT_KEYWORDS = {
    "email": {"email", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "host", "client", "server", "address", "from"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "cc",
        "carte",
        "tarjeta",
        "kreditkarte",
    },
    "phone": {
        "call",
        "phone",
        "telephone",
        "tel",
        "mobile",
        "cell",
        "fax",
        "dial",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "ssn": {"ssn", "social", "security", "taxpayer"},
    "iban": {"iban", "bank", "account", "transfer", "konto", "compte", "cuenta"},
    "birthdate": {
        "born",
        "birth",
        "birthday",
        "birthdate",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    },
}
_NON_PII_KEYWORDS = {
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "serial",
        "tracking",
        "ticket",
        "build",
        "sku",
        "ref",
        "total",
        "price",
    ),
    *("published", "updated", "timestamp", "part", "pages", "product"),
}
_CONTEXT_CHARACTERS = 40
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def scan(self, texts: list[str]) -> list[tuple[list[Span], str | None]]:
        """Return the findings for each text, keeping all rule spans and resolving other overlaps by highest score."""
        spans = [list(find_rule_spans(text)) for text in texts]
        accepted = [[] for _ in texts]
        for index, span, probability in self._scored(texts):
            if probability >= self.thresholds[span.kind]:
                accepted[index].append((-probability, span.start - span.end, span))
        for text, selected, candidates in zip(texts, spans, accepted):
            if candidates:
                selected += _select_non_overlapping_spans(
                    len(text), selected, [span for *_, span in sorted(candidates)]
                )
        return [
            build_findings(text, selected, KINDS)
            for text, selected in zip(texts, spans)
        ]

    def _scored(self, texts: list[str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (index, span)
            for index, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            margins = self.trees.margins(
                np.array([_features(texts[index], span) for index, span in batch])
            )
            yield from zip(
                *zip(*batch), self.calibration.probabilities(margins).tolist()
            )


def train_pii_model(
    docs: DataFrame,
    sample_docs: int = 1_000,
    example_count: int = 8_000,
    min_precision: float = 0.98,
    seed: int = 0,
) -> PiiModel:
    """Fit the classifier on ``example_count`` synthetic values embedded in excerpts of up to ``sample_docs`` documents.

    A quarter of the examples are held out to calibrate the probabilities and to select, for each kind, the lowest
    threshold of at least 0.5 at which precision reaches ``min_precision``.
    """
    clean_excerpts = [
        excerpt
        for excerpt in sample_excerpts(docs, sample_docs)
        if not find_candidate_spans(excerpt)
    ]
    labelled = [
        (_features(text, span), span == true_span, span.kind, index % 4 == 0)
        for index, (text, true_span) in enumerate(
            examples(SyntheticTextGenerator(clean_excerpts, seed), example_count)
        )
        for span in find_candidate_spans(text)
    ]
    features, labels, kinds, held_out = map(np.array, zip(*labelled))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probs = calibration.probabilities(margins)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and ``redacted_text`` with each span replaced by a placeholder.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_rule`` flag. Spans are sorted
    by start, then by kind. A null or empty text has no spans and is left unchanged. Every row is returned regardless
    of its id, including duplicates, and no shuffle is needed.
    """
    return fill_unchanged_texts(
        with_struct_fields(
            docs, map_texts(docs.sparkSession, model.scan, FINDINGS_SCHEMA)
        )
    )


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        selected = labels[probs >= threshold]
        if selected.sum() >= min_precision * len(selected):
            return float(threshold)
    return np.inf


def _select_non_overlapping_spans(
    text_length: int, rule_spans: list[Span], ranked_spans: list[Span]
) -> list[Span]:
    covered = np.zeros(text_length, bool)
    selected = []
    for span in rule_spans:
        covered[span.start : span.end] = True
    for span in ranked_spans:
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append(span)
    return selected


def _features(text: str, span: Span) -> list[int]:
    """Encode a candidate's kind, format and context as a feature vector of small integers."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    run_lengths = [len(digit_run) for digit_run in re.findall("[0-9]+", value)] or [0]
    words_before = _split_words(before)[::-1]
    words_after = _split_words(after)[:2]
    return [
        *(span.kind == kind for kind in KINDS),
        FORMAT_VALIDATORS[span.kind](value),
        len(value),
        *(
            sum(run_lengths),
            len(run_lengths),
            run_lengths[0],
            run_lengths[len(run_lengths) // 2],
            run_lengths[-1],
            max(run_lengths),
        ),
        *map(value.count, (" ", "-", ".", "/", ":", "(", "[", "+", "dot")),
        sum(map(str.isalpha, value)),
        value[-1].isalpha(),
        value[0] == "0",
        bool(re.search(r"[0-9][^\w]?\Z", before)),
        bool(re.match(r"[^\w]?[0-9]", after)),
        _keyword_proximity(words_before, _CONTEXT_KEYWORDS[span.kind]),
        _keyword_proximity(words_after, _CONTEXT_KEYWORDS[span.kind]),
        _keyword_proximity(words_before, _NON_PII_KEYWORDS),
    ]


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _keyword_proximity(
    words: list[str], keywords: set[str], window_size: int = 5
) -> int:
    """Return ``window_size`` minus the index of the first keyword, or 0 if the window contains none."""
    return next(
        (
            window_size - index
            for index, word in enumerate(words[:window_size])
            if word in keywords
        ),
        0,
    )
