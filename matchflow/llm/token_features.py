"""Tokenization and per-token feature extraction based on token shape, neighbouring tokens and file type."""

from collections.abc import Iterator

import numpy as np

from matchflow.llm.arrays import (
    CodePointBatch,
    RollingHash,
    character_table,
    find_in_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_BEYOND_ASCII = 16
_SYMBOL = 32

# The tagger's keyword vocabulary: context words for credentials, vendor API key prefixes, and context words for
# random-looking values that are not sensitive.
_KEYWORDS = """
    password passwd pwd pass passphrase secret token key apikey api access auth authorization bearer basic credential
    credentials private client signing session login user u p is begin end rsa public certificate
    ghp gho glpat xoxb xoxp sk rk live npm hf
    id uuid request trace commit build checksum sha256 integrity etag version image base64 data src href url path file
    name class env environ getenv your example none null true false http https
""".split()
_SYMBOLS = list("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n")

_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 28, 40], np.arange(41), side="right"
)
# The shape feature has the highest cardinality: every combination of character classes in every length bucket.
FEATURE_VALUES = 64 * 10
_FILE_KINDS = 8
_WORD_OFFSETS = (-6, -5, -4, -3, -2, -1, 0, 1, 2)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_TOKEN_GROUP_OFFSETS = (-2, -1, 0)


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return _SPACE if character.isspace() and character != "\n" else _SYMBOL
    if not character.isascii():
        return _BEYOND_ASCII
    if character.isdigit():
        return _DIGIT
    return (_LOWER if character.islower() else _UPPER) | (
        _BEYOND_HEX if character.lower() > "f" else 0
    )


class TokenBatch:
    """The concatenated tokens of a batch of texts: alphanumeric runs, single symbols and newlines.

    Tokens not separated by whitespace form a *token group*. Each text ends in a newline, so it has at least one token.
    """

    def __init__(self, texts: list[str]):
        characters = CodePointBatch(texts)
        self._classes = character_table(_classify_character, np.uint8).take(
            characters.points
        )
        self._points = characters.points | (self._classes & _UPPER) << 4
        is_symbol = self._classes == _SYMBOL
        in_token = self._classes != _SPACE
        in_word = in_token & ~is_symbol
        continues_word = in_word[:-1] & in_word[1:]
        self._starts = np.flatnonzero(in_token & ~np.append(False, continues_word))
        self._ends = np.flatnonzero(in_token & ~np.append(continues_word, False)) + 1
        self._gaps, self._is_break = self._starts[1:] > self._ends[:-1], self._points[
            self._starts
        ] == ord("\n")
        self.offsets = np.searchsorted(self._starts, characters.offsets)
        self.texts = offsets_to_segment_ids(self.offsets)
        self.starts = self._starts - characters.offsets[self.texts]
        self.ends = self.starts + (self._ends - self._starts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, with ASCII letters lowercased."""
        return RollingHash(self._points).between(self._starts, self._ends)

    def follows_space(self) -> np.ndarray:
        """Return whether whitespace separates each token from a preceding token on the same line."""
        return np.append(False, self._gaps & ~self._is_break[1:] & ~self._is_break[:-1])

    def features(self) -> Iterator[np.ndarray]:
        """Yield per-token feature arrays one at a time to save memory. All values are below ``FEATURE_VALUES``."""
        word_ids = _lookup_vocabulary_ids(self.hashes())
        shapes, transitions = self._looks(self._starts, self._ends)
        yield from (
            _shift_within_text(word_ids, self.texts, offset) for offset in _WORD_OFFSETS
        )
        yield from (
            _shift_within_text(shapes, self.texts, offset) for offset in _SHAPE_OFFSETS
        )
        yield transitions

        is_group_start = np.append(
            True, self._gaps | self._is_break[1:] | self._is_break[:-1]
        )
        is_group_end = np.append(is_group_start[1:], True)
        position_in_group = 2 * is_group_start + is_group_end
        yield word_ids * 4 + position_in_group
        yield _shift_within_text(word_ids, self.texts, -1) * 4 + position_in_group

        group_ids = np.cumsum(is_group_start) - 1
        group_text_ids = self.texts[is_group_start]
        keyword_ids = np.maximum.reduceat(
            np.where(word_ids <= len(_KEYWORDS), word_ids, 0),
            np.flatnonzero(is_group_start),
        )
        shapes, transitions = self._looks(
            self._starts[is_group_start], self._ends[is_group_end]
        )
        yield from (
            _shift_within_text(keyword_ids, group_text_ids, offset)[group_ids]
            for offset in _TOKEN_GROUP_OFFSETS
        )
        yield shapes[group_ids]
        yield (transitions * _FILE_KINDS + self._file_kinds(word_ids)[group_text_ids])[
            group_ids
        ]

    def _looks(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's shape (character classes) and class transition rate, both crossed with its length bucket."""
        lengths = ends - starts
        length_buckets = _LENGTH_BUCKETS[np.minimum(lengths, len(_LENGTH_BUCKETS) - 1)]
        classes = self._classes & (_LOWER | _UPPER | _DIGIT)
        is_transition = np.append(
            (classes[:-1] != classes[1:]) & (classes[:-1] != 0) & (classes[1:] != 0),
            False,
        )
        rates = np.minimum(
            8 * np.add.reduceat(is_transition, starts, dtype=np.int64) // lengths, 4
        )
        return (
            length_buckets * 64 + np.bitwise_or.reduceat(self._classes, starts),
            length_buckets * 5 + rates,
        )

    def _file_kinds(self, word_ids: np.ndarray) -> np.ndarray:
        """Return bit flags for each text: frequent assignments, frequent brackets and quotes, and contains "private"."""

        def token_frequency(*tokens: str) -> np.ndarray:
            is_target = np.zeros(_WORD_COUNT, bool)
            is_target[[_VOCABULARY.index(token) + 1 for token in tokens]] = True
            return np.add.reduceat(
                is_target[word_ids], self.offsets[:-1], dtype=np.int64
            ) / np.diff(self.offsets)

        return (
            (token_frequency("=", ":") > 0.04)
            + 2 * (token_frequency(*'{}()";') > 0.08)
            + 4 * (token_frequency("private") > 0)
        )


def _shift_within_text(
    values: np.ndarray, text_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value at ``offset`` from each position, or 0 where that crosses a text boundary."""
    result = np.zeros_like(values)
    count = max(len(values) - abs(offset), 0)
    target = slice(max(-offset, 0), max(-offset, 0) + count)
    source = slice(max(offset, 0), max(offset, 0) + count)
    np.multiply(
        values[source], text_ids[target] == text_ids[source], out=result[target]
    )
    return result


_VOCABULARY = _KEYWORDS + _SYMBOLS
_WORD_COUNT = len(_VOCABULARY) + 1
_KNOWN_HASHES, _KNOWN_PLACES = np.unique(
    TokenBatch([" ".join(_VOCABULARY)]).hashes(), return_index=True
)


def _lookup_vocabulary_ids(hashes: np.ndarray) -> np.ndarray:
    """Return each token's 1-based vocabulary id, or 0 for out-of-vocabulary tokens."""
    return np.append(_KNOWN_PLACES + 1, 0)[find_in_sorted(_KNOWN_HASHES, hashes)]
