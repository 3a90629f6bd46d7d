"""A byte-level BPE tokenizer that encodes chunks independently and merges them into the exact full-text encoding."""

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken

# The standard byte-level pre-tokenization regex, with two changes that do not affect its matches: an atomic group for
# speed, and whitespace matched in blocks so that a run of millions of characters cannot overflow the stack.
_PRETOKENIZE_PATTERN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{1024})*\s+(?!\S)|\s+"

TOKEN_DTYPE = np.dtype(np.int32)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merged_ids = (
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    )
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        raise ValueError(
            "the tokens of a byte-level vocabulary must be numbered in the order of their merges"
        )


class ByteBpe:
    """A tokenizer built from the contents of a ``tokenizer.json``. Truncation and padding settings are ignored."""

    def __init__(self, description: str):
        spec = json.loads(description)
        _validate_byte_level_spec(spec)
        self._description = description
        alphabet = _byte_alphabet()
        ranks = {
            bytes(map(alphabet.get, token)): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        # A pre-token or special token boundary depends on fewer than this many bytes of context on either side.
        self._margin = 16 + max((len(token.encode()) for token in special), default=0)

        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        self._spellings = np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            object,
        )

    def __reduce__(self) -> tuple:
        return tokenizer_for, (self._description,)

    def encode(self, text: str, max_chunk_chars: int) -> np.ndarray:
        """Return the token ids of ``text`` by encoding chunks of at most ``max_chunk_chars`` and merging them."""
        return self.concatenate(
            [
                self._encode_directly(chunk)
                for chunk in bisect_text(text, max_chunk_chars)
            ]
        )

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into those of the full text, using a balanced tree reduction."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        return b"".join(self._spellings[valid_ids].tolist()).decode(errors="replace")

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the chunk boundary, doubling it until the tokens at both edges are unchanged.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for each adjacent pair. Once the
        unchanged margins extend past the window's edge effects, every pair in the result comes from a valid encoding.
        """
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self._encode_directly(self.decode(old_ids))
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            radius *= 2

    def _continues_character(self, token_id: int) -> bool:
        return self._spellings[token_id][0] & 0xC0 == 0x80

    def _encode_directly(self, text: str) -> np.ndarray:
        return self._merger.encode_to_numpy(text, allowed_special="all").view(
            TOKEN_DTYPE
        )


def bisect_text(text: str, limit: int) -> list[str]:
    """Recursively halve ``text`` into chunks of at most ``limit`` characters, ignoring word boundaries."""
    middle = len(text) // 2
    return (
        [text]
        if len(text) <= limit
        else bisect_text(text[:middle], limit) + bisect_text(text[middle:], limit)
    )


@lru_cache(maxsize=2)
def tokenizer_for(description: str) -> ByteBpe:
    """Return a tokenizer, cached per process to avoid an expensive rebuild each time it is deserialized."""
    return ByteBpe(description)
