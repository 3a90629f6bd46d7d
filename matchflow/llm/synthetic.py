"""Labelled training examples for the span models, generated by injecting synthetic values into ordinary text.

Corpora do not come with PII or secret annotations. The models are therefore trained on synthetic values and hard
negatives, embedded in corpus excerpts so that they also learn what the corpus's non-sensitive text looks like.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from matchflow.llm.frames import uniform

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits

_EXCERPT_CHARACTERS = 240
# Non-sensitive text that always supplements the excerpts, so that a small or empty corpus still yields a usable model.
_PLAIN_TEXT = (
    "The committee met on Tuesday and agreed that the new bridge should open before the end of the year.",
    "Please read the notes below, and let us know at the next meeting if anything is missing or wrong.",
    "It's no secret that the key to a good soup is time; a token amount of salt is all it needs.",
    "Choose a strong password and never share it. If you forget your password, you can reset it later.",
    "Sales rose by 12.5% to 1,340 units in 2019 (see Table 3), while costs fell in the 2nd and 3rd quarters.",
    "Internationalization, MISUNDERSTANDINGS and state-of-the-art Telecommunications are long words.",
    "Die Geschwindigkeitsbegrenzung gilt für alle. Nous étions là hier. ¿Dónde está la estación?",
    "def parse_arguments(argv): return ArgumentParser(description=__doc__).parse_args(argv[1:])",
    "for (int i = 0; i < items.length; i++) { totalPrice += items[i].getUnitPrice() * 100; }",
    "See https://example.org/docs/v2/getting-started.html or /usr/share/doc/x86_64/README.md for details.",
)


def sample_excerpts(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample one excerpt from each of up to ``sample_size`` documents, independent of partitioning and row order."""
    row_hash = xxhash64("doc_id", "text")
    start = pmod(row_hash, greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), _EXCERPT_CHARACTERS))
    # Downsample first to avoid collecting ``sample_size`` excerpts from every task.
    sampled_df = docs.filter("text != ''").filter(
        uniform("doc_id", "text") * docs.count() < 2 * sample_size
    )
    excerpts = sampled_df.select(row_hash.alias("draw"), excerpt.alias("excerpt"))
    return [row.excerpt for row in excerpts.orderBy("draw").take(sample_size)]


class SyntheticTextGenerator(random.Random):
    """A seeded generator of synthetic strings and of surrounding context sampled from the given excerpts."""

    def __init__(self, excerpts: Sequence[str], seed: int):
        super().__init__(seed)
        self._corpus = [words for excerpt in excerpts if (words := excerpt.split())]
        self._plain = [text.split() for text in _PLAIN_TEXT]

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def digits(self, *templates: str) -> str:
        """Choose a random template and replace each ``#`` with a random digit."""
        return "".join(
            self.choice(string.digits) if char == "#" else char
            for char in self.choice(templates)
        )

    def name(self) -> str:
        """Generate a pronounceable lowercase word."""
        return "".join(
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def prose(self, max_words: int) -> str:
        words = self.choice(
            self._corpus if self._corpus and self.random() < 0.7 else self._plain
        )
        start = self.randrange(len(words))
        return " ".join(words[start : start + self.randint(0, max_words)])
