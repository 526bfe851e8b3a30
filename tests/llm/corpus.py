"""Synthetic test texts and pure-Python helpers for computing expected results."""

import random
from collections.abc import Hashable, Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "It's  they're\n\n'll   x \ny\t\tz  ",
    "naïve Ünïcode 日本語 🙂🙂 é ١٢٣ İ",
    "a  b   c\u0085\n　d \x1c\x00\x7f e",
    "12,345.67 foo_bar'd -'s ''ve\r\nnext",
    "x  <|endoftext|> y<|endoftext|><|endoftext|>\n<|endoftext|",
    "w" * 3000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential doc_ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(3)


def random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by random words."""
    words = text.split(" ")
    for i, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[i] = word
    return " ".join(words)


def generate_boundary_texts(count: int) -> list[str]:
    """Generate short random sequences of characters that exercise pre-token boundaries."""
    pieces = [*"  \n\t\r'.-aZ7é日🙂  \u0085　\x1c\x00©—", "'s", "'ll", " the"]
    rng = random.Random(count)
    return ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(count)]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
