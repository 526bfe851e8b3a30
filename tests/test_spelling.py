"""Test the fuzzy string join against a brute-force pairwise comparison."""

import random

from tests.support.compare import assert_rows
from tests.support.tables import frame
from tillbook.operators.spelling import find_fuzzy_matches


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_finds_all_pairs_within_edit_distance_two(spark):
    rng, alphabet = random.Random(11), "ab é🙂"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    references = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(26), 60] * 2
    }
    queries = {add_typos(text) for text in sorted(references) for _ in range(12)}
    pairs = [(a, b) for a in queries for b in references if abs(len(a) - len(b)) <= 2]
    distances = [(a, b, edit_distance(a, b)) for a, b in pairs]

    def make_df(values):
        return frame(
            spark, "text string", [(value,) for value in [*values, *values, None]]
        )

    assert_rows(
        find_fuzzy_matches(make_df(queries), make_df(references)),
        [row for row in distances if row[2] <= 2],
    )
