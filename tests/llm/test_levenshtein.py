import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tallywheel.llm.levenshtein import (
    diagonal_edit_distance,
    edit_distance,
    bit_parallel_edit_distance,
)
from tests.llm.corpus import prose

TEXTS = st.text("ab😀", max_size=25)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=1000, deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 9))
def test_algorithms_match_reference_edit_distance(left, right, stripe_rows):
    shorter, longer = sorted((left, right), key=len)
    expected = reference_edit_distance(left, right)
    assert (
        edit_distance(left, right)
        == bit_parallel_edit_distance(shorter, longer, stripe_rows)
        == expected
    )
    assert diagonal_edit_distance(shorter, longer, len(shorter)) == (
        expected if expected <= len(shorter) else None
    )


def test_algorithms_agree_on_long_and_periodic_texts():
    rng = random.Random(0)
    for text in (prose(0, 4000), "ab" * 10_000):
        edited = list(text)
        for _ in range(150):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(3)] = rng.choices(
                "abé", k=rng.randrange(3)
            )
        shorter, longer = sorted((text, "".join(edited)), key=len)
        assert diagonal_edit_distance(
            shorter, longer, 300
        ) == bit_parallel_edit_distance(shorter, longer)


def test_handles_million_character_near_duplicates():
    text = prose(1, 200_000)
    # The original text contains no "#", so each one costs an edit.
    assert (
        edit_distance(text, "#" + text[:500_000] + "##" + text[500_001:-1] + "#") == 4
    )
