"""Check fuzzy name matching against a brute-force pairwise comparison. All names are synthetic."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest

from portledger.operators.similarity import find_one_edit_matches, find_similar_names
from tests.support import assert_rows_equal, frame


def create_names_df(spark, names):
    return frame(spark, "name", [(name,) for name in names])


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_each_one_edit_match_is_counted_once(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("a😀é", repeat=length)
    ]
    known = {"", *random.Random(1).sample(words, 150)}
    unknown = set(words) - known
    matches = {
        word: [name for name in known if is_one_edit_apart(word, name)]
        for word in unknown
    }
    expected = [
        (word, len(names), min(names)) for word, names in matches.items() if names
    ]
    assert_rows_equal(
        find_one_edit_matches(
            create_names_df(spark, unknown), create_names_df(spark, known)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "small_bucket"),
    [(Fraction(4, 5), 1000), (Fraction(4, 5), 1), (Fraction(1, 2), 4)],
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, threshold, small_bucket
):
    rng = random.Random(2)
    base_names = [
        "".join(rng.choices("abcde物 ", k=length))
        for length in [3, 4, 6, 8, 12, 15, 25, 25, 40, 120] * 2
    ]
    names = {
        "",
        "ab",
        "aaa",
        "aaaa",
        "abab",
        "baba",
        *[f"acme wholesale ltd {n}" for n in range(40)],
    }
    for base_name in base_names * 8:
        index = rng.randrange(len(base_name) + 1)
        names |= {
            base_name,
            base_name[:index]
            + rng.choice(["", "a", "zz"])
            + base_name[index + rng.randrange(2) :],
        }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) > 2
    }
    jaccard_scores = {
        (a, b): Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    }
    assert threshold in jaccard_scores.values()
    assert_rows_equal(
        find_similar_names(
            create_names_df(spark, names), threshold, small_bucket=small_bucket
        ),
        [
            (*pair, float(score))
            for pair, score in jaccard_scores.items()
            if score >= threshold
        ],
    )
