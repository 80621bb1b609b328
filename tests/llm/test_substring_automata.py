import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chairlift.llm import substring_dedup


def repeated(passages: list[tuple[list[str], int]], window: int) -> list[list[int]]:
    """Starts of windows that occur twice or more, by counting all windows."""
    seen = Counter()
    for words, n in passages:
        for k in range(len(words) - window + 1):
            seen[tuple(words[k:k + window])] += n
    return [[k for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1] for words, _ in passages]


def made_up(rng: random.Random, letters: str) -> list[tuple[list[str], int]]:
    found = {tuple(rng.choice(letters) for _ in range(rng.randint(3, 30))) for _ in range(rng.randint(1, 12))}
    return [(list(words), rng.choice([1, 1, 1, 2])) for words in sorted(found)]


@pytest.mark.parametrize("letters", ["a", "ab", "abcd"])
def test_automaton_finds_all_repeated_windows(letters):
    rng = random.Random(len(letters))
    for _ in range(300):
        passages, window = made_up(rng, letters), rng.randint(2, 6)
        passages = [p for p in passages if len(p[0]) >= window]
        assert substring_dedup.repeated_windows(passages, window) == repeated(passages, window)


@pytest.mark.parametrize("shard", [0, 5, 1000])
def test_shards_of_any_size_agree(spark, shard):
    rng = random.Random(9)
    rows, expected = [], {}
    for anchor in range(20):
        # Each shard has words of its own, as no window occurs under two anchors.
        passages = [([f"{w}{anchor}" for w in words], n) for words, n in made_up(rng, "abc") if len(words) >= 4]
        for i, ((words, n), starts) in enumerate(zip(passages, repeated(passages, 4))):
            rows.append((anchor, i, " ".join(words), n))
            if starts:
                expected[anchor, i] = starts
    found = substring_dedup.repeats(spark.createDataFrame(rows, "anchor long, print long, words string, n long"), 4, shard)
    assert {(r.anchor, r.print): r.starts for r in found.withColumn("starts", F.sort_array("starts")).collect()} == expected
