"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import make_df

# Text fragments that exercise tokenizer edge cases.
FRAGMENTS = [
    *"a the THE ing 7 42 . !! ' 's 't 're 'll 'S < | > <|endoftext|> <|ENDOFTEXT|> <|startoftext|>".split(),
    *"é e\u0301 É ß İ ΟΔΟΣ я 語 ² ½ 🙂 \u200d \ufeff \x00 \U00016d43 \u0558 ª ×".split(
        " "
    ),
    *[" ", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000"],
]


def make_edge_case_texts(count: int, longest: int = 30) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(longest))) for _ in range(count)
    ]


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
