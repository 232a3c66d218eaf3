"""Small documents made up for the tests, odd ones among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, ids string"


def texts(count: int, words: int = 40, seed: int = 1) -> list[str]:
    """Invented sentences over a few syllables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ke", "lun", "é", "so"]) for _ in range(rng.randint(1, 4)))
    return [" ".join(word() for _ in range(rng.randint(words // 2, words))) + ".\n" + word() for _ in range(count)]


ODD = [None, "", " ", "\n\t", "one", "a  b\n\n c", "é" * 50, "x" * 5000, "word " * 3000, "\x1c\x85 ok", "Tab\tand\vmore\f"]


def documents(spark: SparkSession, contents: list[str | None], first: int = 0) -> DataFrame:
    """Documents with ids from `first` on, and columns whose names the operators use themselves."""
    rows = [(first + i, x, None, f"s{i % 3}" if i % 7 else None, len(x or ""), 0.5, "own") for i, x in enumerate(contents)]
    return spark.createDataFrame(rows, SCHEMA)
