"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# "shard", "size" and "n_words" clash with columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, n_words int"


def made_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def made_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [made_text(rng, rng.choice([3, 60, 120])) for _ in range(40)]
    base = made_text(rng, 200).split()
    for i in range(12):  # near copies of one text
        copy = list(base)
        copy[10 * i] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[1]] * 5
    texts += [None, "", " \t\n ", "one", "One", "x\ny\n\ny", "été \U0001f600 日本",
              "123 456", "menu\n" + texts[2], made_text(rng, 30_000), "a" * 20_000, "ha " * 5000]
    texts += [f" MENU \nbody {i}" for i in range(12)]
    return [(i, t, None, ["a", "b", None][i % 3], "x", "y", 1) for i, t in enumerate(texts)]


def made_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
