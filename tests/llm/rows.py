"""Small made-up documents for the tests, ordinary and odd ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for columns of their own.
CLASHING = (
    "key shard slot size spans measures broken features score predicted held_out label labelled "
    "row_hash print kept copy threshold target repeats place text_hash item start edits"
).split()

_WORDS = "the of and to in river stone light under old garden walked slowly toward a quiet harbour".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Made-up sentences that differ for every seed."""
    rng = random.Random(seed)
    words = [rng.choice(_WORDS) if rng.random() < 0.5 else _invented(rng) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n_words, 12))


def _invented(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 9)))


def documents(spark: SparkSession, texts: dict) -> DataFrame:
    """A documents table with these texts by id, spread over three sources."""
    rows = [(key, text, "en", f"s{(key or 0) % 3}", len(text or "")) for key, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, very long, repeated and copied texts, null ids and sources, and
    further columns whose names operators also use."""
    rows = [(i, prose(i), "en", f"s{i % 3}", 1) for i in range(20)]
    rows += [(20, prose(1), "en", "s0", 1)] * 2 + [(21, None, None, None, None), (22, "", "", "", 0)]
    rows += [(None, prose(30), None, None, None), (None, None, None, None, None)]
    rows += [(23, " \n\t ", "en", "s1", 4), (24, "x" * 300_000, "en", "s1", 1)]
    rows += [(25, "1 " * 50_000 + "7" * 200_000, "en", "s1", 1), (26, "één \U0001f600 <|end|>", "en", "s2", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})
