import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: The columns of a documents table.
DOCUMENTS = StructType([
    StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
    StructField("source", StringType()), StructField("n_chars", LongType()),
])


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; ids count from 0."""
    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids, texts, strict=True)], DOCUMENTS)
    return build


@pytest.fixture
def prose():
    """Made-up words in random order, so that texts share nothing by chance."""
    rng = random.Random(7)

    def make(n, words=5000):
        return " ".join(f"w{rng.randrange(words)}" for _ in range(n))
    return make
