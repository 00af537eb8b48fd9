import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) rows, with columns named like those the operators add."""
    def make(rows):
        schema = "doc_id long, text string, kept string, row long, frame string, bucket long, n_tokens string"
        return spark.createDataFrame([(i, text, "x", None, "y", 7, None) for i, text in rows], schema).repartition(3)

    return make


@pytest.fixture
def prose():
    """Made-up word sequences, different for every seed."""
    def make(seed, words, vocabulary=400):
        chosen = random.Random(seed)
        return " ".join(f"wört{chosen.randrange(vocabulary)}" for _ in range(words))

    return make
