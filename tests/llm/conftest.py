"""Fixtures for small test corpora. All text is synthetic."""

import os
import random
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame from a mapping of document IDs to texts."""
    return lambda docs: table("doc_id long, text string", docs.items())


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def words(rng):
    """Return a factory that generates ``count`` random words."""
    return lambda count: [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


@pytest.fixture
def prose(words):
    """Return a factory that generates a sentence of ``count`` random words."""
    return lambda count: " ".join(words(count)).capitalize() + "."


@pytest.fixture(scope="session")
def sample(small_dir):
    """Load the smallest sample corpus as a mapping of document IDs to texts."""
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return dict(zip(docs["doc_id"], docs["text"], strict=True))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
