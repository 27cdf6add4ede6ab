import os

import pytest
from tokenizers import Tokenizer

from saleday.llm.tokenizer import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a function that encodes a full text to token IDs using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    """Return the sample documents as a list of rows."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
