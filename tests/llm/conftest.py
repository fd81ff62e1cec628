import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def word_ids():
    """Ids of a whole text, straight from the tokenizer."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_texts(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
