import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def doc_rows(spark):
    """Builds a documents table from (doc_id, text) pairs, with an extra column whose name operators also use."""

    def build(rows):
        data = [(i, t, "x", i) for i, t in rows]
        return spark.createDataFrame(data, "doc_id bigint, text string, ids string, start bigint")

    return build
