from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reachmart.llm.bpe import resolve_tokenizer_path
from reachmart.llm.queries import BYTE_TOKENIZER


@pytest.fixture(scope="session")
def sample(small_folder) -> list[tuple[int, str]]:
    """Return the sample documents as sorted ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{small_folder}/documents.parquet")
    return sorted(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)
