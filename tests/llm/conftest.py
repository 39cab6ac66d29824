from __future__ import annotations

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from delayflow.llm.tokenizing import word_vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def encode():
    """A reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        word_vocabulary().end_id,
    ]
