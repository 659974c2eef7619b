"""Session-scoped fixtures that load each vocabulary with both our implementation and its reference library."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strainloom.llm.bpe import ByteBpe, load_byte_bpe
from strainloom.llm.corpus import tokenizer_file
from strainloom.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from strainloom.llm.token_counts import PrefixCounter, load_prefix_counter


@pytest.fixture(scope="session")
def byte_bpe() -> ByteBpe:
    return load_byte_bpe(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def byte_library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def counter() -> PrefixCounter:
    return load_prefix_counter(tokenizer_file(PIECE_VOCABULARY))


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_VOCABULARY))
