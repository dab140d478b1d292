import base64
from collections.abc import Callable
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from weekahead.llm.chunks import SPLIT_PATTERN
from weekahead.llm.queries import RANKS_FILE, TOKENIZER_FILE, resolve_vocabulary_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return resolve_vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tiktoken_ids(ranks_path: str) -> Callable[[str | None], list[int]]:
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def library_ids(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def data_dir(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes named tables as Parquet to a temporary directory and returns its path."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
