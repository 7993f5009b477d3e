import pytest

from studbook.llm.bpe import resolve_tokenizer_path
from studbook.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture
def in_small_pieces(configured):
    """Simulate large data with tiny Arrow batches, no partition coalescing and no auto-broadcast."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(settings):
        yield
