import pytest
from tokenizers import Tokenizer

from costline.llm.joins import BROADCAST_LIMIT_CONFIG_KEY
from costline.llm.queries import load_training_vocabulary


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_training_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the code path for large lookup tables."""
    spark.conf.set(BROADCAST_LIMIT_CONFIG_KEY, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_CONFIG_KEY)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that tests can check how rows are distributed."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
