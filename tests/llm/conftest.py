import pytest

from salesmart.llm.queries import VOCABULARY
from salesmart.llm.tokenization import Encoder
from tests.llm.corpus import build_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), build_edge_case_corpus())


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"), {})


@pytest.fixture
def encoder() -> Encoder:
    return Encoder.load(VOCABULARY)
