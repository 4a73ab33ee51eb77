import pytest

from tests.llm.corpora import (
    generate_edge_case_benchmark,
    generate_edge_case_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    rows = generate_edge_case_rows()
    labels = [(doc_id, (0, 0, 1, None)[i % 4]) for i, (doc_id, _) in enumerate(rows)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        rows,
        generate_edge_case_benchmark(rows),
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
