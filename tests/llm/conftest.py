import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(
        f"{sample_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values(), strict=True))
