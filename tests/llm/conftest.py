import pyarrow.parquet as pq
import pytest

from cotejo.storage import scratch_scope


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def empty_tables(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(data_root / f"sf0.001/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)
