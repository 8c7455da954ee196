import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle


class SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        reduce_value = super().reducer_override(obj)
        is_library_code = callable(obj) and str(
            getattr(obj, "__module__", "")
        ).startswith("tallyworks")
        if (
            is_library_code
            and reduce_value is NotImplemented
            and not hasattr(obj, "__self__")
        ):
            pytest.fail(f"Executors would have to import {obj!r}")
        return reduce_value


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch) -> None:
    """Fail a test whose tasks would need this library to be installed on the executors."""
    original_dumps = cloudpickle.dumps

    def checked_dumps(obj, *args, **kwargs) -> bytes:
        SelfContainedPickler(io.BytesIO()).dump(obj)
        return original_dumps(obj, *args, **kwargs)

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)


@pytest.fixture(autouse=True)
def few_partitions(request) -> None:
    """Use few partitions because these operators run many small stages, but never coalesce them into one."""
    if "spark" in request.fixturenames:
        settings = {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        request.getfixturevalue("configure")(
            {**settings, "spark.sql.leafNodeDefaultParallelism": 2}
        )


@pytest.fixture(scope="session")
def corpus_tables(sample_tables) -> str:
    return str(Path(sample_tables).with_name("sf0.001"))


@pytest.fixture(scope="session")
def sample_documents(corpus_tables) -> list[dict]:
    return pq.read_table(f"{corpus_tables}/documents.parquet").to_pylist()
