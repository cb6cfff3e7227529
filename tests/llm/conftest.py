from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def task_code_travels_whole(monkeypatch):
    """Fail any test that pickles a starmart function or class by reference, as executors would have to import it."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_and_validate(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, type | FunctionType):
            assert not str(obj.__module__).startswith("starmart"), obj
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reduce_and_validate)
