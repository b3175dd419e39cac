"""Every test also proves that its tasks would load on executors without this library."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class WorkerUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "viewtide"
        ), f"a task needs {module}.{name} to be installed"
        is_broadcast = module.endswith(".broadcast")
        return (lambda _: None) if is_broadcast else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task) -> bytes:
        WorkerUnpickler(io.BytesIO(pickled := dumps(serializer, task))).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
