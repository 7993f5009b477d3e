from contextlib import contextmanager

import pytest

from studbook.sources.tables import Version


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager factory that fails the job just before it publishes a given table."""

    @contextmanager
    def inject_failure(table_name: str):
        original_publish = Version.publish

        def publish_or_raise(version: Version) -> Version:
            if version.table.folder.uri.endswith(f"/{table_name}"):
                raise RuntimeError("stopped on purpose")
            return original_publish(version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Version, "publish", publish_or_raise)
            yield

    return inject_failure
