"""Fault injection for simulating a job failure between writes to two tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from curbside.sources import files


@contextmanager
def stop_before_writing(table_path: str) -> Iterator[None]:
    """Inject a failure just before a new table version is published and assert the job raises."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        if path.startswith(f"{table_path}/"):
            raise RuntimeError("stopped on purpose")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield
