"""Tests that the README examples run as written."""

import re
from pathlib import Path

README = Path(__file__).parent.parent / "README.md"


def test_python_examples_run(spark, tiny_dir, warehouse):
    namespace = {"spark": spark, "data_dir": tiny_dir, "output_dir": warehouse.folder}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert namespace["results"].count() == len(namespace["checks"])
    assert not namespace["mart"].isEmpty() and not namespace["examples"].isEmpty()
