"""Test that the README's training data preparation example runs as written."""

import re

from tests.test_readme import README


def test_example_writes_most_documents_to_token_files(spark, tiny_dir, tmp_path):
    namespace = {
        "spark": spark,
        "data_dir": tiny_dir,
        "output_dir": str(tmp_path / "tokens"),
    }
    (example,) = re.findall(r"```py\n(.*?)```", README.read_text(), re.DOTALL)
    exec(example, namespace)
    n_written = sum(part.n_documents for part in namespace["manifest"].collect())
    assert 0.5 < n_written / namespace["docs"].count() < 1
