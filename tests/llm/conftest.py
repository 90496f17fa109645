import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture()
def documents(spark):
    """Build a documents table with a clashing extra column from {doc_id: text}."""

    def build(texts: dict, source: str = "a"):
        rows = [(k, v, "en", source, len(v or ""), 1.5) for k, v in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")

    return build
