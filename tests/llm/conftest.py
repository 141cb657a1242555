import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; the ids count up from 0 unless given as pairs."""

    def build(texts, parts=3):
        rows = [(t if isinstance(t, tuple) else (i, t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, None, "made", None if t is None else len(t)) for i, t in rows], DOCUMENT).repartition(parts)

    return build
