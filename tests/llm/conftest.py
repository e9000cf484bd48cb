from __future__ import annotations

import pytest

from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from a mapping of ids to texts."""

    def build(texts: dict[int, str | None]):
        rows = [(i, t, "en", "made", len(t or "")) for i, t in texts.items()]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    """A folder of whole tables: a clean set and one with nulls and repeats."""
    return data_dir(request.param)
