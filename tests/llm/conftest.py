import pytest

from odd_texts import SCHEMA, words
from timeweave.llm.scratch import Scratch


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows and ids, empty and long texts, and columns with clashing names."""
    long, near = words(400, 1), words(400, 1).replace("amber", "amber!", 3)
    texts = [long, near, long, "", None, " \t\n", "one", "two words", "é 😀 ▁ x", words(30_000, 2), words(50, 3), "same", "same"]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "d", 1, None, "h") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "same", "s1", None, None, 7, None), (None, None, None, None, None, None, None), (3, "other text", "s2", "d", 2, 2, "h")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
