import os
from pathlib import Path

import pytest

# Python workers import the package by path.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

DOCS = "doc_id long, text string, lang string, source string, block string, n string"


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents made up for the tests: null, empty, blank, repeated, very long, and columns with clashing names."""
    long = " ".join(f"word{i % 997} of the" for i in range(9000))
    texts = [None, "", " \n\t", "one", "The cat sat on the mat.\nThe cat sat on the mat.\n", "a b c a b c", long, long + " end",
             "Ünïcode çafé, straße naïve. \x1c x", "### $$$ %%% && <|im_end|>", None]
    rows = [(i, t, "en", "s", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None, None, None)], DOCS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)
