import os

import pytest

from meterlens.session import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as s:
        yield s


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up rows: ordinary, NULL, empty, blank, repeated, very long and odd texts, a
    missing id, and extra columns named like results."""
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " \
              "seventeen eighteen nineteen twenty twentyone"
    rows = [
        (1, passage), (2, None), (3, ""), (4, " \n\t "), (5, f"Start {passage} end."), (6, passage.upper()),
        (7, "Hé  \U0001f600x\n\n end\x1c <|endoftext|> it's 42"), (8, "la " * 30_000), (9, "x" * 40_000), (5, f"Start {passage} end."),
        (None, "no id here"),
    ]
    data = [(i, t, "en", "s", "clash", 1) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, score string, n_tokens int")
