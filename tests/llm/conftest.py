import os

import pytest

# Names that operators use for columns of their own.
CLASHING = ["key", "row", "clean", "document", "fingerprint", "component", "repeats", "place", "line", "id", "spans"]
SCHEMA = ", ".join(["doc_id bigint, text string, lang string, source string, n_chars bigint",
                    *(f"{name} string" for name in CLASHING)])


def rows_of(texts):
    """Documents numbered from 1, with a null in each other column at times."""
    return [(k, text, None if k % 3 == 0 else "en", None if k % 4 == 0 else f"source {k % 5}",
             None if text is None else len(text), *(None if k % 2 else name for name in CLASHING))
            for k, text in enumerate(texts, 1)]


@pytest.fixture(scope="session")
def documents(spark):
    """Turns texts into a documents table with columns that clash."""
    return lambda texts, more=(): spark.createDataFrame([*rows_of(texts), *more], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty, blank, very long, repeated and unusual texts; one row twice
    and two rows without a key.  All texts are made up for these tests."""
    texts = [None, "", " \n\t ", "\n", "word " * 60_000, "x" * 200_000, "same text here\nsame text here",
             "same text here\nsame text here", "▁ İstanbul \U0001f600 naïve <|endoftext|> \x00 end", "one", "One,two.\r\nthree"]
    repeated = rows_of(texts)[7]
    return documents(texts, [repeated, (None, *repeated[1:]), (None, None, *repeated[2:])])


@pytest.fixture(scope="session")
def sf1() -> str:
    """The largest tables: classifiers need some thousand labels."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
