import itertools

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, digest string, row int, kept int, values string"


@pytest.fixture()
def corpus(spark, scratch):
    """Write texts as a documents table and return its folder. A row is a text, or
    (doc_id, text); ids count from 0. Extra columns have names that operators use themselves."""
    numbers = itertools.count()

    def write(rows) -> str:
        folder = f"{scratch}/{next(numbers)}"
        full = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 2}", len(t or ""), "k", "d", 1, 0, "v") for i, t in full]
        spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
        return folder

    return write


ODD = [
    None,
    "",
    "   \n\t ",
    "one",
    "two words",
    "É é 日本語　テキスト 😀 a b  c",
    "don't WE'LL\r\n x\x1c\x1dy <|endoftext|>",
    "aaaa" * 700,
    (3, "one"),
    (3, "one"),
    (None, "no id at all"),
    (None, None),
    "word " * 3000,
]
