import pytest

# Texts made up for the tests: nulls, blanks, repeats, ties, other scripts and a very long one.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", "The quick brown fox jumps over the lazy dog tonight again.",
    "The quick brown fox jumps over the lazy dog tonight again.", "É ü 中文 слово ñ", "same same same same same same same same",
    "line\nline\nother\n\nline", "a b c d e f g h i j k l m n o p " * 900, "#### $$$$ %%%%", "x" * 60_000,
]


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts, a repeated row and extra columns named like the operators' own."""
    rows = [(i, text, -1.0, "x", None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, score double, spans string, words string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
