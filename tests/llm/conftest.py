import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, part int, ids string, node int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, ties, repeats, one long text, and clashing extra columns."""
    texts = {
        1: "The quick brown fox jumps over the lazy dog near the river bank today",
        2: "the quick brown fox jumps over the lazy dog near the river bank today",
        3: "The quick brown fox jumps over the lazy dog near the river bank today again",
        4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "One  two", 9: "a" * 30_000,
        10: "mail a.b+c@x-y.example.com_d@e.fr or 10.0.0.255, not 10.0.0.256, call +1 (743) 555-3824 now",
        11: "card 4111 1111-1111 1111 and 4111111111111112; token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\"",
        12: "é à 😀 x@y.zz 😀 1.2.3.4.5.6.7.8", 13: "lorem ipsum dolor " * 4000, 14: "Σίσυφος <|endoftext|> don't",
    }
    rows = [(key, text, "en" if key % 3 else None, None if key % 5 == 0 else f"s{key % 3}", len(text or ""), "r", 7, "i", key)
            for key, text in texts.items()]
    return spark.createDataFrame([*rows, rows[0], rows[8]], COLUMNS)
