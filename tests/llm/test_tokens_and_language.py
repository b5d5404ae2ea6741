import os

import pytest
from tokenizers import Tokenizer

from pitwall.llm import bpe, language
from pitwall.llm.queries import vocabulary_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_tokens_equal_the_tokenizer_library(odd_documents, library):
    rows = bpe.encode_texts(odd_documents, vocabulary_path()).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_tokens_of_whole_documents(spark, data_root, library):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for row in bpe.encode_texts(docs, vocabulary_path()).select("text", "ids").collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids


def test_empty_table_has_no_tokens(odd_documents):
    assert bpe.encode_texts(odd_documents.where("false"), vocabulary_path()).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    found = language.identify_languages(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id").collect()
    right = sum(row.lang_pred == row.lang for row in found)
    assert right >= 0.97 * len(found)
    assert all(0 <= row.score <= 1 for row in found)


def test_language_of_odd_texts(odd_documents):
    model = language.fit_languages(odd_documents)
    found = {row.doc_id: row for row in language.identify_languages(odd_documents, model).collect()}
    assert [found[key].lang_pred for key in (1, 4, 5, 6)] == ["en", "und", "und", "und"]
    assert language.fit_languages(odd_documents.where("lang = 'xx'")) is None
    assert {row.lang_pred for row in language.identify_languages(odd_documents, None).collect()} == {"und"}


def test_codewords_differ_in_several_bits():
    for languages in (2, 4, 7, 12, 40):
        codes = language.codewords(languages)
        apart = [(codes[a] != codes[b]).sum() for a in range(languages) for b in range(a)]
        assert min(apart) >= (1 if languages == 2 else languages // 4)
