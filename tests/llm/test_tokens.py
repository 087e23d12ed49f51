import numpy as np
import pytest

from tallyline.llm.encoding import WordEncoder, default_tokenizer, encoder, tokenizer_json
from tallyline.llm.token_counts import line_ends, section_tokens, tokens_by_section
from tallyline.llm.token_files import ids_checksum, read_token_files, write_token_files

from llm.rows import documents, texts

PATH = default_tokenizer("byte_bpe_50k.json")


def test_token_files_round_trip(spark, scratch):
    write_token_files(documents(spark), scratch + "/tokens", PATH)
    rows = sorted(read_token_files(spark, scratch + "/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(texts()))]
    at = 0
    for r, text in zip(rows, [None, *texts()]):
        expected = encoder(tokenizer_json(PATH)).tokenizer.encode(text or "", add_special_tokens=False).ids
        assert r.tokens == [*expected, 0]
        assert (r.start, r.n_tokens) == (at, len(r.tokens))
        at += r.n_tokens
    some = read_token_files(spark, scratch + "/tokens").where("doc_id = 3")
    assert "EqualTo(doc_id,3)" in some._jdf.queryExecution().toString()


def test_checksum_is_over_little_endian_ids(spark, scratch):
    import zlib

    write_token_files(documents(spark, ["some words"]), scratch + "/tokens", PATH)
    for r in read_token_files(spark, scratch + "/tokens").withColumn("c", ids_checksum("tokens")).collect():
        assert r.c == zlib.crc32(np.array(r.tokens, "<u4").tobytes())


def test_empty_table(spark, scratch):
    write_token_files(documents(spark).limit(0), scratch + "/tokens", PATH)
    assert read_token_files(spark, scratch + "/tokens").count() == 0
    assert section_tokens(documents(spark).limit(0), PATH).count() == 0


@pytest.mark.parametrize("rule, expected", [("first", [2, 1, 0]), ("last", [1, 1, 1]), ("share", [1.5, 1, 0.5])])
def test_tokens_that_cross_a_boundary(rule, expected):
    # Characters 0-1, 2-5 and 6-7 against sections that end at 4, 7 and 8.
    start, end, sections = np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([4, 7, 8])
    found = tokens_by_section(start, end, sections, rule)
    assert found.tolist() == {"first": [2, 1, 0], "last": [1, 1, 1], "share": [1.5, 1.0, 0.5]}[rule]
    assert expected == found.tolist()


@pytest.mark.parametrize("text, ends", [("", [0]), ("a", [1]), ("a\n", [2]), ("a\n\nb", [2, 3, 4]), ("\n", [1])])
def test_lines_cover_the_text(text, ends):
    assert line_ends(text).tolist() == ends


@pytest.mark.parametrize("rule", ["first", "share"])
def test_sections_add_up_to_the_document(spark, rule):
    total = {}
    for r in section_tokens(documents(spark), PATH, rule).collect():
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
    encode = WordEncoder(tokenizer_json(PATH)).ids
    for doc_id, text in [*enumerate(texts()), (None, None)]:
        assert total[doc_id] == pytest.approx(len(encode(text or "")) // 4)
