"""Personal data, shared lines, byte-pair encoding and token files."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, line_dedup, personal_data, queries, token_files

from . import plain

# Invented values in the shape of personal data.
PERSONAL = [
    "a@b.c_d@e.f mail x.y+z@mail-1.example.com. @no a@b a@b.",
    "1.2.3.4.5.6.7.8 999.1.2.3.4 0.00.000.255 256.1.1.1 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111, 4111  1111 41111111111111112 79927398713 7536784127813050 4845168114407329",
    "+1 (826) 555-4081 190.137.223.204 +49.30.1234567890123456 +1-2 +12345678901 +123456789012345678",
    "IBAN DE89 3704 0044 0532 0130 00, GB82WEST12345698765432 and GB82WEST12345698765431",
    "social security 123-45-6789 but order 123-45-6788",
    "é😀 9@x.yz \x01 a@b.cd \x02 +12345678901\x01",
    "a" * 40_000 + " " + "1 " * 20_000 + "1.1.1.1 " * 9_000,
    "+" * 5_000 + "1" * 5_000 + "." * 5_000 + "@" * 5_000,
    "",
    None,
]


def test_personal_data_equals_plain_matching(documents):
    texts = dict(enumerate(PERSONAL))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect()}
    base = {i: [(s.kind, s.start, s.end) for s in spans if s.kind in queries.BASE_KINDS] for i, spans in found.items()}
    assert base == {i: plain.personal_data(t) for i, t in texts.items()}
    more = {i: [t[s.start : s.end] for s in found[i] if s.kind not in queries.BASE_KINDS] for i, t in texts.items() if t}
    assert more[4] == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert more[5] == ["123-45-6789"]


def test_ibans_end_where_their_country_says(documents):
    # Published example numbers in made-up sentences.
    german, british, french = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606"
    texts = {
        1: f"{german} Please pay",
        2: f"{german} EUR 500",
        3: f"{german} {british} {french} 7 A",
        4: f"SE24 {german} AB12 {british}",
        5: f"{german}1 {german[:-1]} X{german} {german}x",
    }
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect()}
    ibans = {i: [texts[i][s.start : s.end] for s in spans if s.kind == "iban"] for i, spans in found.items()}
    assert ibans == {1: [german], 2: [german], 3: [german, british, french], 4: [german, british], 5: []}


def test_context_words_raise_the_score(documents):
    rows = personal_data.find_personal_data(documents({1: "call +1 826 555 4081", 2: "or +1 826 555 4081"})).collect()
    near, far = (r.spans[0].score for r in sorted(rows))
    assert near > far


def test_context_holds_for_a_whole_list(documents):
    # Invented numbers.
    numbers = [f"{n}-45-6789" for n in range(101, 140)]
    texts = {
        1: "social security numbers: " + ", ".join(numbers),
        2: "ssn 123-45-6789; 234-56-7890 and 345-67-8901 but order 123-45-6788, 123-45-6787",
        3: "123-45-6789, 234-56-7890, ssn 345-67-8901",
        4: "ssn 123-45-6789" + " " * 60 + "234-56-7890",
    }
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(texts)).collect()}
    ssns = {i: [texts[i][s.start : s.end] for s in spans if s.kind == "ssn"] for i, spans in found.items()}
    assert ssns == {1: numbers, 2: ["123-45-6789", "234-56-7890", "345-67-8901"], 3: ["345-67-8901"], 4: ["123-45-6789"]}


def test_personal_data_query_on_whole_tables(spark, tables):
    texts = dict(queries.table(spark, tables, "documents").select("doc_id", "text").collect())
    for row in queries.personal_data_spans(spark, tables).collect():
        expected = plain.personal_data(texts[row.doc_id])
        assert row.base_sha256 == plain.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in expected))
        assert row.n_email == sum(k == "email" for k, _, _ in expected)


def test_shared_lines_stay_in_the_first_document_only(documents):
    texts = {
        5: "Shared Line One\nown line of five\n\n\t shared line one ",
        2: "SHARED LINE ONE\nshort\n\x0bshared line one\r",
        9: "short\nÉtat de la Ligne\n",
        3: "état de la ligne\nÉtat De La ligne\nshort",
        4: None,
        6: "",
    }
    kept = line_dedup.drop_shared_lines(documents(texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in kept.collect()}
    assert found == plain.kept_lines(texts)


def test_lines_of_fewer_documents_than_the_threshold_stay(documents):
    texts = {1: "held by three\nheld by two..", 2: "held by three\nheld by three\nheld by two..", 3: "Held By Three"}
    table = documents(texts).withColumn("n_lines", F.lit("old")).withColumn("holders", F.lit(0))
    found = {r.doc_id: (r.text, r.n_lines) for r in line_dedup.drop_shared_lines(table, min_documents=3).collect()}
    assert found == {1: (texts[1], 2), 2: ("held by two..", 3), 3: ("", 1)}
    assert line_dedup.drop_shared_lines(table, min_documents=4).where("n_dropped > 0").count() == 0


def test_common_and_rare_shared_lines_are_found_alike(documents, monkeypatch):
    texts = {n: f"a line that all hold\na line of pair {n // 2}\na line of its own {n}" for n in range(40)}
    for common in (1, 10, 10_000):  # no key, the one that all hold, every key
        monkeypatch.setattr(line_dedup, "COMMON_KEYS", common)
        found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(documents(texts)).collect()}
        assert found == plain.kept_lines(texts)


def test_shared_lines_query_on_whole_tables(spark, tables):
    texts = dict(queries.table(spark, tables, "documents").select("doc_id", "text").collect())
    expected = {i: (n, d, plain.sha256(t)) for i, (n, d, t) in plain.kept_lines(texts).items()}
    found = queries.drop_shared_lines(spark, tables).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected


@pytest.fixture(scope="module")
def definition() -> str:
    return bpe.read_definition()


def test_encoding_equals_the_library(definition):
    library, draw = Tokenizer.from_str(definition), random.Random(5)
    parts = [" ", "  ", "\n", "the", "ing", "-", "--", "=", "é", "日本", "12", "'s", "\t", "\x85", "<|endoftext|>", "😀", "A"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(800)]
    texts += ["a" * 5_000, "-" * 4_097, "the" * 3_000, "x " * 70_000, " " * 3_000, "é" * 3_000, "\n" * 2_000 + "a"]
    for text in texts:
        ids, decoded = bpe.round_trip(text, definition)
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == expected
        assert decoded == text


def test_long_pieces_stream_with_bounded_lookahead(definition):
    merges = bpe.transducer(definition).merges
    draw = random.Random(2)
    for letters in ("ab", "etaoinshr", "=-"):
        data = "".join(draw.choices(letters, k=6 * merges.lookahead)).encode()
        assert list(merges.stream(data)) == merges.merge(data)


def test_encoding_query_round_trips(spark, tables):
    texts = queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), plain.sha256(np.array(ids, dtype="<u4").tobytes()), plain.sha256(text or "")))
    assert want and sorted(map(tuple, queries.encode_documents(spark, tables).collect())) == sorted(want)
    ids = bpe.token_ids(queries.table(spark, tables, "documents")).select("doc_id", F.sha2("ids", 256))
    assert sorted(map(tuple, ids.collect())) == sorted((row[0], row[2]) for row in want)


def test_byte_planes_round_trip_and_random_access():
    ids = np.random.default_rng(1).integers(0, 2**32, 3 * token_files.BLOCK_IDS + 17, dtype=np.uint64).astype("<u4")
    frames, planes = token_files.pack_ids(ids)
    for start, count in ((0, len(ids)), (5, 9), (token_files.BLOCK_IDS - 2, 4), (len(ids) - 1, 1), (7, 0)):
        assert (token_files.unpack_ids(frames, planes, start, count) == ids[start : start + count]).all()


def test_token_files_hold_every_document_in_order(spark, tables, definition):
    library, start = Tokenizer.from_str(definition), 0
    found = queries.token_files_round_trip(spark, tables).orderBy("doc_id").collect()
    texts = queries.table(spark, tables, "documents").orderBy("doc_id").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for row, (doc_id, text) in zip(found, texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_texts_are_encoded_alike_together_and_alone(definition):
    library, special = Tokenizer.from_str(definition), token_files.encoder(definition).special
    texts = [
        "Plain words, and marks. And words again", "", None, " led by a space", "ended by one ", "two  spaces", "tab \t x", "a\nb c",
        "line \nbreak", "no\u00a0break space", "wide \u3000 space", "unit\x1f sep", "\x85 next", "x" * 300 + " y", "Ünï çödé 漢字 😀 it's",
        f"in {special[0]} side" if special else "none", "vertical \x0b tab", "z \u200b z", "\ufeff bom", "Ġ Ġa  Ġ",
    ]
    texts += [f"{a} {b}{c}" for a in ("a", "\u2028", "1") for b in ("é", "\u2003", "'s") for c in ("", " ", "!")]
    found = token_files.encoder(definition).encode_all(pa.array(texts))
    for text, code in zip(texts, found, strict=True):
        assert np.frombuffer(code, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_empty_tables(documents, definition):
    empty = documents({1: "x"}).where("false")
    assert personal_data.find_personal_data(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert bpe.encode_documents(empty, definition).count() == 0
    assert bpe.token_ids(empty, definition).count() == 0
