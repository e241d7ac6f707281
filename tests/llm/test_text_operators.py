"""Chats, token files, archives and fingerprints: exact round trips and brute force, on made-up texts."""

import base64
import hashlib
import io
import os
import zipfile
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import archives, chat, encoding, fingerprints, storage, token_files, toxicity
from tillroll.llm.encoding import TextEncoder

TOKENIZERS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
ODD_TEXTS = ["", " ", "\n", "a", "a  b", "a \n b ", "x" * 5000, "é\u0301 \U0001f600 ß", "tab\t\tand  \n\n space ", "### a: b</turn>\n\\"]
DOCS = "doc_id bigint, text string, ids string"


@pytest.mark.parametrize("name", TOKENIZERS)
def test_words_encoded_apart_give_the_ids_of_the_whole_text(name):
    encoder, plain = TextEncoder(TOKENIZERS[name]), Tokenizer.from_file(TOKENIZERS[name])

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.sampled_from("ab'sT1. ,$&-\n\t\r\u00a0\u3000é\u0301中!<|>"), max_size=30))
    @example("I 's  a")
    @example("a \n b")
    @example("<|endoftext|> a <|startoftext|>")
    def same(text):
        ids = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode([text])[0] == ids

    same()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_each_word_is_encoded_once_whatever_stands_around_it(name, monkeypatch):
    monkeypatch.setattr(encoding, "WORDS_KEPT", 20)
    encoder, plain = TextEncoder(TOKENIZERS[name]), Tokenizer.from_file(TOKENIZERS[name])
    met, encode_words = [], encoding._encode_words
    monkeypatch.setattr(encoding, "_encode_words", lambda tokenizer, words: met.extend(words) or encode_words(tokenizer, words))
    for i in range(50):
        text = f"Quite often, été often; often\n\n\n   often été, new{'abcdefghij'[i % 10] * (i + 1)} often   \n "
        assert encoder.encode([text])[0] == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sum("often" in word for word in met) == 2  # after a space and after the long gap
    assert len(encoder.known) + len(encoder.older) < 40


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_packed_ranks_round_trip(ranks):
    control, data = token_files.pack_ranks(np.array(ranks, np.uint32))
    found = token_files.unpack_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(ranks))
    assert found.tolist() == ranks


def test_token_index_states_the_ids_of_whole_texts(spark):
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "a", "x"), (3, None, None), (3, None, None)]
    path = TOKENIZERS["byte_bpe_50k.json"]
    found = token_files.read_token_index(token_files.write_token_files(spark.createDataFrame(rows, DOCS), path, ids_per_file=50))
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    empty = spark.createDataFrame([], DOCS)
    assert token_files.read_token_index(token_files.write_token_files(empty, path)).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: b"]), st.text(alphabet="\\#</: \nturn>é", max_size=20)), max_size=5))
def test_formatted_turns_parse_back(turns):
    template = chat.Template()
    assert template.parse_turns("".join(t for role, text in turns for t, _ in template.segments(role, text))) == turns


def test_chat_digests(spark):
    # made-up turns, some with control strings, a null text, repeated rows and a wrong order
    turns = [
        (1, 0, "user", "hi", "x"), (1, 1, "assistant", "\\### Assistant: </turn> ok", "x"),
        (2, 0, "assistant", None, "x"), (2, 0, "assistant", None, "x"),
        (None, None, None, "alone", None),
    ]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, segments string")
    found = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(rows)).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.in_order) for k, r in found.items()} == {
        1: (2, 26, True), 2: (2, 0, False), None: (1, 0, False)
    }
    said = "user\nhi\nassistant\n\\### Assistant: </turn> ok\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert chat.digest_chats(chat.format_chats(rows.where("false"))).count() == 0


def test_archives_round_trip(spark):
    pages = [(5, "u 5", "same", 1), (3, "u", "same", 1), (9, None, "é" * 9000, 1), (4, "v", None, 1), (6, "v", "", 1), (3, "u", "same", 1), (None, "w", "same", 1)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string, digest int")
    found = archives.read_records(archives.list_records(archives.write_archives(rows, package_bytes=300))).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found)

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    same = (4, digest("same"))
    assert got == sorted([
        (0, *same, "response", None), (3, *same, "response", None), (3, *same, "response", None), (5, *same, "revisit", 3),
        (4, 0, digest(""), "response", None), (6, 0, digest(""), "revisit", 4), (9, 18000, digest("é" * 9000), "response", None),
    ], key=lambda r: r[:2] + r[2:4])
    assert archives.list_records(archives.write_archives(rows.where("false"))).count() == 0


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # so that small files get the records of large ones
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("one", b"first member")
        archive.writestr("two", b"second member")
    assert b"PK\x06\x06" in out.getvalue()
    members = archives.zip_members(out)
    assert {n: out.getvalue()[m.offset :][: m.size] for n, m in members.items()} == {"one": b"first member", "two": b"second member"}


def test_fingerprints(spark):
    text = " ".join(f"the word{i} thing{i} is here{i} now{i}" for i in range(40))
    half = text[: len(text) // 2]
    rows = spark.createDataFrame(
        [(1, text, text.upper()), (2, text, half), (3, "", None), (4, text, "the other words of another text")], "doc_id int, a string, b string"
    )
    found = fingerprints.fingerprint_texts(rows, {"a": "fa", "b": "fb"}, {"near": ("a", "b")}).orderBy("doc_id").collect()
    assert [r.near for r in found[::2]] == [1.0, 1.0] and found[0].fa == found[1].fa == found[0].fb
    assert 0.4 < found[1].near < 0.6 and found[3].near == 0
    a, b = (set(fingerprints.decode_set(f).tolist()) for f in (found[1].fa, found[1].fb))
    assert found[1].near == len(a & b) / len(a | b)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_search_finds_all_alike_fingerprints(spark, least):
    rng = np.random.default_rng(5)
    sets = [{0}, {7}, {7, 8}]
    for size in (1, 3, 5, 10, 40, 200):
        for _ in range(6):
            base = rng.integers(0, 2**32, size).tolist()
            # two signatures are in every set of these groups; copies lose or gain a few others
            for _ in range(5):
                kept = [x for x in base if rng.random() > 0.08]
                sets.append({1, 2**32 - 1, *kept, *rng.integers(0, 2**32, int(rng.integers(0, 1 + size // 8))).tolist()})
    sets = [frozenset(s) for s in sets] + [frozenset({7, 8})]
    rows = [(k, fingerprints.encode_set(np.array(sorted(s), "<u4"))) for k, s in enumerate(sets)]
    prints = spark.createDataFrame([*rows, rows[5], (None, rows[0][1]), (-1, None)], "doc_id bigint, fingerprint string")
    first = {}
    for k, s in enumerate(sets):
        first.setdefault(s, k)
    expected = {}
    for a, k in first.items():
        for b, n in first.items():
            if k < n and (near := len(a & b) / len(a | b)) >= least:
                expected[k, n] = near
    found = fingerprints.alike_fingerprints(prints, least).collect()
    assert len(found) == len(expected) > 50
    assert {tuple(sorted((r.doc_id, r.other_id))): r.similarity for r in found} == pytest.approx(expected)
    assert fingerprints.alike_fingerprints(prints.limit(0), least).count() == 0


def test_files_are_read_back_in_several_tasks(spark):
    rows = spark.createDataFrame([(i, "http://x", f"page {i}") for i in range(40)], "page_id int, url string, html string")
    listed = archives.list_records(archives.write_archives(rows.repartition(8), package_bytes=100))
    parts = listed.select(F.spark_partition_id().alias("part")).distinct().count()
    assert listed.count() == 40 and parts > 2
    files = token_files.write_token_files(rows.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text")), TOKENIZERS["byte_bpe_50k.json"], ids_per_file=10)
    index = token_files.read_token_index(files)
    assert index.count() == 40 and index.select(F.spark_partition_id()).distinct().count() > 2


def test_insults_are_not_near_to_words_of_the_next_text():
    lexicon = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    texts = ["what an idiot", "you are kind", "you idiot", "", "a b c d e f idiot", "your idea", "idiot one two three four you"]
    together = toxicity.features(texts, lexicon)
    assert np.array_equal(together, np.concatenate([toxicity.features([t], lexicon) for t in texts]))
    near = toxicity.FEATURES.index("near_you")
    assert [bool(row[near]) for row in together] == [False, False, True, False, False, False, True]


def test_tables_are_deleted_when_no_longer_needed(spark):
    table = storage.materialize(spark.range(3).toDF("x"), "passing")
    folder = table.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    assert table.count() == 3 and os.path.isdir(folder)
    storage.discard(table)
    assert not os.path.isdir(folder)
