"""Tests for byte-level BPE: parity with reference tokenizers and encode/decode round trips."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbside.llm.bpe import Vocabulary, decode, encode, resolve_tokenizer_path
from curbside.llm.pretokenize import SPLIT_PATTERN
from curbside.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER, token_round_trip
from curbside.sources.snapshots import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

EDGE_CASE_TEXT = st.text("'' \n\t\x1c\x85\xa0\u3000stmdrevlaAé1٣.!😀\U00011db0")
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=6)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference.encode_ordinary


@pytest.fixture(scope="module")
def from_json() -> tuple[Vocabulary, Tokenizer]:
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    return Vocabulary.from_tokenizer_file(path), reference


@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(texts=TEXTS)
def test_tokenizer_file_encoding_matches_hugging_face(from_json, texts):
    vocab, reference = from_json
    texts = [*texts, "a<|endoftext|>"]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocab.encode(pa.array(texts)).to_pylist() == expected


def test_merges_match_tiktoken_across_pretoken_lengths(vocabulary, expected_ids):
    letters = generate_text(1, 20_000).replace(" ", "")
    lengths = [*range(1, 70), 255, 256, 257, 50_000]
    texts = [
        text[:length]
        for text in (letters, "a" * 50_000, " " * 5_000)
        for length in lengths
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_rank_ties_merge_leftmost_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids = Vocabulary.from_ranks(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[256, 97], [257], list(b"xyzx")]


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(vocabulary, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[1, unknown]]))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_dataframe_round_trip_preserves_text(spark, vocabulary, rows):
    decoded_df = decode(encode(make_documents_df(spark, rows), vocabulary), vocabulary)
    assert_same_rows(
        decoded_df.drop("bytes"), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decode_handles_null_ids_and_incomplete_utf8(spark, vocabulary, expected_ids):
    partial_char_id = expected_ids("\U00010ffd")[0]
    encoded_df = spark.sql(
        f"VALUES (1, NULL), (2, array({partial_char_id})) AS t(doc_id, ids)"
    )
    assert_same_rows(
        decode(encoded_df, vocabulary).drop("bytes"), [(1, ""), (2, "\ufffd")]
    )


def test_sample_digests_match_tiktoken(spark, small, expected_ids):
    def build_expected_row(doc):
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    docs = pq.read_table(table_path(small, "documents")).to_pylist()
    assert_same_rows(token_round_trip(spark, small), map(build_expected_row, docs))
