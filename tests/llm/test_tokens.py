import codecs
import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tests import support
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose

RANKS_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
TOKENIZER_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
FRAGMENTS = [*" \n\t\r'.,=_-0é日🙂\xa0\x85\x1c\u2003", "  ", "'s", "'ll"]
# U+088F is classified as a letter only in the newest Unicode versions.
FRAGMENTS += ["the", "a", "<|endoftext|>", "\u088f"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.fixture(scope="module")
def library():
    ranks = tokens.read_ranks(RANKS_PATH)
    return tiktoken.Encoding(
        "test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_PATH)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_encoders_match_reference_libraries(library, tokenizer, texts):
    assert encode(tokens._load_ranks(RANKS_PATH)[0], texts) == list(
        map(library.encode_ordinary, texts)
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(tokens._load_tokenizer(TOKENIZER_PATH), texts) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(merged_tokens, text):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])
    }
    reference = tiktoken.Encoding(
        "any", pat_str="[ab]+", mergeable_ranks=ranks, special_tokens={}
    )
    actual = tokens.BpeTransducer(ranks).encode(text.encode())
    assert actual == pack_token_ids(reference.encode_ordinary(text))


def test_transducer_lookahead_is_bounded_for_long_pieces():
    transducer = tokens.BpeTransducer(tokens.read_ranks(RANKS_PATH))
    for piece in (b"a" * 2000, "".join(filter(str.isalpha, prose(0, 500))).encode()):
        state, max_lookahead = b"", 0
        for byte in piece:
            _, state = transducer.arc(state + bytes([byte]))
            max_lookahead = max(max_lookahead, len(state))
        assert max_lookahead <= 32


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_streaming_decode_matches_batch_decode(chunks):
    decoder = tokens.StreamDecoder(pa.array([bytes([byte]) for byte in range(256)]))
    streamed = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert streamed == codecs.decode(b"".join(map(bytes, chunks)), errors="replace")


def test_stream_decoder_emits_each_character_once_complete():
    decoder = tokens.StreamDecoder(pa.array([bytes([byte]) for byte in range(256)]))
    assert [decoder.feed([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_rows_round_trip_through_encoding(odd_documents, library):
    encoded_df = tokens.encode_texts(odd_documents, RANKS_PATH)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, pack_token_ids(library.encode_ordinary(text)))
        for doc_id, text in texts
    ]
    assert Counter(
        (row.doc_id, row.token_ids) for row in encoded_df.collect()
    ) == Counter(expected)
    assert Counter(
        map(tuple, tokens.decode_tokens(encoded_df, RANKS_PATH).collect())
    ) == Counter(texts)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0, 0.05, 0.3]),
)
def test_block_packing_round_trips(seed, length, bit_width, outlier_rate):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2**bit_width, length, dtype=np.uint32)
    ids = np.where(
        rng.random(length) < outlier_rate,
        rng.integers(0, 2**32, length, np.uint32),
        ids,
    )
    data, block_sizes = tokens.pack_blocks(ids)
    assert (
        tokens.unpack_blocks(data, np.cumsum(block_sizes) - block_sizes)[:length] == ids
    ).all()


def test_outlier_does_not_increase_block_bit_width():
    ids = 40_000 + np.arange(128, dtype=np.uint32) % 8
    ids[5] = 2**32 - 1
    assert tokens.pack_blocks(ids)[1].tolist() == [7 + 128 * 3 // 8 + 1 + 4]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_token_files_in_order(
    spark, odd_documents, tmp_path, name
):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    tokens.write_token_files(odd_documents, str(tmp_path), tokenizer_path, end_id=2)
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "blocks" / "part-000000-lost.pfor").write_bytes(b"half a block")
    results = tokens.read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    rows = sorted(EDGE_CASE_DOCUMENTS, key=lambda row: (row[0] is not None, row[0]))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        for row in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert list(map(tuple, results)) == [
        (row[0], start, len(doc_tokens), pack_token_ids(doc_tokens))
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]

    all_tokens = [token for doc_tokens in ids for token in doc_tokens]
    manifest = spark.read.parquet(str(tmp_path / "manifest")).orderBy("part").collect()
    for entry, file_offset in zip(
        manifest, accumulate((row.n_tokens for row in manifest), initial=0)
    ):
        with pa.OSFile(str(tmp_path / "blocks" / entry.file)) as source:
            low, high = entry.n_tokens // 3, entry.n_tokens // 2 + 1
            token_slice = tokens.TokenFile(source).read(low, high)
        assert (
            token_slice.tolist() == all_tokens[file_offset + low : file_offset + high]
        )


def test_null_id_rows_are_distributed_across_files(spark, tokenizer, tmp_path):
    texts = [f"note number {n}" for n in range(400)]
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts], "doc_id long, text string"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokens.write_token_files(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=2)
    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert max(entry.n_docs for entry in manifest) < 100
    results = tokens.read_token_files(spark, str(tmp_path)).collect()
    assert sorted(row.token_ids for row in results) == sorted(
        pack_token_ids([*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for text in texts
    )


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="not a complete token file"):
        tokens.TokenFile(pa.BufferReader(b"\0" * 100))


def test_empty_input_returns_no_tokens(spark, no_documents, tmp_path):
    assert tokens.encode_texts(no_documents, RANKS_PATH).collect() == []
    tokens.write_token_files(no_documents, str(tmp_path), TOKENIZER_PATH, end_id=2)
    assert tokens.read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_document_checksums_match_reference(
    spark, small_dir, library, tokenizer
):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    encoded_rows = sorted(tokens.encoded_documents(spark, small_dir).collect())
    stored_rows = sorted(tokens.stored_document_tokens(spark, small_dir).collect())
    start = 0
    for (doc_id, text, *_), encoded_row, stored_row in zip(
        docs, encoded_rows, stored_rows, strict=True
    ):
        ids = library.encode_ordinary(text)
        hashes = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        ]
        assert tuple(encoded_row) == (doc_id, len(ids), *hashes)
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(stored_row) == (
            doc_id,
            start,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        )
        start += len(ids)
