"""Byte-level BPE encoding and decoding with a finite-state transducer, and compressed token files.

In DataFrames, a text's ids are one binary value of little-endian unsigned 32-bit integers.
"""

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from tallyhouse.llm.common import get_bytes_and_offsets, iter_text_slices
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.storage import Folder

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cache limits per Python worker. Eviction costs time but never changes a result.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_ARCS = 300_000


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its ids and decoded text."""
    ranks_path = (
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(documents, ranks_path, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning each document's offset and checksum."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_scratch_path(spark, "tokens")
    write_token_files(documents, folder, tokenizer_path, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range of ``ids`` between consecutive ``offsets`` into one binary value."""
    byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCachingEncoder:
    """Batch encoder that caches ids per word and calls the tokenizer only on cache misses.

    Under ``SPLIT_PATTERN`` a pre-token always ends at the end of a word and includes the space
    before it; a newline before a word is its own pre-token. Splitting a text at those boundaries
    does not change its ids. Positions that are ambiguous from a byte or two are not split.
    """

    _IN_WORD = np.array([bytes([byte]).isalnum() for byte in range(256)])
    _ENDS_WORD = ~_IN_WORD & (np.arange(256) < 0x80)
    # These UTF-8 lead bytes never start a whitespace character.
    _STARTS_WORD = _IN_WORD | np.isin(
        np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    )

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], list[bytes]],
        cut_at_words: bool = True,
        special_tokens: Sequence[str] = (),
    ):
        self._encode = encode_fn
        self._cut_at_words = cut_at_words
        self._special = [
            re.compile(re.escape(token.encode())) for token in special_tokens
        ]
        self._known: dict[bytes, bytes] = {}

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets at which UTF-8 text can be split safely.

        Offsets inside or adjacent to a special token are excluded.
        """
        is_split = np.zeros(len(data) + 1, bool)
        if self._cut_at_words:
            delim_pos = np.flatnonzero(self._ENDS_WORD.take(data[1:-1])) + 1
            delims = data[delim_pos]
            before_word = self._STARTS_WORD[data[delim_pos + 1]]
            is_newline = before_word & (delims == ord("\n"))
            is_space = before_word & (delims == ord(" "))
            is_split[
                delim_pos[is_space | is_newline | self._IN_WORD[data[delim_pos - 1]]]
            ] = True
            is_split[delim_pos[is_newline] + 1] = True
        for pattern in self._special:
            for match in pattern.finditer(data.tobytes()):
                is_split[max(match.start() - 1, 0) : match.end() + 1] = False
        return is_split

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split = self.safe_cuts(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(splits) - 1, buffers
        ).dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        misses = np.flatnonzero(np.equal(encoded, None))
        new_ids = self._encode(unique_words[misses].tolist())
        encoded[misses] = np.fromiter(new_ids, object, len(new_ids))
        self._known.update(
            pair for pair in zip(unique_words[misses], new_ids) if len(pair[0]) <= 64
        )
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self._known) > MAX_CACHED_WORDS:
            while len(self._known) > MAX_CACHED_WORDS * 3 // 4:
                self._known.popitem()

        ids, bounds = get_bytes_and_offsets(
            pa.array(encoded, pa.binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            bounds[np.searchsorted(splits, offsets)].astype(np.int64)
            // TOKEN_ID_DTYPE.itemsize,
        )


# ---------------------------------------------------------------------------------------------
# Byte-level BPE as a finite-state transducer
# ---------------------------------------------------------------------------------------------


def encode_texts(
    docs: DataFrame, ranks_path: str, decode_again: bool = False
) -> DataFrame:
    """Encode each ``text`` in full, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``ranks_path`` is a tiktoken rank file that must be readable from every executor; there are no
    special tokens. With ``decode_again``, the ids are decoded in the same pass into a ``decoded``
    column. A null text is treated as empty and produces no ids. Each input row produces one output
    row, including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty
    input returns an empty DataFrame. Does not shuffle.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = _load_ranks(ranks_path)
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], max_bytes=2 << 20):
                ids, offsets = encoder.encode(texts)
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": np.diff(offsets),
                    "token_ids": _pack_token_ids(ids, offsets),
                }
                if decode_again:
                    columns["decoded"] = _decode_all(columns["token_ids"], vocabulary)
                yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, token_ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode_again else schema
    )


def decode_tokens(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """

    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode_all(
            token_ids.fill_null(b"").cast(pa.binary()), _load_ranks(ranks_path)[1]
        )

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode, "string")("token_ids").alias("text")
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Parse a tiktoken rank file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def forget_encoder() -> None:
    """Release this worker's cached encoder, which holds about 150 MB after encoding a corpus."""
    _load_ranks.cache_clear()


@lru_cache(maxsize=1)
def _load_ranks(path: str) -> tuple[WordCachingEncoder, pa.Array]:
    """Load this worker's encoder, whose caches grow with use, and the id-to-bytes vocabulary."""
    ranks = read_ranks(path)
    transducer = BpeTransducer(ranks)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    vocabulary = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    return (
        WordCachingEncoder(lambda words: [transducer.encode(word) for word in words]),
        vocabulary,
    )


class BpeTransducer:
    """BPE encoder that reads byte by byte and emits each token once no later byte can change it.

    A state is the bytes read since the last emitted token. For any continuation of the text, the
    token that covers the next byte must start where the remainder of the state is a prefix of some
    token. The bytes before a token boundary merge independently of what follows, so each candidate
    start implies one tokenization of the bytes before it. The common prefix of these tokenizations
    cannot change, so the arc emits it. This is the subset construction with delayed output
    (Mohri, "Finite-state transducers in language and speech processing", 1997), and the lookahead
    depends on the vocabulary, not on the text. Arcs are built lazily.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._packed = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._lengths = {packed: len(token) for token, packed in self._packed.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        # This regex engine has the same Unicode tables as tiktoken; the regex module's are newer.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._arcs: dict[bytes, tuple[bytes, bytes]] = {}
        self._finals: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Return a text's packed ids. As in tiktoken, in-vocabulary pre-tokens skip merging."""
        output = []
        for match, _ in self._split(text.decode(errors="replace")):
            pretoken = match.encode()
            if packed_id := self._packed.get(pretoken):
                output.append(packed_id)
                continue
            state, arcs = b"", self._arcs
            for pos in range(len(pretoken)):
                pending = state + pretoken[pos : pos + 1]
                emitted, state = arcs.get(pending) or self.arc(pending)
                output.append(emitted)
            output.append(self.final_output(state))
        return b"".join(output)

    def arc(self, pending: bytes) -> tuple[bytes, bytes]:
        """Return the packed ids to emit and the next state, given a state plus one input byte."""
        if len(self._arcs) >= MAX_CACHED_ARCS:
            self._arcs.clear()
            self._finals.clear()
        common_prefix = (
            b"" if pending in self._beginnings else self.final_output(pending)
        )
        for start in range(1, len(pending)):
            if common_prefix and pending[start:] in self._beginnings:
                candidate = self.final_output(pending[:start])
                while not candidate.startswith(common_prefix):
                    common_prefix = common_prefix[:-4]
        consumed = sum(
            self._lengths[common_prefix[i : i + 4]]
            for i in range(0, len(common_prefix), 4)
        )
        arc = self._arcs[pending] = common_prefix, pending[consumed:]
        return arc

    def final_output(self, state: bytes) -> bytes:
        """Return the packed ids for ``state`` if the pre-token ends there.

        Merges are applied lowest rank first, with ties going to the leftmost pair.
        """
        if (cached := self._finals.get(state)) is not None:
            return cached
        get_rank, no_merge = self._ranks.get, 1 << 32
        parts = [state[pos : pos + 1] for pos in range(len(state))]
        ranks = [
            get_rank(state[pos : pos + 2], no_merge) for pos in range(len(state) - 1)
        ]
        while ranks and (min_rank := min(ranks)) < no_merge:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], no_merge)
            if pos < len(ranks):
                ranks[pos] = get_rank(parts[pos] + parts[pos + 1], no_merge)
        output = self._finals[state] = b"".join([self._packed[part] for part in parts])
        return output


def _build_utf8_transitions() -> list[list[int | None]]:
    """Build the UTF-8 DFA transition table. None is invalid; state 0 is a character boundary."""
    # Well-formed byte sequences per the Unicode standard: state, first byte, last byte, next state.
    ranges = [
        (0, 0x00, 0x7F, 0),
        (0, 0xC2, 0xDF, 1),
        (0, 0xE0, 0xE0, 4),
        (0, 0xE1, 0xEC, 2),
        (0, 0xED, 0xED, 5),
        (0, 0xEE, 0xEF, 2),
        (0, 0xF0, 0xF0, 6),
        (0, 0xF1, 0xF3, 3),
        (0, 0xF4, 0xF4, 7),
        (1, 0x80, 0xBF, 0),
        (2, 0x80, 0xBF, 1),
        (3, 0x80, 0xBF, 2),
        (4, 0xA0, 0xBF, 1),
        (5, 0x80, 0x9F, 1),
        (6, 0x90, 0xBF, 2),
        (7, 0x80, 0x8F, 2),
    ]
    table: list[list[int | None]] = [[None] * 256 for _ in range(8)]
    for state, first, last, next_state in ranges:
        table[state][first : last + 1] = [next_state] * (last + 1 - first)
    return table


class StreamDecoder:
    """Incremental token decoder that buffers the bytes of an incomplete UTF-8 character."""

    _TRANSITIONS = _build_utf8_transitions()

    def __init__(self, vocabulary: pa.Array):
        self._vocabulary = vocabulary
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode ``ids`` and return the characters they complete."""
        tokens = self._vocabulary.take(np.asarray(ids, TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data = self._held + get_bytes_and_offsets(tokens)[0].tobytes()
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        state, char_start = 0, len(data)
        for pos in range(max(len(data) - 3, 0), len(data)):
            next_state = self._TRANSITIONS[state][data[pos]]
            if state == 0 or next_state is None:
                next_state = self._TRANSITIONS[0][data[pos]] or 0
                char_start = pos
            state = next_state
        complete_len = char_start if state else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset for reuse. An incomplete character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _decode_all(
    token_ids: pa.Array, vocabulary: pa.Array, chunk_size: int = 8192
) -> pa.Array:
    data, offsets = get_bytes_and_offsets(token_ids)
    decoder, texts = StreamDecoder(vocabulary), []
    for ids in np.split(
        data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize
    )[:-1]:
        parts = [
            decoder.feed(ids[i : i + chunk_size])
            for i in range(0, len(ids), chunk_size)
        ]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())


# ---------------------------------------------------------------------------------------------
# Token files of patched frame-of-reference blocks (Zukowski, Héman, Nes and Boncz, "Super-scalar
# RAM-CPU cache compression", ICDE 2006)
#
# File layout: the blocks, their byte offsets (plus the end offset of the last), the document ids,
# the cumulative token count at the end of each document, and a trailer. The three arrays are int64.
# Block layout: a header, the low ``width`` bits of each id's delta from the block minimum, the
# positions of the outliers that need more bits, and their high bits in ``patch_bytes`` bytes each.
# ---------------------------------------------------------------------------------------------

IDS_PER_BLOCK = 128
WIDTH_PERCENTILE = 90
MAGIC = b"PFORIDS1"
READ_CHUNK_SIZE = 1 << 20
_HEADER_DTYPE = np.dtype(
    [
        ("base", TOKEN_ID_DTYPE),
        ("width", "u1"),
        ("n_patches", "u1"),
        ("patch_bytes", "u1"),
    ]
)
# Block count, document count, count of leading documents with a null id, and the magic bytes.
_TRAILER_FORMAT = "<3q8s"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Encode each ``text`` in full, append ``end_id``, and write the ids ordered by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` library file that must be readable from every executor.
    Each task streams one range partition to a uniquely named file. Only files from successful
    tasks are listed in ``<folder>/manifest``, which Spark commits last and which must not already
    exist, so failed or retried tasks cannot corrupt the dataset.

    A null text is treated as empty and stored as just ``end_id``. Rows with a null ``doc_id`` sort
    first, and rows with a duplicate ``doc_id`` are all stored, ordered by text hash. Other columns
    are ignored, and empty input writes an empty dataset.
    """
    spark = docs.sparkSession
    blocks_dir = Folder(spark, f"{folder}/blocks")
    blocks_dir.create()
    write_partition = partial(
        _write_file, folder=blocks_dir.uri, tokenizer_path=tokenizer_path, end_id=end_id
    )
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        # Including the text hash lets a skewed doc_id, such as null, span several files.
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            write_partition, "part int, file string, n_docs long, n_tokens long"
        )
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored ``doc_id``, its global ``start`` offset, ``n_tokens`` and ``token_ids``."""
    blocks_uri = Folder(spark, f"{folder}/blocks").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(blocks_uri.replace("s3a://", "s3://", 1))
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["first_token"])

    # The manifest has only one row per file, so an unpartitioned window is fine.
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest = spark.read.parquet(f"{folder}/manifest")
    return (
        manifest.select("file", token_offset.alias("first_token"))
        .repartition(max(manifest.count(), 1))
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> WordCachingEncoder:
    # Disable tokenizer threads by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_at_words = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(token.content.isascii() for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )

    def encode(texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    if not splits_at_words:
        return WordCachingEncoder(encode, cut_at_words=False)

    # A byte-level token has one character per byte, so its string length is its byte length.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_in_chunks(words: list[bytes]) -> list[bytes]:
        """Encode words, concatenating them at safe split points to amortize per-call overhead."""
        data, offsets = get_bytes_and_offsets(pa.array(words, pa.binary()))
        joined = data.tobytes()
        is_boundary = ~encoder.safe_cuts(data)[offsets]
        is_boundary[::100] = True
        chunks = [
            joined[start:stop]
            for start, stop in pairwise(offsets[is_boundary].tolist())
        ]
        ids = np.frombuffer(b"".join(encode(chunks)), TOKEN_ID_DTYPE)
        bounds = np.searchsorted(np.r_[0, np.cumsum(token_lengths[ids])], offsets)
        return _pack_token_ids(ids, bounds).to_numpy(zero_copy_only=False).tolist()

    encoder = WordCachingEncoder(
        encode_in_chunks, special_tokens=[token.content for token in added_tokens]
    )
    return encoder


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _load_tokenizer(tokenizer_path)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid4().hex}.pfor"
    filesystem, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    doc_ids = []
    lengths = []
    block_sizes = [[0]]
    pending_ids = np.empty(0, TOKEN_ID_DTYPE)
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
        for batch in chain([first_batch], batches):
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for _, texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(texts)
                lengths.append(np.diff(offsets) + 1)
                ids = np.concatenate([pending_ids, np.insert(ids, offsets[1:], end_id)])
                full_blocks, pending_ids = np.split(
                    ids, [len(ids) // IDS_PER_BLOCK * IDS_PER_BLOCK]
                )
                data, sizes = pack_blocks(full_blocks)
                sink.write(data.tobytes())
                block_sizes.append(sizes)
        data, sizes = pack_blocks(pending_ids)
        sink.write(data.tobytes())

        block_starts = np.concatenate([*block_sizes, sizes]).cumsum()
        doc_ends = np.hstack(lengths).cumsum()
        all_doc_ids = pa.concat_arrays(doc_ids)
        for index_array in (
            block_starts,
            all_doc_ids.fill_null(0).to_numpy(),
            doc_ends,
        ):
            sink.write(index_array.astype("<i8").tobytes())
        sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                len(block_starts) - 1,
                len(all_doc_ids),
                all_doc_ids.null_count,
                MAGIC,
            )
        )
    yield pa.record_batch(
        {
            "part": np.int32([partition_id]),
            "file": [file_name],
            "n_docs": [len(all_doc_ids)],
            "n_tokens": doc_ends[-1:],
        }
    )


class TokenFile:
    """Random-access reader for the ids in an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = (
            source.read_at(struct.calcsize(_TRAILER_FORMAT), trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, n_null, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_bytes = 8 * (n_blocks + 1 + 2 * n_docs)
        index = np.frombuffer(
            source.read_at(index_bytes, trailer_offset - index_bytes), "<i8"
        )
        self._block_starts, doc_ids, doc_ends = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null)
        self.offsets = np.r_[0, doc_ends]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, fetching only the blocks that contain them."""
        first_block = start // IDS_PER_BLOCK
        bounds = self._block_starts[first_block : -(-stop // IDS_PER_BLOCK) + 1]
        data = self._source.read_at(int(bounds[-1] - bounds[0]), int(bounds[0]))
        ids = unpack_blocks(np.frombuffer(data, np.uint8), bounds[:-1] - bounds[0])
        return ids[
            start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK
        ]

    def documents(self, first_token: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of about ``READ_CHUNK_SIZE`` ids."""
        batch_starts = np.flatnonzero(
            np.diff(self.offsets[:-1] // READ_CHUNK_SIZE, prepend=-1)
        )
        for start_doc, stop_doc in zip(
            batch_starts, [*batch_starts[1:], len(self.doc_ids)]
        ):
            offsets = self.offsets[start_doc : stop_doc + 1]
            ids = self.read(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:stop_doc],
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": _pack_token_ids(ids, offsets - offsets[0]),
                }
            )


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress ``ids`` into PFOR blocks, padding the last. Return the bytes and block sizes."""
    padding = np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK)
    blocks = (
        np.concatenate([ids, padding])
        .astype(TOKEN_ID_DTYPE, copy=False)
        .reshape(-1, IDS_PER_BLOCK)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    sorted_ids = np.sort(blocks, axis=1)
    headers["base"] = sorted_ids[:, 0]
    deltas = blocks - sorted_ids[:, :1]
    # The exponent that frexp returns for an integer is its bit length.
    percentile_ids = sorted_ids[:, IDS_PER_BLOCK * WIDTH_PERCENTILE // 100]
    widths = headers["width"] = np.frexp(percentile_ids - sorted_ids[:, 0])[1]
    headers["patch_bytes"] = (
        np.frexp(sorted_ids[:, -1] - sorted_ids[:, 0])[1] - widths + 7
    ) // 8
    overflow = deltas >> widths[:, None].astype(TOKEN_ID_DTYPE)
    block_idx, positions = np.divmod(np.flatnonzero(overflow > 0), IDS_PER_BLOCK)
    headers["n_patches"] = n_patches = np.bincount(block_idx, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + widths * IDS_PER_BLOCK // 8
        + n_patches * (1 + headers["patch_bytes"])
    )
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    data[(starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()] = headers.view(
        np.uint8
    )
    for width in np.unique(widths[widths > 0]):
        same_width = np.flatnonzero(widths == width)
        bits = np.unpackbits(
            deltas[same_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width].ravel(), bitorder="little").reshape(
            len(same_width), -1
        )
        data[
            starts[same_width, None]
            + _HEADER_DTYPE.itemsize
            + np.arange(packed.shape[1])
        ] = packed

    _, position_offsets, patch_offsets, byte_mask = _compute_patch_layout(
        headers, starts
    )
    data[position_offsets] = positions
    data[patch_offsets[byte_mask]] = (
        overflow[block_idx, positions].view(np.uint8).reshape(-1, 4)[byte_mask]
    )
    return data, sizes


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decompress the blocks at byte offsets ``starts`` and return their ids, including padding."""
    headers = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    widths = headers["width"].astype(np.int64)
    deltas = np.zeros((len(starts), IDS_PER_BLOCK), TOKEN_ID_DTYPE)
    # An unaligned 8-byte read covers all the bits of an id that starts in its first byte.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned_words = np.ndarray(len(data), "<u8", padded, strides=1)
    for width in np.unique(widths[widths > 0]):
        same_width = np.flatnonzero(widths == width)
        first_byte, first_bit = np.divmod(np.arange(IDS_PER_BLOCK) * width, 8)
        words = unaligned_words[
            starts[same_width, None] + _HEADER_DTYPE.itemsize + first_byte
        ]
        deltas[same_width] = words >> first_bit.astype(np.uint64) & np.uint64(
            2**width - 1
        )

    block_idx, position_offsets, patch_offsets, byte_mask = _compute_patch_layout(
        headers, starts
    )
    patches = np.zeros(byte_mask.shape, np.uint8)
    patches[byte_mask] = data[patch_offsets[byte_mask]]
    deltas[block_idx, data[position_offsets]] |= patches.ravel().view(
        TOKEN_ID_DTYPE
    ) << widths[block_idx].astype(TOKEN_ID_DTYPE)
    return (deltas + headers["base"][:, None]).ravel()


def _compute_patch_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute where each outlier is stored.

    Returns its block index, the byte offset of its position entry, the offsets of its four patch
    bytes, and a mask of which of those bytes are stored.
    """
    counts = headers["n_patches"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    patch_idx = np.arange(len(block_idx)) - (np.cumsum(counts) - counts)[block_idx]
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + headers["width"].astype(np.int64) * IDS_PER_BLOCK // 8
    )[block_idx]
    patch_bytes = headers["patch_bytes"][block_idx]
    patch_offsets = (section_starts + counts[block_idx] + patch_idx * patch_bytes)[
        :, None
    ] + np.arange(4)
    return (
        block_idx,
        section_starts + patch_idx,
        patch_offsets,
        np.arange(4) < patch_bytes[:, None],
    )
