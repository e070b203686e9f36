"""Test tokenization, packing and token files using the reference tokenizer and exact round trips."""

import io
import random
import zlib
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparison import rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tillmark.llm import queries, tokenizing
from tillmark.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tillmark.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tillmark.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tillmark.llm.tokenizing import Encoder, get_tokenizer_path

BYTES = queries.SEQUENCE_TOKENIZER
WORDS = queries.EXPORT_TOKENIZER
FRAGMENTS = [*"ab1 .,\n\t'sZ", "é", "́", " ", " ", "Σ", " zoo", "<|endoftext|>"]


def reference_token_ids(
    name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), end_id=7)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert encode_to_lists(encoder, texts) == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_splitting_at_every_safe_boundary_preserves_token_ids(name, monkeypatch):
    for setting, value in {
        "_BYTES_PER_CALL": 4,
        "_PART_LENGTH": 2,
        "_SEAM_PLACES": 2,
    }.items():
        monkeypatch.setattr(tokenizing, setting, value)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), end_id=7)
    multilingual_fragments = [
        *FRAGMENTS,
        *"你好的。，のがЖжİ\u0958\u1100\u1161\u11a8\u3099\U0001f34e\u3000",
    ]

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(st.sampled_from(multilingual_fragments), min_size=6, max_size=40).map(
            "".join
        )
        | st.text()
    )
    def assert_matches_tokenizer(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_to_lists(encoder, [text]) == [[*expected, 7]]

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize(
    "alphabet", ["的一是不了人我在有他这中", "абвгдеЖЗ  "], ids=["han", "cyrillic"]
)
def test_long_non_latin_text_is_tokenized_in_chunks(name, alphabet, monkeypatch):
    text = "".join(random.Random(0).choices(alphabet, k=100_000))
    sizes = []
    encoder = Encoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str(), end_id=7)
    encode_each = encoder._encode_each

    def encode_each_spy(texts):
        sizes.append(sum(map(len, texts)))
        return encode_each(texts)

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    assert (
        encode_to_lists(encoder, [text]) == reference_token_ids(name, [text], 7)
        and max(sizes) < 10_000
    )


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(200)
    assert encode_to_lists(Encoder(tokenizer.to_str(), 0), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


def test_best_fit_selects_tightest_bin_and_closes_fullest():
    packer = BestFitPacker(capacity=10, open_bins=2)
    placements = [packer.place(length) for length in (5, 7, 2, 6, 1, 3, 10, 5)]
    # Placing length 6 closes bin 1 with one free slot, so length 1 must go in bin 2.
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
        (2, 6),
        (2, 7),
        (3, 0),
        (0, 5),
    ]
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(11)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_best_fit_matches_list_based_reference(lengths, open_bins):
    packer, free_capacities = BestFitPacker(20, open_bins), []
    for length in lengths:
        available = min(
            (free for free in free_capacities if free >= length), default=20
        )
        if available < 20 or len(free_capacities) == open_bins:
            free_capacities.remove(
                available if available < 20 else min(free_capacities)
            )
        free_capacities += [available - length] if available > length else []
        assert packer.place(length)[1] == 20 - available


def test_pieces_cover_each_document_and_fill_sequences_without_gaps(spark):
    capacity = 64
    texts = [
        *make_edge_case_rows(),
        *((100 + n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(BYTES), capacity
    )
    packed_df = pack_pieces(pieces, capacity, open_bins=8, shard_pieces=500).cache()
    expected = []
    for (doc_id, _), ids in zip(
        texts, reference_token_ids(BYTES, [text for _, text in texts], 0)
    ):
        boundaries = [0, *range(len(ids), 0, -capacity)[::-1]]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [
            (doc_id, n, a, b - a, ids_to_bytes(ids[a:b])) for n, (a, b) in spans
        ]
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids") == sort_rows(
        expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert len(sequences[sequence_id]) == 4 * offset <= 4 * capacity - len(ids)
        sequences[sequence_id] += ids
    assert dict(rows(assemble_sequences(packed_df), "sequence_id", "ids")) == sequences


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [min(2048, ceil(rng.lognormvariate(6.3, 0.8))) for _ in range(6000)]
    schema = "doc_id long, piece int, length long, offset string"
    pieces = documents(
        spark, [(n, 0, size, "old") for n, size in enumerate(lengths)], schema
    )
    baseline, repartitioned = (
        rows(
            pack_pieces(df, shard_pieces=3000), "doc_id", "sequence_id", "offset", "row"
        )
        for df in (pieces, pieces.repartition(5))
    )
    assert (
        baseline == repartitioned
        and len({row[1] for row in baseline}) < 1.005 * sum(lengths) / 2048
    )


@settings(database=None, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 0.5, 0.95, 1]),
)
def test_blocks_round_trip(count, bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        0, 1 << np.where(rng.random(count) < 0.04, outlier_bits, bits)
    )
    decoded = decode_blocks(*encode_blocks(values, percentile))
    assert (
        decoded[:count].tolist() == values.tolist() and len(decoded) % BLOCK_SIZE == 0
    )


def test_block_bit_width_ignores_outliers():
    values = 1000 + np.arange(BLOCK_SIZE) % 8
    values[5] = 1000 + (300 << 3) + 5
    data, _ = encode_blocks(values)
    assert data[:7].tobytes() == (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert int.from_bytes(data[7:10].tobytes(), "little") == 0o76543210
    assert data[7 + 48 :].tobytes() == bytes([5]) + (300).to_bytes(2, "little")


def test_token_file_supports_range_reads_and_rejects_truncated_input():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000).astype("<u4")
    stream = io.BytesIO()
    writer = TokenFileWriter(stream)
    writer.add(pa.array([None, 4]), ids[:100], np.array([1, 99]))
    writer.add(pa.array([9]), ids[100:], np.array([900]))
    assert writer.finish() == {"documents": 3, "tokens": 1000}
    token_file = TokenFile(stream)
    assert [entry[:2] for entry in token_file.documents()] == [
        (None, 0),
        (4, 1),
        (9, 100),
    ]
    for start, stop in [(0, 1), (127, 129), (128, 256), (500, 1000)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path):
    texts = [
        *make_edge_case_rows(),
        *((1000 - n, generate_text(300, n)) for n in range(100)),
    ]
    output_path = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, texts), output_path, get_tokenizer_path(WORDS), 1, 150_000
    )
    Path(output_path, "ids-0000000-lost.pfor").write_bytes(
        b"left behind by a lost executor"
    )
    actual = rows(
        read_token_files(spark, output_path), "start", "doc_id", "n_tokens", "ids"
    )

    expected = zip(texts, reference_token_ids(WORDS, [text for _, text in texts], 1))
    assert sort_rows(row[1:] for row in actual) == sort_rows(
        (doc_id, len(ids), ids_to_bytes(ids)) for (doc_id, _), ids in expected
    )
    assert [row[0] for row in actual] == np.cumsum([0, *(row[2] for row in actual)])[
        :-1
    ].tolist()
    assert [row[1:2] for row in actual] == sort_rows(row[1:2] for row in actual)
    assert manifest.count() > 2
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, texts), output_path, get_tokenizer_path(WORDS)
        )


def test_queries_report_checksums_and_handle_empty_input(spark, tmp_path):
    for name, texts in {"some": [(3, "Hello, world"), (2, None)], "none": []}.items():
        documents(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    empty_crc, hello_crc = (
        zlib.crc32(ids_to_bytes(ids))
        for ids in reference_token_ids(WORDS, ["", "Hello, world"], 1)
    )
    exported_df = queries.exported_tokens(spark, f"{tmp_path}/some")
    assert rows(exported_df) == [(2, 0, 1, empty_crc), (3, 1, 4, hello_crc)]
    assert rows(queries.packed_pieces(spark, f"{tmp_path}/some")) == [
        (2, 0, 0, 1, zlib.crc32(ids_to_bytes([0])), 0, 4),
        (3, 0, 0, 4, zlib.crc32(ids_to_bytes([15496, 11, 995, 0])), 0, 0),
    ]
    for query in (queries.exported_tokens, queries.packed_pieces):
        assert query(spark, f"{tmp_path}/none").collect() == []
