import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipewatch.llm import jobs, tokenizing
from swipewatch.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpora import (
    corpus,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(BYTE_BPE_PATH)
ENCODER = tokenizing.TextEncoder(BYTE_BPE_PATH)
FRAGMENTS = [*" \n\t\r.,'!1sé漢\xa0\x85 　\x1c", "  ", "the", "'ll", "<|endoftext|>"]


def get_token_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(encoder: tokenizing.TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert None not in lengths and max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example(["\n\n", "."])
@example(["a\n\n<|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode(ENCODER, texts) == [get_token_ids(text) for text in texts]


@pytest.mark.parametrize("path", [BYTE_BPE_PATH, WORD_BPE_PATH])
def test_encoding_matches_tokenizer_after_cache_eviction(path, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 500)
    encoder = tokenizing.TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for seed in range(6):
        text = f"{generate_text(seed // 2, 20)}. The End"
        assert encode(encoder, [text]) == [get_token_ids(text, tokenizer)]


def pack_pieces(packer: OpenWindows, sizes: list[int]) -> list[list[int]]:
    emitted_windows = [
        w for size in sizes for w in packer.place(Piece(0, size, 0, np.zeros(size)))
    ]
    return [[len(piece.ids) for piece in window] for window in emitted_windows]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = OpenWindows(capacity=10, limit=2, max_gap=10)
    assert pack_pieces(packer, [5, 7, 2]) == []
    assert pack_pieces(packer, [6]) == [[7, 2]]
    assert pack_pieces(packer, [24]) == [[10], [10], [6, 4]]


def test_packer_splits_piece_when_max_gap_is_exceeded():
    packer = OpenWindows(capacity=10, limit=1, max_gap=1)
    assert pack_pieces(packer, [6, 7, 6, 5]) == [[6, 4], [3, 6]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pieces = pack_documents(
        with_conflicting_columns(corpus(spark, build_edge_case_rows())), capacity=64
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    documents = [
        (doc_id, [*get_token_ids(text), 0])
        for doc_id, text, *_ in build_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in documents
        for pos, token in enumerate(ids)
    )
    assert sum(length < 64 - 16 for length in sequence_lengths(pieces, 64)) <= 1


@pytest.mark.parametrize(
    "documents, expected", [(3, [7, 7, 7, 9, 9, 9]), (4, [7, 7, 7, 7])]
)
def test_partial_sequences_are_merged_and_padded_unless_length_is_power_of_two(
    spark, documents, expected
):
    docs = corpus(spark, [(doc_id, "") for doc_id in range(documents)])
    pieces = pack_documents(docs, capacity=6, separator_id=7)
    (sequence,) = assemble_sequences(pieces, capacity=6, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert sequence.offsets == list(range(documents))


def test_handles_empty_corpus(spark):
    assert pack_documents(corpus(spark, [])).collect() == []


def test_job_packs_every_token_once_with_little_padding(spark, data_dir):
    tokens_by_doc = {
        d.doc_id: [*get_token_ids(d.text), 0]
        for d in jobs.read_corpus(spark, data_dir).collect()
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")[piece.start :][: piece.length]
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces, 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
