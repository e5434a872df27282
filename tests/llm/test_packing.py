import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cloakroom.llm import tokenizing
from cloakroom.llm.differencing import balance_windows, pack_windows
from cloakroom.llm.packing import pack_documents
from cloakroom.llm.queries import packed_pieces
from cloakroom.llm.tokenizing import TextEncoder, read_tokenizer_definition
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import collect_records


def encode_token_ids(texts, tokenizer_json):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_differencing_matches_published_results():
    # For this input, greedy partitioning gives a difference of 4 and the optimal partition gives 0.
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([51] * 100, 100)) == 100


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_exactly_once_within_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


def test_window_loads_are_balanced():
    rng = random.Random(0)
    loads = [
        load
        for load, _ in balance_windows([rng.randint(1, 500) for _ in range(2_000)], 40)
    ]
    assert max(loads) - min(loads) <= 10


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    tokenizer_json = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder = TextEncoder(tokenizer_json)
    texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS]
    for batch in (texts[:3], texts[6:], texts):
        assert encoder.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == encode_token_ids(batch, tokenizer_json)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    assert encoder.encode(pa.array(texts[3:5])).to_pylist() == encode_token_ids(
        texts[3:5], tokenizer_json
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 7), "en") for doc_id in range(200)
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "ids", "sequence_id")
    sequences = collect_records(pack_documents(docs_df, capacity=100, padding_id=7))
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)

    actual = Counter()
    for sequence in sequences:
        token_ids, end_offset = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, sequence["pieces"]
        ):
            assert offset == end_offset
            end_offset += length
            actual[doc_id, start, doc_tokens, tuple(token_ids[offset:end_offset])] += 1
        assert sequence["n_tokens"] == end_offset <= 100
        assert token_ids[end_offset:] == (
            [] if end_offset.bit_count() == 1 else [7] * (100 - end_offset)
        )

    encoded_docs = [
        [*token_ids, 2]
        for token_ids in encode_token_ids(
            [text for _, text, _ in rows], read_tokenizer_definition()
        )
    ]
    assert actual == Counter(
        (row[0], start, len(token_ids), tuple(token_ids[start : start + 100]))
        for row, token_ids in zip(rows, encoded_docs)
        for start in range(0, len(token_ids), 100)
    )


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_dir):
    pieces = collect_records(packed_pieces(spark, sample_dir))
    rows = read_table(sample_dir, "documents")
    encoded_docs = encode_token_ids(
        [row["text"] for row in rows], read_tokenizer_definition()
    )
    token_ids_by_doc = {
        row["doc_id"]: np.array([*token_ids, 2], "<u4")
        for row, token_ids in zip(rows, encoded_docs)
    }
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(token_ids)
    n_tokens = sum(piece["length"] for piece in pieces)
    assert n_tokens == sum(map(len, token_ids_by_doc.values()))
    assert n_tokens > 0.97 * 4096 * len({piece["sequence_id"] for piece in pieces})


def test_empty_input_returns_no_sequences(spark):
    assert collect_records(pack_documents(documents(spark, []))) == []
