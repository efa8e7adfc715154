import os
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimdock.llm import packing
from claimdock.llm.packing import (
    PackingPolicy,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from claimdock.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpora import make_documents_df, random_text, table

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_ways(name: str) -> tuple[Encoder, Tokenizer]:
    path = tokenizer_file(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return both_ways(name)[1].encode(text or "", add_special_tokens=False).ids


_FRAGMENTS = [
    *" \t\n.,'!sStéÉİΣ1\u0301\u00a0\x1c\x85",
    "re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*_FRAGMENTS, "J\u030c", "I\u0307"]) | st.text(max_size=3))
)
def test_encoder_matches_reference_tokenizer(name, fragments):
    text = "".join(fragments)
    (token_ids,) = both_ways(name)[0].encode([text])
    assert np.frombuffer(token_ids, "<u4").tolist() == reference_token_ids(name, text)


def test_documents_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 150)
    rng = random.Random(1)
    texts = [None, "", "a " * 63, "a " * 64, "same", "same", random_text(rng, 5_000)]
    texts = dict(
        enumerate(texts + [random_text(rng, rng.randint(1, 40)) for _ in range(150)])
    )
    policy = PackingPolicy(max_tokens=64, max_documents=3)
    docs_df = make_documents_df(spark, texts, odd=True)
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file(WORD_LEVEL), 1, 64), policy
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(restored[piece.doc_id]) == 64 * piece.piece
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4").tolist()
        restored[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
    assert restored == {
        doc_id: [*reference_token_ids(WORD_LEVEL, text), 1]
        for doc_id, text in texts.items()
    }
    assert all(
        sum(row.lengths) <= 64 and len(row.doc_ids) <= 3 for row in sequences.values()
    )


def test_drops_pieces_with_nulls_and_packs_each_duplicate(spark):
    rows = [(1, 0, 6), (1, 0, 6), (2, 0, 4), (None, 0, 1), (3, None, 1), (4, 0, None)]
    pieces_df = table(spark, rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack_pieces(pieces_df, PackingPolicy(max_tokens=10))
    actual = sorted(
        packed_df.select("sequence_id", "offset", "doc_id", "verdict").collect()
    )
    assert actual == [(0, 0, 1, "extra"), (0, 6, 2, "extra"), (1, 0, 1, "extra")]


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, {}), tokenizer_file(WORD_LEVEL), 1
    )
    assert pack_pieces(pieces_df).collect() == []


@pytest.mark.parametrize("rule", ["norm", "dot"])
@given(st.lists(st.integers(1, 20)))
def test_best_fit_respects_all_capacity_limits(rule, lengths):
    policy = PackingPolicy(
        50, max_documents=4, max_attention=500, weights=(1, 1, 1), rule=rule
    )
    sequences = defaultdict(list)
    for length, (sequence_id, offset) in zip(
        lengths, best_fit(lengths, policy), strict=True
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for piece_lengths in sequences.values():
        assert (
            sum(piece_lengths) <= 50
            and len(piece_lengths) <= 4
            and sum(length**2 for length in piece_lengths) <= 500
        )


def test_weights_determine_which_capacity_is_filled_first():
    def get_last_placement(weights):
        policy = PackingPolicy(10, max_documents=4, weights=weights)
        return list(best_fit([8, 3, 3, 1], policy))[-1]

    assert get_last_placement((1, 0, 0)) == (0, 8) and get_last_placement(
        (0, 1, 0)
    ) == (1, 6)


def test_oversized_piece_raises_value_error():
    with pytest.raises(ValueError, match="exceeds"):
        list(best_fit([9], PackingPolicy(10, max_attention=80)))


def test_sequence_count_is_near_optimal():
    lengths = np.random.default_rng(1).lognormal(6.3, 1.1, 3_000).astype(int) % 4096 + 1
    placements = best_fit(sorted(lengths.tolist(), reverse=True), PackingPolicy())
    assert (
        len({sequence_id for sequence_id, _ in placements})
        <= 1.003 * lengths.sum() / 4096
    )
