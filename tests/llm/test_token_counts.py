"""Tests for token counts, using two full unigram tokenizers as references."""

from __future__ import annotations

import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.builders import collect_multiset
from tests.llm.corpus import random_edge_case_text, edge_case_rows, random_prose
from tradehouse.llm.token_counts import UnigramCounter, count_tokens

# Appended to a SentencePiece model, this sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized unigram model with ``<unk>``, the given pieces and no byte pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        utf8 = text.encode()
        body = struct.pack(
            f"<BB{len(utf8)}sBfBB", 0x0A, len(utf8), utf8, 0x15, score, 0x18, piece_type
        )
        return bytes([0x0A, len(body)]) + body

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + UNIGRAM_TRAINER_SPEC


@pytest.fixture(scope="module")
def library_count(piece_vocabulary):
    """Return a ``tokenizers`` unigram counter that counts unknown characters by UTF-8 byte."""
    processor = SentencePieceProcessor(model_file=piece_vocabulary)
    piece_ids = [
        n
        for n in range(len(processor))
        if not (processor.is_byte(n) or processor.is_control(n))
    ]
    model = Unigram(
        [(processor.id_to_piece(n), processor.get_score(n)) for n in piece_ids],
        0,
        False,
    )

    def count(text: str | None) -> int:
        tokens = model.tokenize(processor.normalize(text or ""))
        return sum(1 if token.id else len(token.value.encode()) for token in tokens)

    return count


def test_score_ties_prefer_longest_final_piece():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "bc": -2, "▁ab": -3}
    assert UnigramCounter(build_unigram_model(scores)).count(
        pa.array(["abc"])
    ).tolist() == [3]


@pytest.mark.parametrize(
    "spanning", [False, True], ids=["within words", "across words"]
)
@pytest.mark.parametrize("seed", range(5))
def test_ties_and_unknown_characters_match_sentencepiece(seed, spanning):
    rng = random.Random(seed)
    alphabet = "abcx▁" if spanning else "abcx"
    multichar_pieces = [
        rng.choice("▁ab") + "".join(rng.choices(alphabet, k=k)) for k in (1, 2, 3) * 14
    ]
    model = build_unigram_model(
        {piece: -rng.randint(1, 3) for piece in [*"▁abc", *multichar_pieces]}
    )
    texts = [
        "".join(rng.choices("aaabbbccxé  ", k=rng.randint(0, 25))) for _ in range(1500)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert UnigramCounter(model).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def test_counts_match_both_libraries_on_real_vocabulary(
    piece_vocabulary, library_count
):
    rng = random.Random(10)
    model = Path(piece_vocabulary).read_bytes()
    counter = UnigramCounter(model)
    edge_case_texts = [
        random_edge_case_text(rng, rng.randint(0, 40)) + rng.choice(["", "▁ x"])
        for _ in range(3000)
    ]
    assert counter.count(pa.array(edge_case_texts)).tolist() == list(
        map(library_count, edge_case_texts)
    )
    prose_texts = [
        random_prose(rng, 12).replace("ñ", "n") + "\n\U000e0041" for _ in range(1000)
    ]
    expected = SentencePieceProcessor(model_proto=model + UNIGRAM_TRAINER_SPEC).encode(
        prose_texts
    )
    assert counter.count(pa.array(prose_texts)).tolist() == list(map(len, expected))


def test_counts_edge_case_rows_without_truncation(odd, piece_vocabulary, library_count):
    counts_df = count_tokens(odd, piece_vocabulary)
    assert counts_df.columns == odd.columns
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, library_count(text)) for doc_id, text in edge_case_rows()
    )


def test_empty_input_returns_no_rows(nothing, piece_vocabulary):
    assert count_tokens(nothing, piece_vocabulary).collect() == []
