"""The pieces and scores of a SentencePiece model, as the library reports them."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"


class PieceVocabulary:
    """The vocabulary of a serialized SentencePiece model.

    ``pieces`` maps each regular piece, with space markers replaced by spaces, to its id and score.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        self.size = processor.get_piece_size()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids: dict[int, int] = {}
        self.control_ids: list[int] = []
        for piece_id in range(self.size):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece.strip("<>"), 16)] = piece_id
            elif processor.is_control(piece_id):
                self.control_ids.append(piece_id)
            elif not processor.is_unknown(piece_id) and not processor.is_unused(
                piece_id
            ):
                self.pieces[piece.replace(SPACE_MARKER, " ")] = (
                    piece_id,
                    processor.get_score(piece_id),
                )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization rules and replace space markers with spaces."""
        return self.library.normalize(text).replace(SPACE_MARKER, " ")
