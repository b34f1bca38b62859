"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as formats

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# The range of UTF-8 continuation bytes (10xxxxxx).
UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A BPE or unigram model with byte fallback and no input normalisation.

    The file is read on the driver, so executors do not need a copy. The path defaults to
    piece_bpe_32k.model in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            model = formats.ModelProto.FromString(file.read())
        _validate_model(model)
        self.is_bpe = model.trainer_spec.model_type == formats.TrainerSpec.BPE
        self.adds_blank = model.normalizer_spec.add_dummy_prefix
        self.surfaces = [_decode_piece(piece) for piece in model.pieces]
        self.byte_ids = {
            _decode_piece(p): i for i, p in enumerate(model.pieces) if p.type == p.BYTE
        }
        self.pieces = {
            piece.piece.replace(SPACE_MARKER, " "): (piece_id, piece.score)
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self.longest_piece = max(len(piece.encode()) for piece in self.pieces)
        # A merge's key is its rank times this stride, plus its byte offset in the word.
        self.positions = (2**31 - 1) // len(model.pieces)

    def piece_table(self) -> pa.Table:
        """Return (piece, id, cost) for every piece and fallback byte.

        Pieces are stored as bytes, with the space marker replaced by a space. A unigram piece's
        cost is the total score of its individual bytes minus its own score, where a byte-fallback
        character scores lower than any piece. A BPE piece's cost is the list of merges that build
        it; pieces that no merge sequence can produce are omitted.
        """
        scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
        if self.is_bpe:
            rank_by_score = {
                score: rank * self.positions for rank, score in enumerate(scores)
            }
            ranks = {
                piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
            }
            rows = {byte: (piece_id, []) for byte, piece_id in self.byte_ids.items()}
            rows |= {
                p.encode(): (i, _compute_merge_sequence(p, ranks))
                for p, (i, _) in self.pieces.items()
            }
        else:
            unknown_cost = UNKNOWN_PENALTY - scores[-1]
            rows = {
                b: (i, unknown_cost * (b[0] not in UTF8_CONTINUATION_BYTES))
                for b, i in self.byte_ids.items()
            }
            rows |= {p.encode(): (i, -score) for p, (i, score) in self.pieces.items()}
            byte_costs = [rows[bytes([byte])][1] for byte in range(256)]
            rows = {
                p: (i, cost - sum(byte_costs[b] for b in p))
                for p, (i, cost) in rows.items()
            }
        cost_type = pa.list_(pa.int32()) if self.is_bpe else pa.float64()
        schema = pa.schema({"piece": pa.binary(), "id": pa.int32(), "cost": cost_type})
        return pa.table(
            [list(rows), *map(list, zip(*rows.values()))], schema=schema
        ).drop_null()

    def single_byte_ids(self) -> np.ndarray:
        """Return each byte's piece id, or its byte-fallback id if no single-byte piece matches."""
        ids = self.byte_ids | {
            piece.encode(): i for piece, (i, _) in self.pieces.items()
        }
        return np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

    def breaks(self) -> np.ndarray:
        """Return a mask of the byte pairs that form a character boundary spanned by no piece."""
        breaks = np.ones((256, 256), bool)
        breaks[:, UTF8_CONTINUATION_BYTES] = False
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            breaks[pair] = False
        return breaks


def _compute_merge_sequence(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the keys of the merges that build a piece, or None if the piece is unreachable.

    Each step applies the best-ranked merge, breaking ties by leftmost position.
    """
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        candidates = [
            (ranks[merged] + len(piece[:start].encode()), middle)
            for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if (merged := piece[start:end]) in ranks
        ]
        if not candidates:
            return None
        merge, middle = min(candidates)
        merges.append(merge)
        boundaries.remove(middle)
    return merges


def _decode_piece(piece: formats.ModelProto.SentencePiece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == piece.UNKNOWN:
        return " ⁇ ".encode()
    return (
        b""
        if piece.type == piece.CONTROL
        else piece.piece.replace(SPACE_MARKER, " ").encode()
    )


def _validate_model(model: formats.ModelProto) -> None:
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM)
        or not trainer_spec.byte_fallback
        or trainer_spec.treat_whitespace_as_suffix
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
    ):
        raise ValueError(
            "the model must be BPE or unigram with byte fallback, leave its input unnormalised,"
            " and have no user-defined or unused pieces"
        )
