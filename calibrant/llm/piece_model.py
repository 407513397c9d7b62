"""SentencePiece model loading, piece costs, pre-tokenization and decoding."""

import math
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from calibrant.llm.pair_merging import merge_pairs
from calibrant.llm.words import counts_to_offsets

PieceType = ModelProto.SentencePiece
SPACE_MARK = "▁"
# Lattice cost is quadratic in word length, so longer words fall back to ``spell_run``.
MAX_WORD_BYTES = 256
SCORE_UNIT = 2.0**-22
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model without text normalisation, so that decoding restores the original text.

    ``table`` lists each ``piece`` (space marks replaced by spaces) with its ``id`` and ``costs``. A word's
    minimum-cost segmentation matches SentencePiece's output:

    - Unigram: each piece has one cost, its negated score in fixed point, and costs are summed.
    - BPE: the costs list the merges that build the piece, each packing its rank and position into
      one integer. Lists are combined, sorted and compared lexicographically. Greedily applying the
      best remaining merge, as BPE does, produces the smallest such list.
    """

    table: pa.Table
    is_bpe: bool
    prefix: bytes
    unknown_id: int
    byte_ids: list[int]
    spellings: pa.BinaryArray
    # Indexed by id. NaN for control, byte and unknown pieces, which never match text.
    scores: np.ndarray
    # Indexed by two adjacent bytes as a little-endian uint16. True if no piece or character spans both.
    is_boundary: np.ndarray

    def split(self, texts: list[bytes | None]) -> pa.ListArray:
        """Split UTF-8 texts into words at boundaries that no piece can span."""
        prefixed = [self.prefix + text if text else b"" for text in texts]
        data = b"".join([*prefixed, b"\0"])
        text_starts = counts_to_offsets(np.array(list(map(len, prefixed))))
        is_start = np.concatenate(
            [
                [True],
                self.is_boundary[np.ndarray(len(data) - 1, "<u2", data, strides=1)],
            ]
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts).astype(np.int32), words
        )

    def spell_run(self, word: str) -> list[int]:
        """Encode a single word of any length as token ids in near-linear time."""
        ids = []
        for piece in (
            merge_pairs(word, self._ranks)
            if self.is_bpe
            else self._likeliest_pieces(word)
        ):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += (
                    [self.byte_ids[byte] for byte in piece.encode()]
                    if self.byte_ids
                    else [self.unknown_id]
                )
        return ids

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, returning null for a null list.

        Control ids produce no text, null and out-of-range ids decode as the unknown piece, and invalid
        UTF-8 bytes become U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        )
        offsets = counts_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        decoded_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )
        texts = [
            text and text.removeprefix(self.prefix).decode(errors="replace")
            for text in decoded_bytes.to_pylist()
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _ids(self) -> dict[str, int]:
        piece_ids = np.flatnonzero(~np.isnan(self.scores))
        return dict(
            zip(
                self.spellings.take(piece_ids).cast(pa.string()).to_pylist(),
                piece_ids.tolist(),
            )
        )

    @cached_property
    def _ranks(self) -> dict[str, int]:
        return dict(
            zip(
                self._ids,
                np.unique(-self.scores[list(self._ids.values())], return_inverse=True)[
                    1
                ].tolist(),
            )
        )

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._ids))

    def _likeliest_pieces(self, word: str) -> list[str]:
        """Segment a word using Viterbi with backpointers. Sums use float32 so that ties break as in SentencePiece."""
        unknown_score = np.nanmin(self.scores) - UNKNOWN_PENALTY
        best_scores = np.full(len(word) + 1, -np.inf, np.float32)
        backpointers = array("q", [0]) * (len(word) + 1)
        best_scores[0] = 0
        for end in range(1, len(word) + 1):
            for start in range(max(end - self._longest, 0), end):
                piece_id = self._ids.get(word[start:end])
                if piece_id is not None or start == end - 1:
                    score = best_scores[start] + (
                        unknown_score if piece_id is None else self.scores[piece_id]
                    )
                    if score > best_scores[end]:
                        best_scores[end], backpointers[end] = score, start
        pieces, end = [], len(word)
        while end:
            pieces.append(word[backpointers[end] : end])
            end = backpointers[end]
        return pieces[::-1]


def load_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece ``.model`` file."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(piece.type == PieceType.USER_DEFINED for piece in proto.pieces)
    ):
        raise ValueError(
            f"{path} is no unigram or BPE model without normalisation and user-defined pieces"
        )

    ids = {
        p.piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, p in enumerate(proto.pieces)
        if p.type == PieceType.NORMAL
    }
    costs = {piece: -proto.pieces[piece_id].score for piece, piece_id in ids.items()}
    if is_bpe := trainer.model_type == TrainerSpec.BPE:
        ranks = dict(
            zip(costs, np.unique(list(costs.values()), return_inverse=True)[1].tolist())
        )
        costs = {
            piece: merges
            for piece in ids
            if len(merges := _bpe_merges(piece, ranks)) == len(piece) - 1
        }
    else:
        costs = {piece: [round(cost / SCORE_UNIT)] for piece, cost in costs.items()}

    is_boundary = np.ones((256, 256), bool)
    is_boundary[0x80:0xC0] = False
    for pair in {
        pair for piece in map(str.encode, costs) for pair in zip(piece[1:], piece)
    }:
        is_boundary[pair] = False
    return PieceModel(
        pa.table(
            {
                "piece": list(costs),
                "id": list(map(ids.get, costs)),
                "costs": list(costs.values()),
            }
        ),
        is_bpe,
        prefix=b" " if normalizer.add_dummy_prefix else b"",
        unknown_id=trainer.unk_id,
        byte_ids=[
            piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == PieceType.BYTE
        ],
        spellings=pa.array(
            [_piece_to_bytes(piece, trainer.unk_surface) for piece in proto.pieces],
            pa.binary(),
        ),
        scores=np.array(
            [
                piece.score if piece.type == PieceType.NORMAL else np.nan
                for piece in proto.pieces
            ],
            np.float32,
        ),
        is_boundary=is_boundary.ravel(),
    )


def _piece_to_bytes(piece: PieceType, unk_surface: str) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the merges BPE applies to a piece in isolation. Adding its offset within a word preserves rank order."""
    parts, merges = list(piece), []
    while len(parts) > 1:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], math.inf), i)
            for i in range(len(parts) - 1)
        )
        if rank == math.inf:
            break
        merges.append(rank * 2 * MAX_WORD_BYTES + sum(map(len, parts[:index])))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return merges
