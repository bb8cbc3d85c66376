"""Array representation of a SentencePiece model: the bytes and weight of each piece, and a trie over the pieces."""

from dataclasses import dataclass

import numpy as np
import sentencepiece

from tallyglass.llm import arrays

_SPACE_MARK = "▁"
# Test string that detects normalisation, trimming or a missing leading space.
_NORMALIZATION_PROBE = " ﬁＡ  a\t"
# Shift parameter of the Zipf-Mandelbrot law, which flattens the distribution over the top ranks.
_RANK_SHIFT = 10


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id. ``links`` holds the trie edges as (state, byte, next state) rows; state 1 is the root."""

    data: np.ndarray
    lengths: np.ndarray
    log_weights: np.ndarray
    byte_ids: np.ndarray
    links: np.ndarray
    piece_at: np.ndarray
    can_join: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a model file. It must be lossless: byte fallback, no normalisation, and a space prepended to each text.

        A unigram model's scores are its log probabilities. A BPE model has only merge ranks, so its pieces are
        weighted by applying Zipf's law to those ranks.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, byte_ids.tolist())) or model.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{model_path} can't restore its input: it normalises text or has no byte fallback."
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in special_token_checks)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in pieces])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / (np.arange(len(pieces)) + _RANK_SHIFT)
            scores = np.log(frequencies / frequencies.sum())
        log_weights = np.zeros(len(ids))
        log_weights[list(pieces)] = scores

        bytes_by_id = pieces | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        piece_bytes = [bytes_by_id.get(piece_id, b"") for piece_id in ids]
        data = np.frombuffer(b"".join(piece_bytes), np.uint8)
        lengths = np.array(list(map(len, piece_bytes)))
        return cls(
            data,
            lengths,
            log_weights,
            byte_ids,
            *_build_trie(pieces),
            _joinable_pairs(pieces),
        )

    def transitions(self) -> np.ndarray:
        """Return the trie as a flat transition table indexed by ``state << 8 | byte``; 0 means no transition."""
        table = np.zeros(
            len(self.piece_at) << 8, np.min_scalar_type(len(self.piece_at))
        )
        table[self.links[:, 0] << 8 | self.links[:, 1]] = self.links[:, 2]
        return table

    def spell(self, counts: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """Decode each sequence of ids to bytes, skipping control ids and out-of-range ids."""
        lengths = np.append(self.lengths, 0)
        starts = arrays.offsets(self.lengths)
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, -1).astype(np.intp)
        sizes = lengths[ids]
        data = self.data[arrays.concat_ranges(starts[ids], sizes)].tobytes()
        bounds = arrays.offsets(sizes)[arrays.offsets(counts)].tolist()
        return [data[start:stop] for start, stop in zip(bounds, bounds[1:])]


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    transitions, piece_at = {}, [-1, -1]
    for piece_id, piece in pieces.items():
        state = 1
        for byte in piece:
            if (state, byte) not in transitions:
                transitions[state, byte] = len(piece_at)
                piece_at.append(-1)
            state = transitions[state, byte]
        piece_at[state] = piece_id
    return np.array([(*edge, state) for edge, state in transitions.items()]), np.array(
        piece_at, np.int32
    )


def _joinable_pairs(pieces: dict[int, bytes]) -> np.ndarray:
    """Return a mask, indexed by ``second << 8 | first``, of byte pairs that can be adjacent in a piece or character."""
    can_join = np.zeros((256, 256), bool)
    can_join[0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces.values() for pair in zip(piece, piece[1:])
    }:
        can_join[second, first] = True
    return can_join.ravel()
