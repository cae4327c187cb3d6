"""Load a SentencePiece model's pieces and scores in the format used by the lattice search."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gavelpost.llm.batches import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Scores are fixed-point integers in millionths of a nat, so sums and ties are exact.
SCORE_UNIT = 1e-6
# Penalty in nats for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10
# Probe text that any case, width or whitespace normalisation would change.
_NORMALISATION_PROBE = " Ａﬁ  B\t\n "


@dataclass(frozen=True)
class PieceVocabulary:
    """A tokenizer's vocabulary.

    Attributes:
        surfaces: The UTF-8 bytes that each id decodes to.
        pieces: Mapping from bytes to id for each piece that can match text.
        scores: The log probability of each id, in ``SCORE_UNIT``.
        fallback: The fallback id for each byte of an out-of-vocabulary character; -1 for none.
        leading_space: Whether a space is prepended to each text.
        normaliser: The model if it normalises text before segmenting it, otherwise None.
        merge_ranks: For a BPE model, the zero-based merge rank of each id; lower merges first.
    """

    surfaces: pa.Array
    pieces: dict[bytes, int]
    scores: np.ndarray
    fallback: np.ndarray
    leading_space: bool
    normaliser: SentencePieceProcessor | None
    merge_ranks: np.ndarray | None

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Return the bytes to segment. Spaces are not escaped, so a literal U+2581 stays distinct."""
        if self.normaliser is not None:
            normalised = pa.array(
                map(self.normaliser.normalize, texts.to_pylist()), pa.string()
            )
            texts = pc.replace_substring(normalised, SPACE_MARK, " ")
        elif self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return texts.cast(pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to text, or null for a null list. Skip null and out-of-range ids."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        surfaces = self.surfaces.take(pc.if_else(in_range, flat_ids, None)).fill_null(
            b""
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        prefix = b" " * self.leading_space
        texts = [data.removeprefix(prefix).decode(errors="replace") for data in joined]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    A unigram model's scores are already log probabilities. A BPE model stores only its merge
    order, which is kept and also converted to probabilities using Zipf's law.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to where {DEFAULT_MODEL} lies"
        )
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    surfaces, pieces = [], {}
    # Without byte fallback, a character's lead byte emits the unknown id and the rest emit nothing.
    fallback = np.where(np.arange(256) & 0xC0 == 0x80, -1, model.unk_id())
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            fallback[surfaces[-1][0]] = piece_id
        elif model.is_unknown(piece_id) or model.is_control(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            if not model.is_unused(piece_id):
                pieces[surfaces[-1]] = piece_id

    piece_ids = list(pieces.values())
    piece_scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    merge_ranks = None
    if np.array_equal(piece_scores, piece_scores.round()):
        merge_ranks = np.zeros(len(model), np.int64)
        merge_ranks[piece_ids] = np.unique(-piece_scores, return_inverse=True)[1]
        ranks = np.arange(1, len(piece_ids) + 1)
        piece_scores = -np.log(ranks * (1 / ranks).sum())
    scores = np.full(len(model), piece_scores.min() - _UNKNOWN_PENALTY)
    scores[piece_ids] = piece_scores

    leading_space = model.normalize("a").startswith(SPACE_MARK)
    preserves_text = (
        model.normalize(_NORMALISATION_PROBE).replace(SPACE_MARK, " ")
        == " " * leading_space + _NORMALISATION_PROBE
    )
    return PieceVocabulary(
        pa.array(surfaces, pa.binary()),
        pieces,
        np.rint(scores / SCORE_UNIT).astype(np.int64),
        fallback,
        leading_space,
        None if preserves_text else model,
        merge_ranks,
    )
