"""SentencePiece encoding with n-best segmentations, and decoding. Neither requires a shuffle.

The best path matches the model's own encoding. With a unigram model, paths are ranked by the sum of
their pieces' log probabilities. With a BPE model, each piece that the merges would not produce also
incurs a large fixed penalty, so alternatives rank by fewest deviations and then by probability.

Unlike in the ``sentencepiece`` package, a literal U+2581 is distinct from a space, so that it
round-trips, and a model's user-defined symbols are treated as ordinary pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    get,
    inline,
    reverse,
    size,
)

from gavelpost.llm.batches import SLICE_BYTES, map_texts, runs
from gavelpost.llm.piece_lattice import ALTERNATIVES_TYPE, IDS_TYPE, Lattice
from gavelpost.llm.piece_vocabulary import PieceVocabulary

_ENCODING_TYPE = pa.struct(
    {
        "ids": IDS_TYPE,
        "score": pa.float64(),
        "alternatives": ALTERNATIVES_TYPE,
        "lossless": pa.bool_(),
    }
)


@dataclass
class _Encoder:
    """Batch encoder that serialises the vocabulary and builds the far larger lattice on executors."""

    vocabulary: PieceVocabulary
    n_best: int

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, scores, alternatives = self.lattice.n_best(texts, self.n_best)
        lossless = pc.equal(self.vocabulary.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, scores, alternatives, lossless], type=_ENCODING_TYPE
        )


def encode(docs: DataFrame, vocabulary: PieceVocabulary, n_best: int = 4) -> DataFrame:
    """Tokenize each full text and add its ``n_best`` segmentations.

    Adds these columns, replacing any with the same names:

    - ``ids`` and ``score``: the best segmentation and its log probability.
    - ``alternatives``: the next-best segmentations, if any, each with its ``score`` and the
      ``edits`` to apply to ``ids``; see ``get_segmentation``. Tie-breaking depends only on the text.
    - ``lossless``: whether ``ids`` decode back to the text. Always true for a model with byte
      fallback and no normalisation.

    A null or empty text has no ids, a score of 0 and no alternatives. Returns one row per input
    row, including duplicates, so an empty input gives an empty result.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encoded = map_texts("text", _Encoder(vocabulary, n_best), _ENCODING_TYPE)
    return docs.drop(*_ENCODING_TYPE.names).select("*", inline(array(encoded)))


def get_segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's ``rank``-th best segmentation (1-based), or null if none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["drop"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    if rank == 1:
        return col("ids")
    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode a column of id arrays to text, returning null for null input.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            end_offsets = np.cumsum(
                batch.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
            )
            for start, end in runs(end_offsets // SLICE_BYTES):
                yield vocabulary.decode(batch[start:end])

    return decoded(ids)
