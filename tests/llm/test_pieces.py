"""Tests that n-best segmentations are optimal and that each decodes to the original text."""

import os
import struct
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gavelpost.llm import pieces
from gavelpost.llm.piece_lattice import Lattice
from gavelpost.llm.piece_vocabulary import DEFAULT_MODEL, SCORE_UNIT, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary)


@pytest.fixture(scope="module")
def unmerged_lattice(vocabulary):
    return Lattice(replace(vocabulary, merge_ranks=None))


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)))


def n_best(lattice, texts, n):
    """Yield each text's n-best segmentations as a list of (token ids, score) pairs."""
    columns = (
        column.to_pylist() for column in lattice.n_best(pa.array(texts, pa.string()), n)
    )
    for best_ids, score, alternatives in zip(*columns):
        segmentations = [(best_ids, score)]
        for alternative in alternatives:
            ids = list(best_ids)
            for edit in reversed(alternative["edits"]):
                ids[edit["at"] : edit["at"] + edit["drop"]] = edit["ids"]
            segmentations.append((ids, alternative["score"]))
        yield segmentations


def reference_best_scores(vocabulary, text, n, cost=lambda prefix, piece: 0):
    """Return the top n scores using n-best Viterbi over every character of the full text."""
    text = " " + text if text else ""
    best_scores = [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            piece_bytes = text[start:end].encode()
            ids = (
                [vocabulary.pieces[piece_bytes]]
                if piece_bytes in vocabulary.pieces
                else None
            )
            if ids or start == end - 1:
                score = vocabulary.scores[
                    ids or vocabulary.fallback[list(piece_bytes)]
                ].sum()
                score -= cost(text[:start].encode(), piece_bytes) if ids else 0
                candidates += [
                    prefix_score + score for prefix_score in best_scores[start]
                ]
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return [score * SCORE_UNIT for score in best_scores[-1]]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text("the an\nß▁😀.𐍈é"), min_size=1, max_size=5),
    st.integers(1, 7),
)
@example(["a" * 700, " " * 300 + "x", "", "international" * 40], 4)
def test_n_best_paths_are_optimal_and_round_trip(
    vocabulary, unmerged_lattice, texts, n
):
    for text, segmentations in zip(texts, n_best(unmerged_lattice, texts, n)):
        paths, scores = zip(*segmentations)
        assert list(scores) == reference_best_scores(vocabulary, text, n)
        assert list(scores) == [
            vocabulary.scores[ids].sum() * SCORE_UNIT for ids in paths
        ]
        assert len(set(map(tuple, paths))) == len(paths)
        assert set(
            vocabulary.decode(pa.array(paths, pa.list_(pa.int32()))).to_pylist()
        ) == {text}


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text("the an\nß=😀.𐍈é"), min_size=1, max_size=5),
    st.integers(1, 7),
)
@example(["a" * 700, " " * 300 + "x", " " * 37, "", "international" * 40], 4)
def test_bpe_model_returns_canonical_encoding_then_best_alternatives(
    lattice, model, texts, n
):
    vocabulary, texts = lattice.vocabulary, [text.replace("▁", "_") for text in texts]
    for text, segmentations in zip(texts, n_best(lattice, texts, n)):
        (paths, scores), canonical_ids = zip(*segmentations), model.encode(text)
        canonical_spans = set(
            pairwise(accumulate(lattice.widths[canonical_ids], initial=0))
        )

        def cost(prefix, piece):
            return (
                0
                if (len(prefix), len(prefix + piece)) in canonical_spans
                else lattice.detour
            )

        assert paths[0] == canonical_ids
        assert list(scores) == reference_best_scores(vocabulary, text, n, cost)
        assert len(set(map(tuple, paths))) == len(paths)
        assert {model.decode(ids) for ids in paths} == {text}


def test_sample_document_ids_match_sentencepiece(spark, sample_data, vocabulary, model):
    texts = pq.read_table(sample_data / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    encoded = (
        pieces.encode(documents(spark, texts), vocabulary)
        .select("doc_id", "ids")
        .toArrow()
    )
    assert encoded.sort_by("doc_id")["ids"].to_pylist() == model.encode(texts)


def test_literal_whitespace_marker_round_trips(vocabulary, lattice):
    (segmentations,) = n_best(lattice, ["the▁end ▁"], 3)
    paths = pa.array([ids for ids, _ in segmentations], pa.list_(pa.int32()))
    assert vocabulary.decode(paths).to_pylist() == ["the▁end ▁"] * 3


def test_unigram_n_best_matches_sentencepiece(tmp_path):
    def serialise_piece(piece, score, kind=1):
        """Serialise a piece in the protobuf wire format of a SentencePiece model file."""
        piece_bytes = piece.encode()
        fields = (
            bytes([10, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 21, score, 24, kind)
        )
        return bytes([10, len(fields)]) + fields

    # A synthetic model without byte-fallback pieces.
    piece_texts = "▁ a b c ▁a ab bc ▁ab abc ca ▁c".split()
    entries = (
        serialise_piece(piece, -1 - (n + 2) ** 0.5 * 1.37 % 3)
        for n, piece in enumerate(piece_texts)
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(serialise_piece("<unk>", 0, kind=2) + b"".join(entries))

    model = SentencePieceProcessor(str(path))
    texts = ["abc  cab", "abcabca", " bé ca"]
    for text, segmentations in zip(
        texts, n_best(Lattice(load_vocabulary(str(path))), texts, 4)
    ):
        assert [ids for ids, _ in segmentations] == model.nbest_encode_as_ids(text, 4)


def test_every_segmentation_of_edge_case_documents_round_trips(
    spark, vocabulary, model
):
    docs = with_conflicting_columns(
        documents(spark, map(prose, range(20)), EDGE_CASE_DOCUMENTS), "ids", "score"
    )
    decoded_cols = [
        pieces.decode(pieces.get_segmentation(rank), vocabulary)
        for rank in (1, 2, 3, 4)
    ]
    rows = (
        pieces.encode(docs, vocabulary, 3)
        .select("text", "ids", "lossless", *decoded_cols)
        .collect()
    )
    assert len(rows) == docs.count()
    for text, ids, lossless, *decoded in rows:
        assert lossless and model.decode(ids) == (text or "")
        n_segmentations = len(reference_best_scores(vocabulary, (text or "")[:100], 3))
        assert decoded == [text or ""] * n_segmentations + [None] * (
            4 - n_segmentations
        )


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[b" the"]
    lead_byte_id = int(vocabulary.fallback[0xC3])
    rows = [None], [[1, word_id, None, -5, 10**6, word_id, 2]], [[lead_byte_id]]
    decoded_df = make_df(spark, rows, "ids array<int>").select(
        pieces.decode("ids", vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == [None, "the the", "�"]
