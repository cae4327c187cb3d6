"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import numpy as np

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "an be di el fo gu ha in ko lu me no pé ra si tü".split()

LONG_TEXT = " ".join(f"word{n % 977}" for n in range(60_000))

# Covers nulls in each column, empty and long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1001, None, "en", "a", None),
    (1002, "", None, "a", 0),
    (1003, " \t\n", "de", None, 3),
    (1004, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (1005, "the same row twice", "en", "a", 18),
    (1005, "the same row twice", "en", "a", 18),
    (1005, "ÉTÉ 😀 another text under that id \x00", "fr", "a", 34),
    (None, "a row that has no id at all", "en", "b", 27),
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def prose(seed, words=120):
    """Generate sentences of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word(index):
        separator = rng.choice([". ", ".\n"]) if index % 9 == 8 else " "
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + separator

    return "".join(map(generate_word, range(words))).strip()


def documents(spark, texts, more=()):
    """Build a documents DataFrame with IDs from 0, appending the full rows in ``more``."""
    rows = [
        (doc_id, text, "en", "a", len(text or "")) for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, [*rows, *more], DOCUMENT_SCHEMA)


def embeddings(spark, vectors, labels=None, more=()):
    """Build an embeddings DataFrame with IDs from 0, appending the full rows in ``more``."""
    labels = [0] * len(vectors) if labels is None else labels
    rows = zip(range(len(vectors)), np.asarray(vectors).tolist(), map(int, labels))
    return make_df(spark, [*rows, *more], EMBEDDING_SCHEMA)


def with_conflicting_columns(rows, *column_names):
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def write_corpus(spark, folder, docs=(), labels=(), vectors=()):
    """Write the three corpus tables with extra conflicting columns and return the folder path."""
    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
        "embeddings": (vectors, EMBEDDING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        internal_cols = (
            "score",
            "size",
            "count",
            "row",
            "leaf",
            "position",
            "part",
            "words",
            "shard",
        )
        df = with_conflicting_columns(make_df(spark, rows, schema), *internal_cols)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_corpus_sql(sql, folder):
    """Run DuckDB SQL over the three corpus tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            path = Path(folder, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()
