"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gavelpost.llm import queries
from gavelpost.llm.__main__ import main
from gavelpost.storage.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INVALID_VECTORS,
    documents,
    prose,
    write_corpus,
)
from tests.support import values

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_chars:bigint,ids:array<int>",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string"
    ),
    queries.piece_encodings: "doc_id:bigint,ids:array<int>,score:double",
    queries.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
        "slot:bigint,grown_shard:int"
    ),
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.licence_notices: "doc_id:bigint,licence_sentences:array<string>,licences:array<string>",
    queries.training_mix: "doc_id:bigint,domain:string,lang:string,source:string,epoch:int",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.manifest_proofs: (
        "doc_id:bigint,leaf:string,subroot:string,root:string,proof_sha256:string,"
        "folded_root:string,verified:boolean"
    ),
    queries.top_inner_products: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.filter_interactions: (
        "part:string,filter_order:string,step:int,kept:bigint,removed:bigint,redundant:bigint,"
        "unique_fails:bigint,good_lost:bigint,toxic_lost:bigint,shapley:bigint"
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def results(request, spark, tmp_path_factory):
    vectors = [
        (100 * n, vector, None) for n, vector in enumerate([*INVALID_VECTORS, [1.0]])
    ]
    labels = [(1001, 1, 1), (1002, 0, 0), (1005, None, 0), (None, 1, 1)]
    tables = (EDGE_CASE_DOCUMENTS, labels, vectors) if request.param == "odd" else ()
    folder = write_corpus(spark, tmp_path_factory.mktemp(request.param), *tables)

    def run_query(query):
        result_df = query(spark, folder)
        return result_df.schema.simpleString(), result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return bool(tables), {
            query: pool.submit(run_query, query) for query in LEADING_COLUMNS
        }


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_edge_case_and_empty_tables_produce_expected_schema(results, query):
    has_rows, futures = results
    schema, rows = futures[query].result()
    assert schema.startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert bool(rows) == (has_rows and query is not queries.nearest_embeddings)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_is_high_on_held_out_sample(spark, sample_data, query, label):
    folder = sample_data / "sf0.1"
    labels = pq.read_table(folder / "labels.parquet").to_pandas()
    predictions = (
        query(spark, str(folder))
        .where("held_out")
        .select("doc_id", "predicted")
        .toPandas()
    )
    joined = predictions.merge(labels)
    assert (joined.predicted == joined[label]).groupby(
        joined[label]
    ).mean().min() >= 0.9


def test_cli_saves_query_result(spark, sample_data, out):
    main(["licence_notices", "--source", str(sample_data / "sf0.001"), "--save", out])
    source = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    assert pq.read_table(out).num_rows == source.num_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the email address are fictitious.
    texts = [prose(n) + " zorkwit" * (n % 4 == 0) for n in range(80)]
    texts += [
        texts[1].replace("a", "A"),
        f"{prose(90)} ada@example.com",
        f"zorkwit {prose(91)}",
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(80)]
    docs = documents(spark, texts)
    folder = write_corpus(spark, tmp_path, docs.collect(), labels)

    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        outputs[name] = docs = stage(transform(spark, docs, folder))
    clean_ids = [n for n in range(80) if n % 4]
    assert values(outputs["toxicity"], "doc_id") == [*clean_ids, 80, 81]
    assert values(outputs["simhash_near_dedup"], "doc_id") == [*clean_ids, 81]
    redacted = [*(texts[n] for n in clean_ids), f"{prose(90)} [EMAIL]"]
    assert values(outputs["pii"], "text", "n_chars") == sorted(
        (text, len(text)) for text in redacted
    )
    assert values(outputs["sentencepiece"], "doc_id", "lossless") == [
        (n, True) for n in (*clean_ids, 81)
    ]


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, EDGE_CASE_DOCUMENTS, [(1004, 1, 0)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {
        name: stage(transform(spark, docs, folder))
        for name, transform in corpus_pipeline.STAGES
    }
    input_rows = values(docs, *corpus_pipeline.DOCUMENT_COLUMNS)
    assert values(outputs["toxicity"]) == values(outputs["pii"]) == input_rows
    assert values(outputs["simhash_near_dedup"], "doc_id") == [
        None,
        1001,
        1004,
        1005,
        1005,
    ]
    assert 1004 in values(outputs["mixing"], "doc_id")
    assert not {1002, 1003} & set(values(outputs["mixing"], "doc_id"))
    assert outputs["sentencepiece"].where("lossless").count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert values(outputs["sentencepiece"].where("n_pieces = 0"), "doc_id") == [
        1001,
        1002,
    ]


NO_PACKAGE_ON_WORKERS_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from gavelpost import build_session
from gavelpost.llm import queries

settings = {"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "2g"}
spark = build_session("local[4]", settings)
with ThreadPoolExecutor(4) as pool:
    list(pool.map(lambda name: vars(queries)[name](spark, sys.argv[2]).collect(), queries.__all__))
"""


def test_queries_run_without_package_on_workers(sample_data, tmp_path):
    paths = Path(corpus_pipeline.__file__).parent, sample_data.absolute() / "sf0.001"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", NO_PACKAGE_ON_WORKERS_SCRIPT, *map(str, paths)]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=900
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]
