"""End-to-end tests that each pipeline stage's changes propagate to the packed sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_dicts, create_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tillworks.llm.corpus import PACKING_VOCABULARY, resolve_vocabulary_path
from tillworks.llm.frames import workspace
from tillworks.sources.files import Folder
from tillworks.sources.scratch import materialize


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs


def test_removes_toxic_and_duplicate_text_and_preserves_clean_text(spark, output):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    # "fuzzgrub" is a synthetic toxic term.
    toxic = {
        doc_id: f"{generate_text(rng, 40)} fuzzgrub {generate_text(rng, 40)}"
        for doc_id in range(60, 90)
    }
    duplicates = {
        100: clean[1],
        101: f"{clean[2]} more",
        102: f"Quoted:{clean[3][:400]}#end",
    }
    rows = [
        (doc_id, text, "north", "web")
        for doc_id, text in (clean | toxic | duplicates).items()
    ]
    write_corpus(
        spark,
        output,
        rows,
        [(doc_id, int(doc_id in toxic)) for doc_id in range(20, 85)],
    )

    tokens_by_doc = defaultdict(list)
    for seq in collect_dicts(corpus_pipeline.run(spark, output).orderBy("start")):
        tokens_by_doc[seq["doc_id"]].extend(np.frombuffer(seq["ids"], "<u4").tolist())
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean | {102: "Quoted:#end"}


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_stages_handle_empty_and_edge_case_input(spark, output, rows):
    docs = write_corpus(spark, output, rows, [(row[0], 0) for row in rows])
    *intermediate_dfs, packed_df = (
        stage(spark, docs, output) for _, stage in corpus_pipeline.STAGES
    )
    for stage_df in intermediate_dfs:
        assert stage_df.dtypes == docs.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
        results = collect_dicts(stage_df)
        assert bool(results) == bool(rows)
        for row in results:
            assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert packed_df.where("start = 0").count() == len(rows)


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as persist_result:
        intermediate_df = materialize(spark.range(5))
        intermediate_dir = intermediate_df.inputFiles()[0].rpartition("/")[0]
        result_df = persist_result(intermediate_df.where("id > 2"))
    assert result_df.count() == 2 and not Folder(spark, intermediate_dir).matching("*")
