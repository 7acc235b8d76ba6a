"""The pipeline from end to end. The insult and the address are made up for the test."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from cotejo.llm.tokenization import read_tokenizer
from tests.llm.samples import make_corpus_df, table, text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: text(doc_id, 80) for doc_id in range(60)} | {
        60: None,
        61: "",
        None: "no id",
        62: text(62, 20_000),
    }
    toxic = {doc_id: f"{text(doc_id, 40)} idiot" for doc_id in range(100, 130)}
    # The toxic original is filtered out before deduplication, so its near-duplicate with the higher ID is retained.
    to_drop = {
        -1: clean[0] + " 1d10t",
        201: clean[1] + " again",
        202: f"{text(202, 50)} {text('item', 30)}",
    }
    rows = [
        *(clean | toxic | to_drop).items(),
        (2, clean[2]),
        (203, "mail ann@mail.example now"),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    tables = {
        "documents": make_corpus_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": table(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(
            spark, [(1, text("item", 30))], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean | {60: "", 203: "mail <EMAIL> now"}


def test_empty_corpus_produces_no_sequences(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
