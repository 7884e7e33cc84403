import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shiftledger.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_random_words


def run_pipeline(spark, input_dir, rows, benchmark_items=(), labels=()):
    make_documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(
        list(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir)).collect()


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    # The texts, spam and email address are synthetic.
    rng = random.Random(1)
    clean_texts = {
        doc_id: " ".join(generate_random_words(rng, 30_000 if doc_id == 5 else 300))
        for doc_id in [*range(60), None]
    }
    benchmark_text, contaminated_prefix, pii_prefix = (
        " ".join(generate_random_words(rng, length)) for length in (15, 300, 300)
    )
    dirty_rows = [
        (100, " ### $$$ ".join(generate_random_words(rng, 300))),
        (101, clean_texts[1]),
        (102, clean_texts[2] + " with an ending"),
        (3, clean_texts[3]),
        (103, f"{contaminated_prefix} {benchmark_text}"),
        (104, f"{pii_prefix} ann@example.com"),
    ]
    labels = [(100, 0), *((doc_id, 1) for doc_id in [*range(60), 104])]
    chunks = run_pipeline(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_rows, *EDGE_CASE_ROWS],
        [(1, benchmark_text)],
        labels,
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {104: f"{pii_prefix} [EMAIL]"}


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
