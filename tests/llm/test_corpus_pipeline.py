"""Each pipeline stage on small made-up documents."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline as stages
from stockflow.llm import piece_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame([(i, x, "en", None, len(x or "")) for i, x in texts.items()], SCHEMA).repartition(3)


def kept(frame):
    assert frame.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
    return {r.doc_id: r.text for r in frame.collect()}


def test_bad_documents_go(spark, scratch):
    texts = {i: words(i, 40) if i % 2 else words(i, 40).replace(" ", "$$$ ") for i in range(120)}
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert kept(stages.good_documents(spark, documents(spark, texts), scratch)) == {i: x for i, x in texts.items() if i % 2}


def test_one_document_of_a_group_stays(spark, scratch):
    text = words(1, 80)
    texts = {1: words(2, 50), 2: text, 3: text, 4: text + " more", 5: None, 6: None, 7: ""}
    assert kept(stages.one_of_each_group(spark, documents(spark, texts), scratch)) == {
        i: x for i, x in texts.items() if i not in (3, 4)}


def test_repeated_passages_go(spark, scratch):
    shared = words(3, 60)
    texts = {1: f"{words(4, 20)} {shared}", 2: f"start {shared} end", 3: shared, 4: None, 5: "short"}
    assert kept(stages.without_repeated_passages(spark, documents(spark, texts), scratch)) == {
        1: texts[1], 2: "start end", 4: "", 5: "short"}


def test_test_items_go(spark, scratch):
    item = words(5, 60)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    long = words(6, 3000)
    texts = {1: item, 2: f"{long} {item} end", 3: "clean", 4: None}
    assert kept(stages.without_test_items(spark, documents(spark, texts), scratch)) == {2: f"{long} end", 3: "clean", 4: None}


def test_ids_are_those_of_the_model(spark, scratch):
    texts = {1: "Some words.", 2: None, 3: "é🎉"}
    model = SentencePieceProcessor(model_file=piece_encoding.default_model())
    for row in stages.token_ids(spark, documents(spark, texts), scratch).collect():
        want = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (want, len(want))


@pytest.mark.parametrize("count", [0, 1])
def test_all_stages_on_almost_no_documents(spark, scratch, count):
    documents(spark, {1: words(7, 30)}).limit(count).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert stages.run(spark, scratch).count() == count
