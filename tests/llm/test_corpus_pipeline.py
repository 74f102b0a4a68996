"""The corpus pipeline as a whole, and its stages on rows without ids and with repeated ones."""

from collections import Counter

import pytest

from carelake.session import list_folder
from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, run


def _text(name: str, words: int = 30) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_one_row_of_each_group_stays(spark, docs, broadcast):
    rows = [(1, _text("a")), (1, _text("a")), (2, _text("a")), (None, _text("a")), (1, _text("b")),
            (None, _text("c")), (None, _text("c")), (None, _text("c") + " more"), (3, _text("d")), (4, None), (4, None), (None, "")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = Counter(tuple(r) for r in drop_near_duplicates(spark, docs(rows), "").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    unnamed = [row for row in kept if row[0] is None and row[1]]
    assert len(unnamed) == 1 and kept.pop(unnamed[0]) == 1 and unnamed[0] in rows
    assert kept == Counter([(1, _text("a")), (1, _text("b")), (3, _text("d")), (4, None), (4, None), (None, "")])


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_benchmark_passages_go_without_an_id(spark, docs, scratch, broadcast):
    docs([(1, _text("q", 12))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = "see " + _text("q", 12) + " there"
    rows = [(None, found), (1, found), (1, _text("a")), (None, _text("b")), (2, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = {tuple(r) for r in drop_contaminated(spark, docs(rows), scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert kept == {(1, _text("a")), (None, _text("b")), (2, None)}


def test_all_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = run(spark, sf001)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_position"]
    rows = mixed.select("doc_id", "text", "mix_position").collect()
    assert len({r.mix_position for r in rows}) == len({r.doc_id for r in rows}) == len(rows)
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert any("<secret>" in (r.text or "") for r in rows)
    ids = spark.createDataFrame([(r.doc_id,) for r in rows], "doc_id bigint")
    toxic = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").join(docs, "doc_id")
    # About a fifth of these labels stand at texts without any insult.
    assert toxic.join(ids, "doc_id").count() < 0.35 * toxic.count()
    last_stage = mixed.inputFiles()[0].rsplit("/", 2)[0]
    assert [path.rsplit("/", 1)[1] for path in list_folder(spark, last_stage)] == [str(len(STAGES) - 1)]
