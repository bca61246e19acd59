from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from orderlens.errors import OrderLensError
from orderlens.llm.staging import staged
from tests.llm.support import make_corpus, random_text, run_sql
from tests.support import collect_rows


def _ids(stage, result) -> Counter:
    doc_rows = result.filter("start = 0") if stage is corpus_pipeline.pack else result
    return Counter(doc_id for (doc_id,) in collect_rows(doc_rows, "doc_id"))


def _ids_after_each_stage(spark, documents) -> list[Counter]:
    ids, input_dtypes = [], documents.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = staged(stage(spark, documents, "unused"))
        ids.append(_ids(stage, documents))
    return ids


def test_each_stage_processes_previous_stage_output(spark, tokenizer_path):
    rows = [
        (1, random_text(1, 40_000), "en", "a"),
        (2, random_text(2, 10_000), None, None),
        (2, random_text(2, 10_000), None, None),
        (None, random_text(3, 10_000), "en", "b"),
        (3, random_text(1, 40_000).replace(" ", "\n"), "en", "b"),
        (4, random_text(2, 10_000) + " w1", "en", "a"),
        (5, None, "en", "a"),
        (6, "", "en", "a"),
        (7, "12 34", "en", "a"),
    ]
    language_identified, exact_deduped, near_deduped, mixed, packed = (
        _ids_after_each_stage(spark, make_corpus(spark, rows))
    )
    assert language_identified == Counter([1, 2, 2, None, 3, 4])
    assert exact_deduped == Counter([1, 2, None, 4])
    assert near_deduped == Counter([1, 2, None])
    # Sources a, b and null are allocated 10,000, 20,000 and 30,000 of the 60,000 words.
    assert mixed == packed == {None: 2, 2: 3}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [4, 4, 5]),
        ("exact_dedup", [1, 3, 4, None]),
        ("near_dedup", [1, 4, 4, None]),
        # The null source is upsampled 2x. Source a's quota is half of its only id, whose rows tie and are both kept.
        ("mixing", [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, None, None]),
        ("packing", [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_stage_handles_uncleaned_edge_case_rows(spark, tokenizer_path, name, expected):
    long_text = random_text(1, 100_000)
    rows = [
        (1, None, "en", None),
        (2, "", "en", None),
        (3, " \n", None, None),
        (4, long_text, "en", "a"),
        (4, long_text, "en", "a"),
        (5, long_text, None, None),
        (None, None, None, None),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = make_corpus(spark, rows)
    result = stage(spark, documents, "unused")
    assert _ids(stage, result) == Counter(expected)
    assert stage is corpus_pipeline.pack or result.dtypes == documents.dtypes


def test_invalid_utf8_passes_through_every_stage(spark, tokenizer_path):
    # Synthetic corruption: every text ends with a Latin-1 letter, an invalid byte and a truncated UTF-8 sequence.
    corrupted_text = concat(
        col("text").cast("binary"), lit(b" caf\xe9 \xff \xc3")
    ).cast("string")
    rows = [
        (1, random_text(1, 300)),
        (2, random_text(1, 300)),
        (3, random_text(1, 301)),
        (4, random_text(2, 300)),
    ]
    ids = _ids_after_each_stage(
        spark, make_corpus(spark, rows, 1).withColumn("text", corrupted_text)
    )
    assert list(map(sorted, ids)) == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4], [1, 4]]


def test_no_documents(spark, tokenizer_path):
    assert not any(_ids_after_each_stage(spark, make_corpus(spark, [])))


def test_end_to_end_run_packs_no_duplicate_texts(spark, sample_tables, tokenizer_path):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_tables))
    packed_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, sample_tables).select("doc_id").distinct()
        )
    ]
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )


@pytest.mark.parametrize("input_grows", [False, True])
def test_retry_reuses_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch, input_grows
):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    calls = []

    def drop_empty(spark, docs, sf_dir):
        calls.append("drop_empty")
        return docs.filter("text != ''")

    def fail_once(spark, docs, sf_dir):
        calls.append("fail_once")
        return (
            docs
            if calls.count("fail_once") > 1
            else docs.filter("isnull(raise_error('stopped'))")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_empty), ("second", fail_once)]
    )
    make_corpus(spark, [(1, "a"), (2, ""), (3, "b")]).write.parquet(
        f"{input_dir}/documents"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.publish(spark, input_dir, output_dir)
    with pytest.raises(OrderLensError):
        corpus_pipeline.read_stage(spark, output_dir, "first")

    if input_grows:
        make_corpus(spark, [(4, "c")]).write.parquet(
            f"{input_dir}/documents", mode="append"
        )
    expected_count = 3 if input_grows else 2
    report = corpus_pipeline.publish(spark, input_dir, output_dir)
    assert collect_rows(report) == [
        ("first", expected_count + 1, expected_count),
        ("second", expected_count, expected_count),
    ]
    assert calls.count("drop_empty") == (2 if input_grows else 1)
    assert (
        corpus_pipeline.read_stage(spark, output_dir, "second").count()
        == expected_count
    )
