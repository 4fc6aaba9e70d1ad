"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowferry.llm.stages import run_stages, write_stages
from tests.llm.corpus import (
    make_corpus,
    edge_case_docs,
    make_sentence,
    with_colliding_columns,
)
from tests.support import (
    Crash,
    assert_rows,
    crash,
    make_df,
    collect_tuples,
    write_files,
)

BENCHMARK_ITEM = make_sentence("item", 20)


def make_data_dir(spark, data_dir, docs):
    docs_df = with_colliding_columns(
        make_corpus(spark, docs).withColumn("n_chars", F.length("text").cast("long"))
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_reads_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (100 + n, make_sentence(n, 40), ("books", "web", "web", None)[n % 4])
        for n in range(80)
    ]
    dirty_docs = [
        (20, "buy now " * 50, "web"),
        (21, f"Home | News | Shop\n{make_sentence('cleaned', 40)}", "web"),
        (22, f"{make_sentence('leak', 200)} {BENCHMARK_ITEM}", "web"),
        (200, clean_docs[0][1].upper(), "web"),
    ]
    data_dir = make_data_dir(
        spark, tmp_path, edge_case_docs() + dirty_docs + clean_docs
    )
    sharded = run_stages(spark, corpus_pipeline.STAGES, data_dir, str(tmp_path / "out"))

    outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    schema = spark.read.parquet(f"{data_dir}/documents.parquet").schema
    assert all(df.schema == schema for df in outputs[:-1])
    ids = [
        Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))
        for df in outputs
    ]
    assert ids[0] == Counter(
        [None, 4, 5, 6, 7, 7, 8, 9, 9, 21, 22, 200, *range(100, 180)]
    )
    assert (ids[0] - ids[1], ids[1] - ids[2]) == (Counter([7, 8, 200]), Counter([22]))
    assert set(ids[3]) <= set(ids[2]) and ids[3][21] == 3 and ids[4] == ids[3]

    clean_text = make_sentence("cleaned", 40)
    assert_rows(
        outputs[0].filter("doc_id = 21").select("text", "n_chars"),
        [(clean_text, len(clean_text))],
    )
    assert sharded.select("shard", "slot").distinct().count() == ids[4].total()
    assert_rows(sharded.select("shard").distinct(), ((shard,) for shard in range(40)))


@pytest.mark.parametrize(
    "stage", corpus_pipeline.STAGES[1:], ids=lambda stage: stage[0]
)
def test_downstream_stages_handle_rows_that_fail_quality_rules(spark, tmp_path, stage):
    name, transform = stage
    data_dir = make_data_dir(
        spark, tmp_path, edge_case_docs()[:3] + [(None, None, None)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = {"simhash_near_dedup": 1, "source_mixing": 0}.get(name, 4)
    assert transform(spark, docs, data_dir).count() == expected


def make_drop_doc_stage(doc_id):
    return lambda spark, docs, data_dir: docs.filter(F.col("doc_id") != doc_id)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = make_data_dir(spark, tmp_path, [(n, "text", "web") for n in range(4)])

    def run_pipeline(*transforms, names="abc", resume=False):
        stages = list(zip(names, transforms, strict=False))
        return list(
            write_stages(spark, stages, data_dir, str(tmp_path / "out"), resume)
        )

    with pytest.raises(Crash):
        run_pipeline(make_drop_doc_stage(0), crash)
    write_files(tmp_path, {"out/b/part-0.parquet": b"a made-up, half-written file"})
    with pytest.raises(FileExistsError):
        run_pipeline(make_drop_doc_stage(0), make_drop_doc_stage(1))
    outputs = run_pipeline(
        crash, make_drop_doc_stage(1), make_drop_doc_stage(2), resume=True
    )
    assert [path.rsplit("/", 1)[1] for path, _ in outputs] == ["a", "b-attempt-2", "c"]
    assert_rows(
        run_pipeline(crash, crash, crash, resume=True)[-1][1].select("doc_id"), [(3,)]
    )
    assert (tmp_path / "out/b/part-0.parquet").exists()
    with pytest.raises(FileExistsError, match="out/c"):
        run_pipeline(crash, make_drop_doc_stage(3), crash, names="axc", resume=True)


def test_cli_reports_each_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    data_dir = make_data_dir(
        spark, tmp_path, [(1, make_sentence(1, 40), "web"), (2, "", "web")]
    )
    args = [data_dir, str(tmp_path / "out")]
    for extra_args in ([], ["--resume"]):
        corpus_pipeline.main(args + extra_args)
        assert (
            capsys.readouterr().out.strip()
            == f"1 rows in file:{tmp_path}/out/quality_rules"
        )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, make_data_dir(spark, tmp_path, [])), [])
