"""Check that the pipeline removes only the injected bad data. All texts and insults are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text
from tests.rows import values

PASSAGE = text(1000, 60)
CLEAN_DOCS = {doc_id: text(doc_id, 80) for doc_id in range(60)} | {60: text(60, 20_000)}
TOXIC_DOCS = {100 + i: f"{text(100 + i, 80)} idiot" for i in range(20)}
INJECTED_DOCS = {
    200: f"{text(200, 80)} 1d10t",
    201: f"{CLEAN_DOCS[0]} again",
    202: f"{text(202, 80)}\n{PASSAGE}",
    203: f"{text(203, 80)} before\n{PASSAGE}\nafter",
    204: PASSAGE,
}
LOW_QUALITY_DOCS = dict(
    enumerate([*EDGE_CASE_TEXTS, text(300, 80).replace(" ", " ### ")], 300)
)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS | LOW_QUALITY_DOCS
    docs = documents(
        spark, [*texts.values(), CLEAN_DOCS[5], text(999, 80)], [*texts, 5, None]
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def must_not_run(*arguments):
    raise InterruptedError("stopped on purpose")


def test_resumed_pipeline_gives_expected_output_per_stage(
    spark, source, small, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, must_not_run) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, source, str(tmp_path))
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, small, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    packed_df = corpus_pipeline.run(spark, source, str(tmp_path))
    quality_df, non_toxic_df, minhash_df, substring_df, _ = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    source_dtypes = spark.read.parquet(f"{source}/documents.parquet").dtypes
    assert all(
        df.dtypes == source_dtypes
        for df in (quality_df, non_toxic_df, minhash_df, substring_df)
    )
    clean_ids = sorted([*CLEAN_DOCS, 5])
    assert values(quality_df, "doc_id") == [
        None,
        *clean_ids,
        *TOXIC_DOCS,
        *INJECTED_DOCS,
    ]
    assert values(non_toxic_df, "doc_id") == [None, *clean_ids, 201, 202, 203, 204]
    assert values(minhash_df, "doc_id") == [None, *clean_ids, 202, 203, 204]
    expected_texts = CLEAN_DOCS | {
        202: INJECTED_DOCS[202],
        203: f"{text(203, 80)} before\nafter",
    }
    expected = [
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in [*clean_ids, 202, 203]
    ]
    assert values(substring_df, "doc_id", "text", "n_chars") == expected
    assert set(values(packed_df, "doc_id")) == set(expected_texts)


def test_large_near_duplicate_cluster_has_bounded_tasks_per_partition(
    spark, configure, many_partitions
):
    partitions = 40
    tracker = spark.sparkContext.statusTracker()
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    docs = documents(
        spark, [f"{text(0, 200)} copy{n}" for n in range(300)], [*range(300)]
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert values(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "doc_id") == [
        0
    ]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    assert sum(stage.numCompletedTasks for stage in stages if stage) < 40 * partitions


def test_stages_return_no_rows_for_empty_input(spark, source):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), source).collect() == []


@pytest.mark.parametrize(
    "name", ["toxicity", "minhash_dedup", "substring_dedup", "packing"]
)
def test_downstream_stages_preserve_edge_case_texts(spark, source, name):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [*range(len(EDGE_CASE_TEXTS))] * 2, [None] * 16
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source)
    if name == "packing":
        assert values(result.filter("start = 0"), "doc_id") == values(docs, "doc_id")
    else:
        assert sorted(result.collect()) == sorted(docs.collect())
