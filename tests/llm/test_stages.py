import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowferry.llm.rows import releasing_shuffles, small_batches
from rowferry.llm.stages import Stage, fingerprint, run_stages
from rowferry.storage import exists, store
from tests.llm.support import documents
from tests.support import collect_rows


def keep_texts(spark, docs, data_dir):
    return docs.dropna()


def capitalise(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def break_down(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.raise_error(F.concat(F.lit("broken "), "text")).cast("string")
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, out):
    docs = documents(spark, ["a", None, "b"])
    data_dir = str(tmp_path)
    with pytest.raises(Exception, match="broken"):
        run_stages(docs, [("first", keep_texts), ("second", break_down)], data_dir, out)
    Path(out, "second").mkdir(exist_ok=True)
    partial_file = Path(out, "second", "part-0.parquet")
    partial_file.write_text("half a file, made up for the test")

    result_df = run_stages(
        docs, [("first", break_down), ("second", capitalise)], data_dir, out
    )
    assert sorted(collect_rows(result_df)) == [(0, "A"), (2, "B")]
    metadata = json.loads(Path(out, "second.json").read_text())
    assert (metadata["folder"], metadata["rows"]) == ("second-2", 2)
    assert partial_file.exists()


def test_reusing_output_dir_with_different_corpus_or_stages_raises(
    spark, tmp_path, out
):
    docs = documents(spark, ["a", "b"])
    data_dir = str(tmp_path)
    stages = [("first", keep_texts), ("second", capitalise)]
    run_stages(docs, stages, data_dir, out)
    for changed_args in [
        (docs, stages, f"{data_dir}/other"),
        (docs.limit(1), stages, data_dir),
        (documents(spark, ["b", "a"]), stages, data_dir),
        (docs, [stages[0], Stage(*stages[1], settings=5)], data_dir),
        (docs, stages[::-1], data_dir),
    ]:
        with pytest.raises(ValueError, match="use a new folder"):
            run_stages(*changed_args, out)

    for name in ("first", "first.json"):
        Path(out, name).rename(tmp_path / name)
    with pytest.raises(ValueError, match="^previous stage changed"):
        run_stages(docs.limit(1), stages, data_dir, out)


def test_changed_input_table_raises_or_recomputes_dependent_stages(
    spark, tmp_path, out
):
    def drop_banned(spark, docs, data_dir):
        return docs.join(
            spark.read.parquet(f"{data_dir}/banned.parquet"), "text", "left_anti"
        )

    def run_pipeline(first_transform, banned_text: str, **options) -> list[tuple]:
        documents(spark, [banned_text]).write.parquet(
            f"{tmp_path}/banned.parquet", "overwrite"
        )
        stages = [
            ("first", first_transform),
            Stage("ban", drop_banned, ["banned"]),
            ("last", capitalise),
        ]
        docs = documents(spark, ["a", "b"])
        return collect_rows(
            run_stages(docs, stages, str(tmp_path), out, **options).select("text")
        )

    assert run_pipeline(keep_texts, "a") == [("B",)]
    with pytest.raises(ValueError, match="^banned changed"):
        run_pipeline(break_down, "b")
    assert (
        run_pipeline(break_down, "b", recompute=True)
        == run_pipeline(break_down, "b")
        == [("A",)]
    )
    stage_dirs = sorted(path.name for path in Path(out).iterdir() if path.is_dir())
    assert stage_dirs == ["ban", "ban-2", "first", "last", "last-2"]


def test_rerun_retries_failed_write_and_cleans_up_temp_tables(spark, tmp_path, out):
    docs = store(documents(spark, ["a", "b"]))
    temp_tables = []

    def materialize(spark, docs, data_dir):
        temp_tables.append(store(docs))
        return temp_tables[-1]

    def write_and_fail_once(df, path):
        df.write.partitionBy("doc_id").parquet(path)
        if len(temp_tables) == 1:
            raise OSError("made up for the test")

    stages = [Stage("only", materialize, write=write_and_fail_once, folder="parts")]
    with pytest.raises(OSError):
        run_stages(docs, stages, str(tmp_path), out)
    assert sorted(collect_rows(run_stages(docs, stages, str(tmp_path), out))) == sorted(
        collect_rows(docs)
    )
    assert Path(out, "parts-2", "doc_id=1").exists()
    assert not [
        file
        for table in temp_tables
        for file in table.inputFiles()
        if exists(spark, file)
    ]


def test_fingerprint_depends_on_content_not_row_order(spark):
    def hash_rows(*rows: tuple) -> str:
        return fingerprint(
            spark.createDataFrame(rows, "a string, b string, c map<string,int>")
        )

    row_a = ("x", None, {"k": 1})
    row_b = (None, "x", {"k": 1})
    assert hash_rows(row_a, row_b) == hash_rows(row_b, row_a)
    assert (
        len(
            {
                hash_rows(),
                hash_rows(row_a),
                hash_rows(row_b),
                hash_rows(row_a, row_a),
                hash_rows(row_b, row_b),
            }
        )
        == 5
    )


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = releasing_shuffles(session)
    second_context = releasing_shuffles(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "false"


def test_small_batches_only_lowers_limits_and_restores_them_on_exit(spark):
    session = spark.newSession()
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    batch_rows_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(batch_bytes_key, "1k")
    with pytest.raises(OSError), small_batches(session):
        assert (
            session.conf.get(batch_bytes_key),
            session.conf.get(batch_rows_key),
        ) == ("1024", "256")
        raise OSError("made up for the test")
    assert (session.conf.get(batch_bytes_key), session.conf.get(batch_rows_key)) == (
        "1k",
        "4096",
    )
