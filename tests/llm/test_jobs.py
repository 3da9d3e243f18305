import random
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rowferry.llm import jobs, jobs_sql
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, random_words
from tests.support import assert_matches_sql, collect_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "source", *CONFLICTING_COLUMNS], pa.string()),
        "tags": pa.map_(pa.string(), pa.list_(pa.int32())),
        "a.b": pa.binary(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_tables(data_dir, **rows_by_table: list[dict]) -> str:
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_copy_groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
    ],
    ids=["near copies", "benchmark overlap", "URL verdicts"],
)
def test_jobs_match_reference_sql(spark, generated_dir, job, statement):
    assert_matches_sql(job(spark, generated_dir), statement, generated_dir)


def test_shard_manifest_and_source_mix_for_two_documents(spark, tmp_path):
    docs = [{"doc_id": 1, "text": "é b"}, {"doc_id": 2}]
    data_dir = write_tables(tmp_path, documents=docs)
    manifest = jobs.shard_manifest(spark, data_dir).drop("shard")
    assert sorted(collect_rows(manifest)) == [
        (1, 12, zlib.crc32("é b".encode()), "rows", 0, None),
        (2, 8, 0, "rows", 0, None),
    ]
    mix = jobs.source_mix(spark, data_dir)
    assert sorted(collect_rows(mix)) == [(1, 2, 2, 2, 2, 1), (2, 0, 2, 2, 0, 0)]


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path, out):
    rng = random.Random(0)
    clean_texts = [" ".join(random_words(rng, 80)) for _ in range(300)]
    question = " ".join(random_words(rng, 20))
    # The toxic text is synthetic test data.
    removed_by_stage = {
        "toxicity": [
            " ".join(random_words(rng, 50)) + " stupid idiot" for _ in range(30)
        ],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[1] + " and more",
            "Well, " + clean_texts[1],
        ],
        "decontamination": [" ".join([question, *random_words(rng, 100)])],
    }
    texts = [
        *clean_texts,
        *EDGE_CASE_TEXTS,
        *(text for stage_texts in removed_by_stage.values() for text in stage_texts),
    ]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(["a", "b", "b", None]),
            "key": "mine",
        }
        for doc_id, text in enumerate(texts)
    ]
    docs = [{**doc, "tags": [("n", [1, None])]} for doc in docs]
    docs[3]["doc_id"] = None
    docs[texts.index(clean_texts[0], 1)] = docs[0]
    data_dir = write_tables(
        tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": question}]
    )
    corpus_pipeline.main([data_dir, out])
    shard_rows = spark.read.parquet(f"{out}/shards").collect()

    expected_counts = Counter(texts)
    for stage, removed in removed_by_stage.items():
        table = pq.read_table(f"{out}/{stage}")
        assert table.column_names == list(SCHEMAS["documents"])
        expected_counts -= Counter(removed)
        assert Counter(table["text"].to_pylist()) == expected_counts
    mixed_counts = Counter(pq.read_table(f"{out}/mixing")["doc_id"].to_pylist())
    assert set(mixed_counts.values()) == {1, 2, 3}
    assert Counter(row["doc_id"] for row in shard_rows) == mixed_counts
    assert {row["shard"] + 24 * row["slot"] for row in shard_rows} == set(
        range(len(shard_rows))
    )
    assert {row["key"] for row in shard_rows} == {"mine"}
    assert all(row["tags"] == {"n": [1, None]} for row in shard_rows)

    assert corpus_pipeline.run(spark, data_dir, out).count() == len(shard_rows)
    contaminated_text = next(
        row["text"] for row in shard_rows if row["text"] in clean_texts
    )
    write_tables(
        tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": contaminated_text}]
    )
    with pytest.raises(ValueError, match="^benchmark changed"):
        corpus_pipeline.run(spark, data_dir, out)
    corpus_pipeline.main([data_dir, out, "--recompute"])
    assert contaminated_text not in pq.read_table(f"{out}/shards-2")["text"].to_pylist()
    recomputed_stages = {path.stem for path in Path(out).glob("*-2.json")}
    assert recomputed_stages == {"decontamination-2", "mixing-2", "sharding-2"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
