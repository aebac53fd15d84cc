import hashlib

import corpus_pipeline
from pacelake.session import create_local_df
from tests.comparing import values
from tests.llm.corpus import documents, make_text


def write_tables(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grumblefink" is a made-up toxic term for this test.
    toxic = [
        (doc_id, f"{make_text(doc_id, 20)} grumblefink", "web") for doc_id in range(60)
    ]
    clean = [
        (doc_id, make_text(doc_id, 20), ("web", "books", None)[doc_id % 3])
        for doc_id in range(60, 300)
    ]
    long_doc = (300, make_text(300, 30_000), "web")
    distinct = [*clean, long_doc, (301, "", None), (None, "without an id", "web")]
    near_duplicate = (302, f"{long_doc[1]} more", "web")
    duplicates = [clean[0], (303, clean[1][1], "web"), (304, None, None)]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    write_tables(
        spark, tmp_path, [*toxic, *distinct, near_duplicate, *duplicates], labels
    )

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    *outputs, _ = (
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(output.dtypes == documents(spark, []).dtypes for output in outputs)
    columns = "doc_id", "text", "source", "score"
    for output, expected_rows in zip(
        outputs,
        (
            [*distinct, near_duplicate, *duplicates],
            [*distinct, near_duplicate],
            distinct,
        ),
        strict=False,
    ):
        assert values(output, *columns) == values(
            documents(spark, expected_rows), *columns
        )

    mixed = values(outputs[3], "doc_id", "text", "source")
    assert set(mixed) == set(distinct)
    assert all(mixed.count(row) == 2 for row in clean if row[2] != "web")
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text, _ in mixed
    ]
    assert values(result, "doc_id", "decoded_sha256") == digests


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
