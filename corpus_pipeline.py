"""From raw documents to a tokenized training mix: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the document schema. See each underlying operator for its handling of nulls, empty texts, ties and duplicate
rows. Empty input produces empty output, and extra columns pass through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pacelake.llm import exact_dedup, mixing, queries, simhash, toxicity
from pacelake.session import build_session, new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return mixing.mix_documents(docs, queries.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids and digests of the ids and the decoded bytes."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, writing each result to `<output>/<stage>` and reading it back for the next.

    `output` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
