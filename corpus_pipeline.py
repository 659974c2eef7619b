"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.

Stages process texts of any length without truncation and return empty output for empty input. All but the last
preserve every column, regardless of its name. The first stage drops null and empty texts; later stages pass them
through and produce no tokens for them. The second stage keeps one row per id and never treats rows with a null id as
duplicates.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.llm.bpe import encode_texts, load_byte_bpe
from strainloom.llm.corpus import materialize_and_cleanup, tokenizer_file
from strainloom.llm.decontamination import drop_contaminated
from strainloom.llm.near_duplicates import drop_near_duplicates
from strainloom.llm.privacy import mask_personal_data
from strainloom.llm.quality import filter_quality
from strainloom.llm.queries import BYTE_VOCABULARY, read_table, with_digests
from strainloom.session import build_session
from strainloom.sources.workspace import scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts are dropped as too short. Each row is evaluated independently on its full text, including
    duplicate rows and rows with a duplicate or null id. Preserves all columns; empty input returns empty output.
    """
    return filter_quality(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near duplicates.

    Full texts are compared, and texts without words never match. One row is kept per duplicate id, and all rows with a
    null id are kept. Preserves all columns; empty input returns empty output.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Each row is evaluated independently on its full text, including duplicate rows and
    rows with a duplicate or null id. Preserves all columns; empty input returns empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in the full text of each document, and recompute `n_chars` if the column exists.

    Null and empty texts are unchanged. Duplicate rows and rows with a null id are masked like any other. Preserves all
    rows and columns; empty input returns empty output.
    """
    masked_df = mask_personal_data(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each full text into packed token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Returns one row per input row, including duplicates and rows with a null
    id. Drops other columns; empty input returns empty output.
    """
    return with_digests(
        encode_texts(docs, load_byte_bpe(tokenizer_file(BYTE_VOCABULARY)), decode=True)
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each result is materialized as Parquet for the next stage. A stage's scratch tables are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, and remove its intermediate tables afterwards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
