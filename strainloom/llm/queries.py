"""Report queries that run each corpus operator on a directory of tables, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.llm import quality
from strainloom.llm.bpe import encode_texts, load_byte_bpe
from strainloom.llm.corpus import tokenizer_file
from strainloom.llm.decontamination import find_contamination
from strainloom.llm.digests import id_list_digests
from strainloom.llm.jaccard_join import JaccardJoin
from strainloom.llm.language_id import identify_languages, learn_languages
from strainloom.llm.language_model import score_documents
from strainloom.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    leaf_hash,
    proof_digest,
)
from strainloom.llm.near_duplicates import find_near_duplicates
from strainloom.llm.prefix_trie import build_prefix_trie
from strainloom.llm.privacy import ENTITY_PATTERNS, find_personal_data
from strainloom.llm.repeats import remove_repeats
from strainloom.llm.token_counts import count_tokens, load_prefix_counter
from strainloom.llm.url_filter import ALLOW, BLOCK, build_url_index, evaluate_urls

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte matches with earlier documents, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Pages that match no rule are allowed."""
    rules = spark.range(1).select(
        F.explode(F.lit([list(rule) for rule in URL_RULES])).alias("rule")
    )
    index = build_url_index(
        rules.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )
    return evaluate_urls(read_table(spark, data_dir, "pages"), index)


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on an 80% split of the documents."""
    vocabulary = load_byte_bpe(tokenizer_file(BYTE_VOCABULARY))
    return score_documents(
        read_table(spark, data_dir), vocabulary, held_out=in_fold(1, 5)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    measures = (
        quality.N_WORDS,
        quality.WORD_CHARS,
        quality.N_SYMBOLS,
        quality.N_DUP_LINES,
        quality.N_REPEAT_WORDS,
    )
    is_too_short, is_repetitive = (
        rule.rejects(F.col(rule.measure.name), F.col("n_words"))
        for rule in (quality.TOO_SHORT, quality.REPETITIVE)
    )
    quality_df = quality.evaluate_quality(read_table(spark, data_dir), report=measures)
    count_cols = [measure.name for measure in measures]
    return quality_df.select(
        "doc_id",
        *count_cols,
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which items match."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of the document fits in one context window."""
    counter = load_prefix_counter(tokenizer_file(PIECE_VOCABULARY))
    return count_tokens(read_table(spark, data_dir), counter, CONTEXT_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of a 75% split of the documents."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(read_table(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, and all spans to mask formatted as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*ENTITY_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of each document's token ids and decoded text, and drop the decoded text."""
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests, "ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the text they decode to."""
    vocabulary = load_byte_bpe(tokenizer_file(BYTE_VOCABULARY))
    return with_digests(
        encode_texts(read_table(spark, data_dir), vocabulary, decode=True)
    ).drop("ids")


def shared_openings(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversation prefix trie, with a digest of the ids of conversations ending there."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    nodes = trie.nodes.join(
        id_list_digests(trie.ends, node_keys, "member"), node_keys, "left"
    )
    ends_digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select(
        *node_keys,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        ends_digest,
        "n_ends",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component from an exact Jaccard join on five-word shingles at threshold 0.8."""
    return JaccardJoin(read_table(spark, data_dir)).components()


def verify_manifest_proofs(docs: DataFrame, received_col: str) -> DataFrame:
    """Return each document's manifest digests and whether the text in `received_col` verifies against the root."""
    claimed_leaf = leaf_hash(
        [received_col if field == "text" else field for field in DOCUMENT_FIELDS]
    )
    manifest = build_manifest(docs, carry=[claimed_leaf.alias("claimed")])
    return manifest.verify(manifest.leaves(), "claimed").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        "folded_root",
        "verified",
    )
