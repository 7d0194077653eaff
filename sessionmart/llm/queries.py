"""Queries that run each operator with production settings on a directory of `documents`, `labels` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm.byte_pairs import BytePairCodec, with_round_trip
from sessionmart.llm.language import fit_language_model, with_language
from sessionmart.llm.line_quality import fit_line_model, with_quality
from sessionmart.llm.mixing import assign_round_robin_weights, with_repetitions
from sessionmart.llm.near_duplicates import cluster_near_duplicates
from sessionmart.llm.secret_scan import PATTERN_KINDS, with_secrets
from sessionmart.llm.token_files import TextEncoder, read_token_files, write_token_files
from sessionmart.llm.token_ids import resolve_vocabulary_path
from sessionmart.llm.toxicity import fit_toxicity_model, with_toxicity
from sessionmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    label_by_rules,
    with_url_verdict,
)
from sessionmart.llm.words import word_count
from sessionmart.session import new_scratch_path, write_scratch_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def find_near_duplicate_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def find_secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def export_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    encoder = TextEncoder(
        resolve_vocabulary_path(WORD_VOCABULARY, vocabulary_dir), word_by_word=True
    )
    write_token_files(
        read_table(spark, input_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def audit_bpe_round_trips(
    spark: SparkSession, input_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_VOCABULARY, vocabulary_dir)
    )
    return with_round_trip(read_table(spark, input_dir, "documents"), codec).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def compute_source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    doc_sizes = write_scratch_table(docs, "sized")
    return with_repetitions(
        doc_sizes, assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS), "size"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def classify_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying counts and content share."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    model = fit_line_model(docs, read_table(spark, input_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def score_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    spans = F.transform(
        "offending", lambda sentence: F.concat_ws(":", sentence.start, sentence.end)
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.array_join(spans, ",").alias("offending"),
    )


def classify_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a model trained on a sample of rule-labelled pages."""
    pages = read_table(spark, input_dir, "pages")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    return with_url_verdict(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its id modulo `of`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
