"""Five-stage pipeline that turns raw documents into token ids for a training mix.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except the
last preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm.byte_pairs import BytePairCodec, with_token_ids
from sessionmart.llm.language import fit_language_model, filter_by_language
from sessionmart.llm.mixing import mix_sources, assign_round_robin_weights
from sessionmart.llm.near_duplicates import drop_near_duplicates
from sessionmart.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS, read_table
from sessionmart.llm.secret_scan import mask_secrets
from sessionmart.llm.token_ids import resolve_vocabulary_path
from sessionmart.llm.words import word_count
from sessionmart.session import build_session, write_scratch_table


def recognise_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents that clearly match none of them.

    Texts that are null, empty or have no letters are dropped. A null `lang` only excludes a document from training.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No rows are dropped, and null text stays null."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the weights 5, 2 and 1, assigned round-robin.

    Upsampled copies keep their id. Documents with a null source are treated as a separate source.
    """
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids` and their count, `n_tokens`. Null text produces no ids."""
    return with_token_ids(
        docs, BytePairCodec.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    ).drop("text")


STAGES = [
    ("language_id", recognise_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", balance_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared scratch space as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
