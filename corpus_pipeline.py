"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing, and tokenization.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct, when

from casemart.llm.near_duplicates import drop_near_duplicates
from casemart.llm.pieces import PieceTokenizer
from casemart.llm.quality_classifier import keep_good, train_quality_classifier
from casemart.llm.queries import REPEAT_WINDOW_WORDS, read_table, standard_mix
from casemart.llm.repeats import remove_repeated_spans
from casemart.session import session_builder
from casemart.storage.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the compression-based quality classifier on the labels table and keep the documents it accepts.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped together. If the labels
    do not cover both classes, the classifier cannot discriminate and all documents are kept.
    """
    return keep_good(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id and one row per id.

    Documents with no words or a null id are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated span and drop documents that lose all their words.

    Documents with no repeated spans, including null and empty texts, are unchanged. `n_chars` is recomputed for
    modified documents.
    """
    metadata_struct = struct("*").dropFields("text").alias("rest")
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", metadata_struct), REPEAT_WINDOW_WORDS
    )
    is_unchanged = col("n_removed") == 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_unchanged, col("rest.n_chars")).otherwise(
            length("text")
        )
    retained_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, emitting each zero, one, or two times with its original id.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    return standard_mix(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids. Null text yields null; empty text yields no ids."""
    encoded_df = PieceTokenizer().encode(docs, keep=["doc_id", "source"])
    return encoded_df.withColumn(
        "n_pieces", coalesce(array_size("piece_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.data).write.parquet(arguments.output)
