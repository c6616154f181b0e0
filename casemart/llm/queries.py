"""Queries that run the corpus operators over the full tables in a data directory.

documents.parquet     doc_id, text, lang, source, n_chars
labels.parquet        doc_id, quality, toxic: 0 or 1, for a subset of the documents
embeddings.parquet    vec_id, embedding
pages.parquet         page_id, url; the trailing number in the URL path is the doc_id of the page's text
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from casemart.llm.language import identify_language, train_language_profiles
from casemart.llm.language_model import score_texts, train_language_model
from casemart.llm.minhash import MinHash
from casemart.llm.mixing import Mix, mix_sources
from casemart.llm.near_duplicates import find_near_duplicate_groups
from casemart.llm.neighbours import build_index, find_nearest_neighbours
from casemart.llm.pieces import PieceTokenizer
from casemart.llm.quality_classifier import (
    THRESHOLD,
    score_quality,
    train_quality_classifier,
)
from casemart.llm.quality_rules import (
    apply_quality_rules,
    with_document_statistics,
    train_quality_rules,
)
from casemart.llm.repeats import remove_repeated_spans
from casemart.llm.sampling import in_fold
from casemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    fit_reputation,
    extract_path,
)
from casemart.operators.lookup import Lookup, join_lookups
from casemart.storage.scratch import materialize

REPEAT_WINDOW_WORDS = 35
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def statement(query_name: str) -> str:
    """Load the reference DuckDB SQL for a query with an exact result. The SQL expects the tables as views."""
    return files(__package__).joinpath("sql", f"{query_name}.sql").read_text("utf-8")


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, with source weights cycling 5, 2, 1 and each document used at most twice."""
    return mix_sources(docs, weights=(5, 2, 1), total_share=1.5, max_repeats=2)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_hash", xxhash64("text")
    )
    return (
        PieceTokenizer()
        .encode(docs, keep=["doc_id", "text_hash"], and_decode=True)
        .select(
            "doc_id",
            coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
            (xxhash64("decoded") == col("text_hash")).alias("round_trip"),
            "piece_ids",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are excluded from training (`held_out`)."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 3, 1)
    )
    profiles = train_language_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. One quarter are excluded from training (`held_out`)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    classifier = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the hard thresholds and the boosted trees."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_document_statistics(docs).drop("text"))
    forest = train_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(statistics, forest).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. One tenth of the documents are excluded from training (`held_out`)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 10, 0)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.classes.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    usage = standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each page's URL is allowed. Pages labelled low quality or toxic lower the host's reputation."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1).alias("is_bad")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad)
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d+)(/|\.html)?$", 1
    ).try_cast("long")
    labelled_pages = join_lookups(
        pages.withColumn("doc_id", doc_id), Lookup(labels, ["doc_id"]), row_id="page_id"
    )
    classified = classify_urls(pages, fit_reputation(labelled_pages), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated spans and a hash of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        REPEAT_WINDOW_WORDS,
    )
    # Normalise whitespace. The pattern skips single spaces, which are the common case.
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
