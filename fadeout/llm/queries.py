"""Run the corpus operators with production settings over full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.llm import pii_candidates, secret_scan
from fadeout.llm.chosen_path import ChosenPathConfig
from fadeout.llm.exact_dedup import find_exact_duplicates
from fadeout.llm.fingerprints import fingerprint_documents
from fadeout.llm.html_extraction import extract_main_text
from fadeout.llm.license_scan import find_licenses
from fadeout.llm.mixing import MixResult, round_robin_weights, mix_sources
from fadeout.llm.near_dedup import find_near_duplicates
from fadeout.llm.packing import tokenize_into_pieces, pack_pieces
from fadeout.llm.pii import fit_pii_detector
from fadeout.llm.pii_examples import generate_synthetic_examples
from fadeout.llm.spans import span_report
from fadeout.llm.tables import read_corpus_table
from fadeout.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity

NEAR_DEDUP_CONFIG = ChosenPathConfig(threshold=0.85)


def training_mix(docs: DataFrame) -> MixResult:
    """Mix sources with round-robin weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return mix_sources(docs, round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces of at most 2048 byte-level BPE tokens, each with a CRC32 of its ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenize_into_pieces(docs, os.path.join(directory, "byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents that are not held out."""
    return fit_toxicity(docs, labels.filter(~held_out()))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses that each document quotes or names, with their positions and coverage."""
    return find_licenses(read_corpus_table(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials in each document, counted by rule and listed as ``kind:start:end``."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, sf_dir))
    return span_report(findings, secret_scan.RULES)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document, counted by rule and listed as ``kind:start:end``."""
    findings = fit_pii_detector(generate_synthetic_examples(spark)).find(
        read_corpus_table(spark, sf_dir)
    )
    return span_report(findings, pii_candidates.RULES)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_corpus_table(spark, sf_dir)
    scores = toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a sequence id and offset to every piece of every document."""
    return pack_pieces(training_pieces(read_corpus_table(spark, sf_dir)).drop("ids"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_corpus_table(spark, sf_dir)).usage()


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir))


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each document by sampling one in eight of its five-word shingles."""
    return fingerprint_documents(read_corpus_table(spark, sf_dir))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir), NEAR_DEDUP_CONFIG)
