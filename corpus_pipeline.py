"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to the session's
shared directory and read back, so losing an executor recomputes at most part of one stage.

All stages except packing return rows unchanged and preserve all columns, regardless of their names.
Null and empty texts are duplicates of each other, and mixing drops them as they have no words.
Among repeated rows and tied duplicates, the smallest id is kept. Only packing splits long texts,
and it does so losslessly. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fadeout.llm.exact_dedup import drop_exact_duplicates
from fadeout.llm.near_dedup import drop_near_duplicates
from fadeout.llm.packing import pack_pieces
from fadeout.llm.queries import toxicity_model, training_mix, training_pieces
from fadeout.llm.tables import read_corpus_table
from fadeout.storage import create_scratch_dir, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the words."""
    return training_mix(docs).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_pieces(training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the data directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
