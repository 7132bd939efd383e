"""From raw documents to token ids: the corpus operators as a pipeline of stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which ``run`` writes as Parquet
and reads again as the documents of the next stage. All stages but the last return the columns of
``docs``; rows they leave out do not come back. The tokenizer's rank file lies in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_bpe import BpeColumns
from tally.llm.clusters import small
from tally.llm.compression_quality import fit_compression_classifier
from tally.llm.jaccard_join import jaccard_components
from tally.llm.mixing import mix_sources
from tally.llm.quality_rules import verdict, with_measures
from tally.runtime import state_folder
from tally.sources.tables import read_table

# Documents that are less likely than this to be good go.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the table ``labels`` does not call bad."""
    model = fit_compression_classifier(docs, read_table(spark, tables_dir, "labels"), label_col="quality")
    return docs.where(model.score("text") >= LEAST_QUALITY)


def keep_clean_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that keep to the rules on length, symbols, stop words and repetition."""
    # The document travels as one struct, as its columns may bear the names of the measures.
    return with_measures(docs.select(F.struct("*").alias("doc"), "text")).where(verdict()).select("doc.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies.

    Near copies have four fifths of their five-word shingles in common. Documents without an id stay,
    and rows that share an id stay or go together.
    """
    components = jaccard_components(docs, width=5, percent=80)
    repeats = components.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(small(repeats), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh by the square root of their size, shuffled."""
    return mix_sources(docs, weights=0.5)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens, restored``: token ids, and whether decoding them gives the text back."""
    bpe = BpeColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", text.cast("binary").alias("text"), bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), (bpe.decode("ids") == F.col("text")).alias("restored")
    )


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("quality_rules", keep_clean_texts),
    ("near_duplicates", keep_distinct_texts),
    ("source_mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each leaves its rows in the shared state folder."""
    folder = state_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
