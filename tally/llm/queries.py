"""The operators of this subpackage applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and covers the whole table it names. Tokenizer files come
from the folder in the environment variable ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_bpe import BpeColumns
from tally.llm.compression_quality import fit_compression_classifier
from tally.llm.embedding_links import embedding_links
from tally.llm.html_text import extract_text
from tally.llm.jaccard_join import jaccard_components
from tally.llm.language_mixture import fit_languages
from tally.llm.mixing import mix_sources
from tally.llm.pivot_clusters import pivot_clusters
from tally.llm.pseudo_likelihood import fit_masked_model
from tally.llm.quality_rules import base_failed, verdict, with_measures
from tally.llm.token_files import read_token_files, write_token_files
from tally.llm.url_filter import judge_urls
from tally.runtime import state_folder
from tally.sources.tables import read_table

# Parts of the web that are wanted or not: subdomains of a host, where the path starts as given.
URL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    bpe = BpeColumns(spark, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    documents = read_table(spark, tables_dir, "documents")
    return (
        documents.select("doc_id", bpe.encode("text").alias("ids"))
        .select("doc_id", "ids", bpe.decode("ids").alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to token files in the shared folder and read them back."""
    folder = state_folder(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    write_token_files(documents, folder, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it keeps to them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_measures(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        verdict().alias("kept"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh by the square root of their size, shuffled."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the documents.

    The held-out fifth, by the CRC-32 of the id, shows how well the scores fit texts whose labels were
    not used. A score below 0.3 predicts a bad text.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = fit_compression_classifier(documents, labels, label_col="quality")
    return documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from the languages given for two thirds of them.

    The held-out third, by the CRC-32 of the id, shows how well the predictions fit languages that were
    not used.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or in a chain."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and survivor for every embedding, at a cosine of 0.95."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of all documents, in total and per character."""
    documents = read_table(spark, tables_dir, "documents")
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return documents.select(
        "doc_id", n_chars.alias("n_chars"), fit_masked_model(documents).score("text").alias("log_likelihood")
    ).withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif("n_chars", F.lit(0)))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, in integer arithmetic."""
    return pivot_clusters(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, dimensions=64)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules allow or block the URL of every web page; pages that no rule covers are allowed."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(URL_RULES)).drop("url")
