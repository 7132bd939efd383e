"""Odd pages, scripts and tables that once lost text, made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm.html_text import default_weights, main_text
from tally.llm.language_mixture import fit_languages
from tally.llm.quality_rules import verdict, with_measures


@pytest.mark.parametrize("tag", ["<video-player>", "<title-bar>", "<svg/>", '<svg class="icon" />'])
def test_custom_and_self_closed_elements_do_not_swallow_the_page(tag):
    words = "some words of the article that matter to its readers"
    assert main_text(f"<html><body><article><p>{words}</p>{tag}<p>{words}</p></article></body></html>", default_weights()) == f"{words}\n{words}"


def test_numbers_are_no_letters(spark):
    table = spark.createDataFrame([("the cat", "en"), ("le chat", "fr")], "text string, lang string")
    odd = spark.createDataFrame([("½ ²",), ("①②",), ("Ⅷ",), ("é",), ("",), (None,)], "text string")
    found = odd.select(fit_languages(table).predict("text")["lang"]).collect()
    assert [row[0] == "und" for row in found] == [True, True, True, False, True, True]


def test_scripts_without_stop_words_are_not_judged_by_them(spark):
    texts = [" ".join(f"{word}{k}" for k in range(60)) for word in ("слово", "word")]
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [row[0] for row in with_measures(table).select(verdict()).collect()] == [True, False]


def test_filtering_stages_keep_clashing_columns_and_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("n_words", F.lit("mine"))
    kept = corpus_pipeline.keep_clean_texts(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert {row["n_words"] for row in kept.collect()} == {"mine"}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), small_dir).collect() == [], name


def test_null_texts_and_repeated_rows_pass_through_the_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(50)
    docs = docs.union(docs).union(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_dir).collect()
