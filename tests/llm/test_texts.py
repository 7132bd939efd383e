"""Quality, language, likelihood, mixing and web-page operators on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import pseudo_likelihood, queries
from tally.llm.compression_quality import fit_compression_classifier
from tally.llm.html_text import Weights, extract_text, main_text
from tally.llm.language_mixture import fit_languages
from tally.llm.mixing import _poisson, _uniform, mix_sources
from tally.llm.pseudo_likelihood import fit_masked_model
from tally.llm.quality_rules import base_failed, verdict, with_measures

# Made-up texts for the odd cases: null, empty, blank, repeated windows and lines, one very long text.
ODD = [None, "", " \n\t ", "a b", "a b c", "a b c a b c", "a a a a", "x " * 30_000, "é #b c\n\nq\nq\n q\nq", "a\x0bb\x0cc"]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_measures_equal_plain_counting(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame(list(enumerate(ODD, 10**6)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in with_measures(table.union(odd)).collect():
        assert tuple(row[name] for name in names) == counted(row["text"]), row["doc_id"]


def test_verdict_and_clashing_names(spark):
    good = " ".join(f"the word{k}" for k in range(40))
    rows = [(1, good, 7), (2, "the word", 7), (3, good.replace("word", "#word"), 7), (4, "over again " * 50, 7)]
    measured = with_measures(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    found = {r["doc_id"]: (r["failed"], r["kept"]) for r in measured.select("doc_id", base_failed().alias("failed"), verdict().alias("kept")).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False)}


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    sizes = {"large": 6000, "small": 500, None: 1500}
    rows = [(f"{source}-{k}", source) for source, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows, "key string, source string").withColumn("order", F.lit(1))
    mixed = mix_sources(table, {"large": 1, "small": 1, None: 2}, key_col="key")
    shares = {r["source"]: r["count"] / len(rows) for r in mixed.groupBy("source").count().collect()}
    for source, share in {"large": 0.25, "small": 0.25, None: 0.5}.items():
        assert abs(shares[source] - share) < 0.03
    again = mix_sources(table.repartition(5), {"large": 1, "small": 1, None: 2}, key_col="key")
    assert Counter(r["key"] for r in mixed.collect()) == Counter(r["key"] for r in again.collect())
    assert mixed.columns == table.columns
    assert mix_sources(table.where("false"), 0.5, key_col="key").collect() == []
    with pytest.raises(ValueError, match="weight above 0"):
        mix_sources(table, {"absent": 1}, key_col="key")


def test_poisson_draws_have_equal_mean_and_variance(spark):
    draws = spark.range(50_000).select(_poisson(F.lit(2.5), _uniform(F.lit(1), F.col("id"))).alias("n"))
    mean, variance = draws.agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(mean - 2.5) < 0.05
    assert abs(variance - 2.5) < 0.1


def test_quality_scores_fit_held_out_labels(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = queries.quality_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    good = [r["predicted"] for r in scored if r["quality"] == 1]
    bad = [r["predicted"] for r in scored if r["quality"] == 0]
    assert np.mean(good) > 0.95
    assert np.mean(bad) < 0.3


def test_quality_of_odd_texts_and_missing_classes(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    model = fit_compression_classifier(documents, labels, label_col="quality")
    odd = spark.createDataFrame([(text,) for text in ODD], "text string")
    scores = [r["score"] for r in odd.select(model.score("text").alias("score")).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    with pytest.raises(ValueError, match="both classes"):
        fit_compression_classifier(documents, labels.where("quality = 1"), label_col="quality")


def test_languages_fit_held_out_documents(spark, mid_dir):
    given = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, mid_dir).join(given, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97


def test_mixed_texts_name_both_languages(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").where("length(text) > 2000")
    model = fit_languages(documents)
    text = {r["lang"]: r["text"][:2000] for r in documents.select("lang", "text").collect()}
    shares = model.languages_of(text["de"] + " " + text["es"])
    assert set(shares) == {"de", "es"}
    assert all(0.3 < share < 0.7 for share in shares.values())
    assert model.languages_of("123 ... !") == {"und": 0.0}
    odd = spark.createDataFrame([(text,) for text in ODD], "text string")
    assert odd.select(model.predict("text").alias("p")).select("p.lang").collect()[0]["lang"] == "und"
    assert fit_languages(documents.where("false")).languages_of("some text") == {"und": 0.0}


def test_likelihood_prefers_real_order(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = fit_masked_model(documents)
    rng = random.Random(2)
    texts = [r["text"] for r in documents.where("length(text) > 100").limit(50).collect()]
    wins = sum(model.log_likelihood(text) > model.log_likelihood("".join(rng.sample(text, len(text)))) for text in texts)
    assert wins >= 48
    odd = spark.createDataFrame([(text,) for text in ODD], "text string")
    scores = [r["score"] for r in odd.select(model.score("text").alias("score")).collect()]
    assert scores[:2] == [0.0, 0.0]
    assert all(score < 0 for score in scores[2:])


def test_likelihood_prefers_real_order_of_words(spark):
    # Made-up words that all begin and end alike, so that only whole words tell their order.
    words = [f"tt{middle}tt" for middle in ("ab", "ec", "id", "of", "ug")] * 40
    model = fit_masked_model(spark.createDataFrame([(" ".join(words[k:]),) for k in range(20)], "text string"), passes=10)
    mixed = random.Random(2).sample(words, len(words))
    assert model.log_likelihood(" ".join(words)) > model.log_likelihood(" ".join(mixed)) + 100


def test_likelihood_judges_texts_in_a_rare_script(spark, mid_dir):
    # A made-up text, the only one in its script.
    text = "Вода в озере поднялась, и лодки стояли у берега. Лодки стояли в воде, и озеро поднялось до берега. " * 3
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("text")
    model = fit_masked_model(documents.union(spark.createDataFrame([(text,)], "text string")))
    letters = "".join(random.Random(2).sample(text.replace(" ", ""), len(text.replace(" ", ""))))
    assert model.log_likelihood(text.replace(" ", "")) > model.log_likelihood(letters)
    assert model.log_likelihood(text) > model.log_likelihood(" ".join(letters[at : at + 5] for at in range(0, len(letters), 5))) + 100


def test_every_position_is_learned_from_and_the_vocabulary_grows(spark):
    texts = [(" ".join(f"w{k % n}" for k in range(40 * n)),) for n in (5, 50)]
    few, more = (fit_masked_model(spark.createDataFrame(rows, "text string")) for rows in (texts[:1], texts))
    assert len(few.numbers) < len(more.numbers)
    assert few.n_positions == 200
    assert more.n_positions == 2200


def test_likelihood_equals_one_position_at_a_time(spark):
    texts = ["a b c, a b d. " * 30, "c", "x" * 100 + " b", "水位 up", "a b c " * 20_000]
    model = fit_masked_model(spark.createDataFrame([(text,) for text in texts], "text string"))
    network = pseudo_likelihood.Network.of(model.parameters.astype("float64"))

    def plainly(text):
        pieces = [piece for part in pseudo_likelihood.cut(text) for piece in part]
        assert "".join(pieces) == text
        numbers = [0, 0, 0, *(model.numbers.get(piece, 1) for piece in pieces), 0, 0, 0]
        total = 0.0
        for at, piece in enumerate(pieces, 3):
            beside = np.concatenate([network.vectors[numbers[at + k]] for k in (-3, -2, -1, 1, 2, 3)])
            odds = np.exp(np.tanh(beside @ network.window + network.window_bias[0]) @ network.output + network.output_bias[0])
            total += np.log(odds[model.class_of[numbers[at]]] / odds.sum()) + model.within[numbers[at]]
            if numbers[at] == 1:
                total += model.spelling.log_probability([piece])
        return total

    expected = [plainly(text) for text in texts]
    assert np.allclose(model.log_likelihoods([*texts, None, ""]), [*expected, 0, 0], rtol=1e-4)


def test_network_learns_along_its_gradients():
    rng = np.random.default_rng(1)
    model = pseudo_likelihood.MaskedModel([f"w{k}" for k in range(90)], np.arange(90.0, 0, -1), 5, None)
    trainer = pseudo_likelihood.Trainer(rng.normal(scale=0.3, size=model.parameters.shape), model.class_of)
    numbers = np.array([0, 0, 0, *rng.permutation(np.arange(1, 40)), 0, 0, 0], np.int32)
    slopes = trainer.gradients(numbers)[1]
    places = [(name, tuple(rng.integers(0, getattr(slopes, name).shape))) for name in slopes._fields[:-1] for _ in range(5)]
    for name, place in [*places, ("vectors", (7, 3)), ("vectors", (20, 0))]:
        values = getattr(trainer.network, name)
        at = (numbers[place[0]], place[1]) if name == "vectors" else place
        before, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = before + step
            losses.append(trainer.gradients(numbers)[0])
        values[at] = before
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(getattr(slopes, name)[place], rel=1e-3, abs=1e-5)


def test_loss_falls_on_texts_not_yet_seen(spark):
    # Made-up sentences whose words follow from the words beside them.
    rng = random.Random(4)
    rows = [(" ".join(f"{who} {who}s {rng.choice('xyz')}" for who in rng.choices(("cat", "dog", "owl", "elk"), k=200)),) for _ in range(400)]
    losses = fit_masked_model(spark.createDataFrame(rows, "text string")).losses
    assert len(losses) == 4
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] < 0.8 * losses[0]


def test_likelihood_of_an_empty_table(spark):
    model = fit_masked_model(spark.createDataFrame([(None,), ("",)], "text string"))
    assert model.log_likelihood("") == 0
    assert np.isfinite(model.log_likelihood("any text")) and model.log_likelihood("any text") < 0


# Made-up pages: unclosed tags, an advert inside the article, and text without any markup.
PAGES = {
    "<nav><p>Menu</p></nav><article><h1>A &amp; B</h1><p>One  <b>two</b>\n three<p>Four<div class='ad'>Buy</div>"
    "<script>var x = '</p>';</script><p>Five</article><footer>End</footer>": "A & B\nOne two three\nFour\nFive",
    "<body><h1>Plain</h1><ul><li>x<li>y</ul><form><p>Search</p></form></body>": "Plain\nx\ny",
    "no markup, 1 < 2": "no markup, 1 < 2",
    "<div class='comments'><p>Only a comment</p></div>": "",
    "<body class='has-sidebar'><div class='site'><header class='site-header'><p>Menu</p></header><main class='site-main'>"
    "<article><header class='entry-header'><h1>Title</h1></header><p>Some text</p></article></main>"
    "<div class='sidebar'><p>Other</p></div></div></body>": "Title\nSome text",
    "<div class='site'><p>All of it</p></div>": "All of it",
    "<!-- <p>hidden</p> --><p title='a > b'>seen</p": "seen",
    "": "",
}


def test_main_text_of_pages(spark):
    weights = Weights()
    for page, text in PAGES.items():
        assert main_text(page, weights) == text
    rows = spark.createDataFrame([(None,), *((page,) for page in PAGES)], "html string")
    assert [r["text"] for r in rows.select(extract_text("html").alias("text")).collect()] == ["", *PAGES.values()]
