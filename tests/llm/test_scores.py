"""Quality, language, toxicity and page extraction: held-out accuracy and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terracarbon.llm import language_id, quality, toxicity
from terracarbon.llm.main_text import extract_main_text, main_text
from tests.conftest import data_root


def _held_out(spark, found, label, size="sf0.01"):
    root = data_root(size)
    table = "documents" if label == "lang" else "labels"
    truth = spark.read.parquet(f"{root}/{table}.parquet").select("doc_id", F.col(label).alias("truth"))
    return found.where("held_out").join(truth.where("truth is not null"), "doc_id")


@pytest.mark.parametrize(
    ("job", "label", "guess", "least"),
    [
        (language_id.run_language_id, "lang", "lang_pred", 0.98),
        (quality.run_quality, "quality", "predicted", 0.95),
        (toxicity.run_toxicity, "toxic", "predicted", 0.9),
    ],
)
def test_held_out_accuracy(spark, job, label, guess, least):
    rows = _held_out(spark, job(spark, data_root("sf0.01")), label)
    assert rows.agg(F.avg((F.col(guess) == F.col("truth")).cast("int"))).first()[0] >= least


def test_toxic_texts_are_found_and_others_left_alone(spark):
    """Most texts are clean, so accuracy alone would also reward a model that never finds anything."""
    rows = _held_out(spark, toxicity.run_toxicity(spark, data_root("sf0.1")), "toxic", "sf0.1")
    found, toxic, both = rows.agg(F.sum("predicted"), F.sum("truth"), F.sum(F.col("predicted") * F.col("truth"))).first()
    assert both >= 0.85 * toxic
    assert both >= 0.85 * found


def test_scores_of_odd_rows_and_empty_tables(docs, nothing):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    assert scored.where("toxicity between 0 and 1").count() == docs.count()
    model = quality.fit_quality_model(nothing, docs, 0.8)
    assert quality.score_quality(docs, model).where("quality_score between 0 and 1").count() == docs.count()
    found = language_id.identify_language(docs, language_id.fit_language_model(docs))
    assert {r[0] for r in found.where("text is null or trim(text) = ''").select("lang_pred").collect()} == {"und"}
    assert language_id.identify_language(nothing, language_id.fit_language_model(nothing)).count() == 0


# A page made up for the test.
PAGE = """<html><head><title>Site</title><script>var a = "<p>x</p>";</script></head><body class="with-sidebar">
<header><a href="/">Home</a></header><div class="cookie-notice">We use cookies.</div>
<main><h1>The tides</h1><p>The sea rises and falls twice a day as the moon and the sun pull on it, and this is
 well known &amp; measured.<p>Short end.<form><input>Sign up</form><div id="comments"><p>The best article of them all, I have read it
 to the end and it was good.</p></div></main><aside>More to read</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text_leaves_the_frame_out():
    text = extract_main_text(PAGE)
    assert text.split("\n\n") == [
        "The tides",
        "The sea rises and falls twice a day as the moon and the sun pull on it, and this is well known & measured.",
        "Short end.",
    ]
    assert extract_main_text(None) == extract_main_text("") == extract_main_text("<p> </p>") == ""
    assert extract_main_text("a < b & c") == "a < b & c"


RUNNING = "The sea rises and falls twice a day as the moon and the sun pull on it, and this is well known. " * 3


def test_main_text_keeps_a_page_inside_one_form():
    # Made-up page as some servers write it, with a second form that does belong to the frame.
    page = f'''<body><form id="page" action="/"><div class="nav">Home</div><h1>Tides</h1><p>{RUNNING}</p><input>
    <p>End of it.</p></form><form><label>Your name and mail</label></form></body>'''
    assert extract_main_text(page).split("\n\n") == ["Tides", RUNNING.strip(), "End of it."]


def test_main_text_keeps_titles_and_links_of_the_article(spark):
    page = f'''<article><header class="post-header"><h1>Tides</h1></header><div class="entry-header">By Ann</div>
    <p>{RUNNING}</p><p><a href="x">The whole table of tides of this harbour for all of the year</a></p>
    <ul><li><a>One</a></li><li><a>Two</a></li></ul><div class="share">Share</div></article>'''
    table = "The whole table of tides of this harbour for all of the year"
    expected = ["Tides", "By Ann", RUNNING.strip(), table, "One", "Two"]
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old")], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: "\n\n".join(expected), 2: ""}
    assert main_text(pages.limit(0)).count() == 0
