"""Test that fitting the language ID model never collects the whole sample at once."""

from random import Random

import numpy as np

from courseloom.llm import language_id

ALPHABETS = {
    "latin": "abcdefghijklmnopqrstuvwxyz ",
    "greek": "αβγδεζηθικλμνξοπρστυφχψω ",
}


def test_sample_is_collected_in_batches_without_changing_model(spark, monkeypatch):
    # Synthetic texts of random letters, which produce many distinct n-grams.
    rows = [
        (doc_id, "".join(Random(doc_id).choices(letters, k=3_000)), lang)
        for doc_id, (lang, letters) in enumerate([*ALPHABETS.items()] * 100)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    baseline = language_id.fit_language_model(docs_df)
    batches = []
    original_to_arrow = type(docs_df).toArrow

    def to_arrow_spy(df):
        batches.append(original_to_arrow(df))
        return batches[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    monkeypatch.setattr(language_id, "FETCHED_BYTES", 1 << 20, raising=False)
    model = language_id.fit_language_model(docs_df)
    assert max(batch.nbytes for batch in batches) < 1 << 20
    assert (
        np.array_equal(model.weights, baseline.weights)
        and model.temperature == baseline.temperature
    )
    assert model.predict(docs_df, ["lang"]).filter("lang = lang_pred").count() == len(
        rows
    )
