"""What training brings to the driver; the texts are made up."""

from __future__ import annotations

from ordergate.llm import language


def test_training_makes_no_python_row_per_unit(spark, monkeypatch):
    docs = spark.createDataFrame([("red fox", "en"), ("roter fuchs", "de")], "text string, lang string")
    collected, frame = [], type(docs)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.extend(rows := collect(df)) or rows)
    model = language.train(docs)
    assert len(collected) == len(model.languages) == 2
    assert language.Detector(model).detect("the fox")[0] == "en"
