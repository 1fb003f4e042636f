"""Documents are fetched from addresses built for each place."""

from stratoflow.sources.fetch import fetch_documents


def test_template_may_name_any_column(spark, tmp_path):
    (tmp_path / "north east").mkdir()
    (tmp_path / "north east" / "1.5,7.json").write_text("made-up body", encoding="utf-8")
    places = spark.createDataFrame(
        [(7, "Bergen", "north east", 1.5), (8, None, None, None)], "place_id int, query string, region string, lat double"
    )
    template = f"file://{tmp_path}/{{region}}/{{lat}},{{place_id}}.json"
    rows = {r.place_id: r for r in fetch_documents(places, template).collect()}
    assert (rows[7].query, rows[7].body, rows[7].error) == ("Bergen", "made-up body", None)
    assert rows[8].query is None and rows[8].body is None and rows[8].error
