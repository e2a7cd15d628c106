"""Marker colours, display labels and coordinate text."""
from airledger.operators.quality import coord_text_validation
from airledger.schemas import COORD_INPUTS


def test_coordinate_text(spark):
    import datetime as dt
    texts = ["41.162, -74.942", "90,180", "40.7abc, -74", "41.162", "1,2,3", "91, 0", "0, -181", "x, y", None,
             "1e3, 0", "\t39.0 , -76.5\t", "−40, 10", "４０, 10"]
    df = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)], COORD_INPUTS)
    got = [r.status for r in coord_text_validation(df).orderBy("input_id").collect()]
    assert got == ["ok", "ok", "ok", "wrong_parts", "wrong_parts", "invalid", "invalid", "invalid", "wrong_parts",
                   "invalid", "ok", "invalid", "invalid"]
    ok = coord_text_validation(df).where("input_id = 2").first()
    assert (ok.latitude, ok.longitude) == (40.7, -74.0)
