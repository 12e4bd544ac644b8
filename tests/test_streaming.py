"""Streaming jobs end in the same tables as their batch counterparts."""

import pytest
from pyspark.sql import functions as F

from tendero import api


def test_stream_ingest_equals_batch(spark, small, tmp_path):
    store = str(tmp_path / "ingest")
    streamed = api.sellout_stream_ingest(spark, small, store)
    batch = api.consolidate_sellout(spark, small)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    again = api.sellout_stream_ingest(spark, small, store)
    assert again.count() == batch.count()


def test_daily_stream_equals_batch(spark, small, tmp_path):
    daily = api.stream_daily_sellin(spark, small, str(tmp_path / "daily"))
    rows = api.consolidate_sellin(spark, small).where(
        "fecha_factura is not null and cliente_id is not null")
    expected = rows.groupBy(F.col("fecha_factura").alias("fecha"), "cliente_id").agg(
        F.count("*").alias("esperadas"))
    joined = daily.join(expected, ["fecha", "cliente_id"], "full_outer")
    assert joined.where(~F.col("esperadas").eqNullSafe(F.col("lineas"))).count() == 0
