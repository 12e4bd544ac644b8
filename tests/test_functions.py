"""Scalar parsing and measure expressions on hand-made rows."""

from pyspark.sql import functions as F

from tendero.functions.measures import (batch_status, daily_doh, derived_kilos, monthly_doh,
                                        ratio_doh, report_status)
from tendero.functions.text import (normalise_name, null_if_token, parse_date,
                                    parse_plain_decimal, parse_sku)


def test_sku_forms(spark):
    texts = ["SKU-110101", "sku_110101", "SKU 110101", "110101.0", "Sku110101", "abc", None,
             "N/A", "110101.5", " 110101", "SKUSKU-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sku(F.col("t"))).collect()]
    assert got == [110101, 110101, 110101, 110101, 110101, None, None, None, None, 110101, 7]


def test_dates_single_or_double_digits_and_strict_calendar(spark):
    rows = [("5/1/2025", "d/M/yyyy"), ("05/01/2025", "d/M/yyyy"), ("31/13/2025", "d/M/yyyy"),
            ("2025/2/30", "yyyy/M/d"), ("2025/02/03", "yyyy/M/d"), ("N/A", "d/M/yyyy"),
            ("", "d-M-yyyy"), ("12-31-2025", "M-d-yyyy"), ("2025-7-1", "yyyy-M-d")]
    got = []
    for text, fmt in rows:
        df = spark.createDataFrame([(text,)], "t string")
        got.append(df.select(parse_date(F.col("t"), fmt)).first()[0])
    import datetime as dt
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, dt.date(2025, 2, 3),
                   None, None, dt.date(2025, 12, 31), dt.date(2025, 7, 1)]


def test_null_tokens_and_plain_decimals(spark):
    df = spark.createDataFrame([(t,) for t in [" n/a ", "nan", "None", "", "ok", "1,50", "3.00",
                                               "-2", ".5"]], "t string")
    got = df.select(null_if_token(F.col("t")), parse_plain_decimal(F.col("t"))).collect()
    assert [r[0] for r in got] == [None, None, None, None, "ok", "1,50", "3.00", "-2", ".5"]
    assert [r[1] for r in got] == [None, None, None, None, None, None, 3.0, -2.0, None]


def test_long_text_is_no_null_token_whatever_its_case(spark):
    texts = [None, "", " \u0020", "na", " NaN ", "null", "None", "nulls", "n/a n/a", "Ejecutivo 001"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(null_if_token(F.col("t")).alias("t"))
    assert [r.t for r in rows.collect()] == [None] * 7 + ["nulls", "n/a n/a", "Ejecutivo 001"]
    assert "length(trim(" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_name_normalisation_keeps_accents(spark):
    df = spark.createDataFrame([("  Tienda Dalómon  Verma ",)], "t string")
    assert df.select(normalise_name(F.col("t"))).first()[0] == "tiendadalómonverma"


def test_derived_kilos_round_half_even(spark):
    df = spark.createDataFrame([(61.0, 0.125), (71.0, 0.125), (3.0, 0.1), (7.0, 0.375),
                                (None, 0.5), (2.0, None)], "u double, w double")
    got = [r[0] for r in df.select(derived_kilos(F.col("u"), F.col("w"))).collect()]
    assert got == [7.62, 8.88, 0.3, 2.62, None, None]


def test_derived_kilos_of_whole_units_need_no_decimals(spark):
    rows = spark.range(1, 4001).select((F.col("id") - 2000).cast("double").alias("u"), F.col("id").alias("g"))
    decimals = F.bround(F.col("u").cast("decimal(24,8)") * F.col("w").cast("decimal(24,8)"), 2).cast("double")
    got = rows.withColumn("w", F.col("g") / 1000).select(derived_kilos(F.col("u"), F.col("w")).alias("k"),
                                                         decimals.alias("exact"))
    assert got.where("string(k) != string(exact)").count() == 0
    odd = spark.createDataFrame([(1.5, 0.25), (3.0, 0.0125), (2e7, 0.125), (-0.0, 0.5)], "u double, w double")
    assert [str(r[0]) for r in odd.select(derived_kilos(F.col("u"), F.col("w"))).collect()] == [
        "0.38", "0.04", "2500000.0", "0.0"]
    # decimals are left to the rows that need them
    plan = got.select("k")._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and "rint" in plan.lower()


def test_days_on_hand_rules_and_status(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 60.0), (5.0, 0.0)], "c double, o double")
    got = df.select(monthly_doh(F.col("c"), F.col("o")), daily_doh(F.col("c"), F.col("o")),
                    ratio_doh(F.col("c"), F.col("o") / 30)).collect()
    assert [tuple(r) for r in got] == [(999.0, 0.0, 0.0), (5.0, 5.0, 5.0), (999.0, 999.0, 999.0)]
    doh = spark.createDataFrame([(x,) for x in [0.99, 1.0, 7.0, 7.01, None]], "d double")
    statuses = doh.select(batch_status(F.col("d")), report_status(F.col("d"))).collect()
    assert [r[0] for r in statuses] == ["Falta", "Bien", "Bien", "Sobre", "Bien"]
    assert [r[1] for r in statuses] == ["Falta", "Bien", "Bien", "Sobre", "Sobre"]
