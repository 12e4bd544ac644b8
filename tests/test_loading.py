"""Deliveries that change, repeat or bring new client texts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tendero import api
from tendero.plans import jobs
from tendero.plans.filters import FilterSpec
from tendero.session import checkpoint_root


def changed_copy(spark, folder: str, target: Path, table: str, change) -> str:
    """``folder`` under another path, with ``table`` rewritten as a folder of Parquet files."""
    target.mkdir()
    for path in Path(folder).glob("*.parquet"):
        if path.stem != table:
            (target / path.name).symlink_to(path)
    change(spark.read.parquet(f"{folder}/{table}.parquet")).write.parquet(
        f"{target}/{table}.parquet")
    return str(target)


def test_redelivered_file_replaces_its_rows(spark, small, tmp_path):
    store = str(tmp_path / "store")
    before = {(r["layout"], r["archivo"]): r["filas_limpias"]
              for r in api.incremental_file_load(spark, small, store).collect()}
    layout, name = min(k for k in before if k[0] == "sellout_b")
    # made up for the test: the file comes again with five rows, one from a name not seen before
    client = spark.read.parquet(f"{small}/client_master.parquet").orderBy("cliente_id").first()

    def shorter(sales):
        again = sales.where(F.col("archivo_origen") == name).dropDuplicates(
            ["producto_sku", "fecha"]).limit(5).withColumn(
            "cliente_id", F.lit(f"   {client['cliente'].upper()}   "))
        return sales.where(F.col("archivo_origen") != name).union(again)

    changed = changed_copy(spark, small, tmp_path / "again", "sellout_b", shorter)
    after = {(r["layout"], r["archivo"]): r["filas_limpias"]
             for r in api.incremental_file_load(spark, changed, store).collect()}
    assert before[(layout, name)] > 5 >= after.pop((layout, name)) > 0
    assert after == {k: v for k, v in before.items() if k != (layout, name)}
    rows = jobs.loaded_rows(spark, store).where(F.col("archivo") == name)
    assert rows.where("cliente_id is null").count() == 0 < rows.count()


def test_nothing_of_an_earlier_load_remains(spark, small, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    sales = spark.read.parquet(f"{small}/sellout_b.parquet")
    first, second, third = sorted(r[0] for r in sales.select("archivo_origen").distinct().collect())[:3]
    name = F.col("archivo_origen")
    # made up for the test: every file starts with one unknown SKU; later the first file has only
    # unknown ones, the second none
    known = sales.where(name.isin(first, second, third)).where("producto_sku rlike '^10[0-9]{4}$'")
    strange = known.dropDuplicates(["archivo_origen"]).withColumn("producto_sku", F.lit("199999"))
    monkeypatch.setattr(jobs, "INCREMENTAL_LAYOUTS", {"sellout_b": jobs.INCREMENTAL_LAYOUTS["sellout_b"]})

    def load(folder, **options):
        return {r["archivo"]: (r["filas_limpias"], r["filas_cuarentena"])
                for r in api.incremental_file_load(spark, folder, store, **options).collect()}

    one = changed_copy(spark, small, tmp_path / "one", "sellout_b", lambda _: known.union(strange))
    two = changed_copy(spark, small, tmp_path / "two", "sellout_b", lambda _: known.where(
        name != first).union(strange.where(name != second)))
    assert set(load(one, stop_after=2)) == {first, second}  # stopped: whole files only
    before = load(one)
    assert set(before) == {first, second, third} and all(a > 0 and b == 1 for a, b in before.values())
    after = load(two)
    assert after == {first: (0, 1), second: (before[second][0], 0), third: before[third]}
    assert load(two) == after


def test_stream_survives_a_batch_of_repeats(spark, small, tmp_path):
    twice = changed_copy(spark, small, tmp_path / "twice", "sellout_a",
                         lambda sales: sales.coalesce(1))
    part = next((tmp_path / "twice" / "sellout_a.parquet").glob("part-*"))
    (part.parent / "part-again.parquet").write_bytes(part.read_bytes())
    streamed = api.sellout_stream_ingest(spark, twice, str(tmp_path / "store"))
    assert streamed.count() == api.consolidate_sellout(spark, small).count()


def test_unknown_filter_dimension_is_refused():
    with pytest.raises(ValueError, match="Canal"):
        FilterSpec(values={"Canal": ("Tradicional",)})


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_month_filter_prunes_partitions(spark, small, capsys):
    api.filtered_sales(spark, small, FilterSpec("2025-03", "2025-04")).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(mes_txt" in plan
