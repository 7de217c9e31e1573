"""The command line builds a warehouse and runs queries against it."""

from strata.__main__ import main
from strata.sources.store import TableStore


def test_build_then_query(spark, data_root, tmp_path, capsys):
    folder = str(data_root / "sf0.001")
    base = str(tmp_path / "wh")
    assert main(["build", "--feeds", folder, "--warehouse", base, "--through", "1"]) == 0
    out = str(tmp_path / "out")
    assert main(["query", "dim_broker", "--feeds", folder, "--warehouse", base, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    stores = [p for p in (tmp_path / "wh").iterdir() if p.is_dir()]
    assert len(stores) == 1 and TableStore(spark, str(stores[0])).step_done("validation", 1)
