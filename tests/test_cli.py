from crimescope.__main__ import _reports, main


def test_cli_lists_and_runs(spark, small_dir, tmp_path, capsys):
    assert "station_load" in _reports()
    assert main(["--list"]) == 0
    assert "per_capita_income" in capsys.readouterr().out
    out = str(tmp_path / "result")
    assert main(["per_capita_income", small_dir, "--strategy", "merge", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["zip", "pop", "income", "per_capita_income"]


def test_cli_explains(small_dir, capsys):
    assert main(["top_months", small_dir, "--explain", "--show", "2"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "crime_total" in out
