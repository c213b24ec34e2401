"""Tests for the command-line interface."""

from swipewatch.cli import main


def test_runs_job_with_options_and_writes_result(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("swipewatch.cli.build_session", lambda: spark)
    main(
        [
            "top_fraud_merchants",
            small_dir,
            "--top",
            "1",
            "--result-dir",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.loss_rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
