"""Tests for the physical plan that joins computed feature blocks."""

from swipewatch.model.blocks import add_feature_blocks, block_columns
from swipewatch.plans.inputs import load_featured
from swipewatch.sources.scratch import materialize


def test_windows_are_materialized_before_join_and_hashed_block_needs_no_join(
    spark, awkward_dir, capsys
):
    features_df = materialize(load_featured(spark, awkward_dir))
    blocks = ["hashed", "frequency"]
    result_df = add_feature_blocks(features_df, blocks, None)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and plan.count("Join") == 1
    assert result_df.columns == [*features_df.columns, *block_columns(blocks)]
