from pathlib import Path

import pytest

from footfall.scratch import materialize, releases_steps, get_scratch_root


def test_retains_only_materialized_steps_referenced_by_result(spark):
    def list_step_dirs() -> set[Path]:
        return set(Path(get_scratch_root(spark)).glob("step-*"))

    @releases_steps
    def double_ids(df):
        return materialize(materialize(df).selectExpr("2 * id AS id"))

    @releases_steps
    def compute_share_of_total(df):
        total = double_ids(double_ids(df)).selectExpr("sum(id)").scalar()
        return df.select(df.id / total)

    @releases_steps
    def materialize_and_fail(df):
        double_ids(df)
        raise InterruptedError

    input_df = materialize(spark.range(2))
    dirs_before = list_step_dirs()
    assert sorted(share for (share,) in compute_share_of_total(input_df).collect()) == [
        0,
        0.25,
    ]
    with pytest.raises(InterruptedError):
        materialize_and_fail(input_df)
    assert dirs_before < list_step_dirs() and len(list_step_dirs() - dirs_before) == 1
