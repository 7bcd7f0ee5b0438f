import pytest
from hazeworks.plans.refresh.queries import refresh_end_to_end
from hazeworks.plans.refresh.stages import STAGES, Refresh
from hazeworks.schemas import FLAT_READINGS


def test_run_rejects_unknown_stage_and_missing_upstream_output(
    spark, awkward_dir, tmp_path
):
    refresh = Refresh(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="polish"):
        refresh.run(["polish"])
    with pytest.raises(RuntimeError, match="stations has to run first"):
        refresh.run(["readings"])
