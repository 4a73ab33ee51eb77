"""Test that jobs that write tables recover when shuffle files are lost before being read."""

import pytest

from wagebasket.jobs import study, upkeep


@pytest.mark.parametrize("job", [study.wage_price_mart, upkeep.apply_price_revisions])
def test_shuffle_file_loss_does_not_change_output(without_and_with_losses, job):
    baseline, recovered = without_and_with_losses(job)
    assert baseline and recovered == baseline
