"""Test that corpus jobs recover when shuffle files are lost before they are read."""

import pytest

from wagebasket.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_model_scores,
        jobs.shared_line_removal,
        jobs.exact_copy_groups,
        jobs.repeated_passage_removal,
        jobs.benchmark_contamination,
        jobs.toxicity_scores,
        jobs.packed_sequences,
        jobs.license_summary,
        jobs.near_copy_components,
    ],
)
def test_output_is_unchanged_after_shuffle_file_loss(without_and_with_losses, job):
    baseline, recovered = without_and_with_losses(job)
    assert baseline and recovered == baseline
