from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from martwright.plans.steps import Journal, Outcome, Step, run_steps
from martwright.workspace import materialize

PASS = Outcome("pass", 3, Decimal("0.000000001"))
WARN = Outcome("warn")
FAIL = Outcome.of(["broken"])


def action(*results) -> Mock:
    """Create a mock action that returns or raises each of ``results`` in order and fails on further calls."""
    return Mock(side_effect=results)


def test_failure_skips_only_downstream_steps():
    steps = [
        Step("source", action(WARN)),
        Step("broken", action(FAIL), needs=("source",)),
        Step("child", action(), needs=("broken",)),
        Step("grandchild", action(), needs=("child",)),
        Step("sibling", action(PASS), needs=("source",)),
    ]
    assert [outcome.status for outcome in run_steps(steps).values()] == [
        "warn",
        "fail",
        "skipped",
        "skipped",
        "pass",
    ]


def test_restart_restores_completed_steps_from_journal(spark, output):
    steps = [Step("first", action(PASS)), Step("second", action(WARN))]
    assert run_steps(steps, Journal(spark, output), until="first") == {"first": PASS}
    assert run_steps(steps, Journal(spark, output)) == {"first": PASS, "second": WARN}
    assert run_steps(steps, Journal(spark, output)) == {"first": PASS, "second": WARN}


@pytest.mark.parametrize("first_try", [FAIL, OSError()], ids=["failed", "raised"])
def test_retries_failed_step(spark, output, first_try):
    assert Journal(spark, output).run(Step("flaky", action(first_try, PASS))) == PASS


def test_restart_reruns_step_after_retries_are_exhausted(spark, output):
    step = Step("flaky", action(OSError(), OSError(), FAIL, FAIL, PASS))
    with pytest.raises(OSError):
        Journal(spark, output).run(step)
    assert Journal(spark, output).run(step) == FAIL
    assert Journal(spark, output).run(step) == PASS


def test_until_rejects_unknown_step():
    with pytest.raises(ValueError, match="no step"):
        run_steps([Step("only", action())], until="other")


def test_completed_step_cleans_up_scratch_files(spark, output):
    scratch_files = []

    def write_scratch_files() -> Outcome:
        scratch_files.extend(materialize(spark.range(1)).inputFiles())
        return PASS

    Journal(spark, output).run(Step("scratching", write_scratch_files))
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
