"""Run a job's steps in order, skipping those downstream of a failure and resuming after a restart."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from martwright.operators.data_tests import DataTestResult
from martwright.sources.files import Folder
from martwright.workspace import short_lived_results

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A step's final status ('pass', 'warn', 'fail' or 'skipped') and its metrics."""

    status: str
    row_count: int | None = None
    total_value: Decimal | None = None
    problems: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        problems: Sequence[str],
        row_count: int | None = None,
        total_value: Decimal | None = None,
    ):
        """Create an outcome that fails if there are any problems and passes otherwise."""
        return cls(
            "fail" if problems else "pass", row_count, total_value, tuple(problems)
        )

    @classmethod
    def of_tests(cls, test_result: DataTestResult, total_value: Decimal | None = None):
        """Create an outcome that fails if any of the model's data tests failed and passes otherwise."""
        problems = [
            f"{test} has {count} failures"
            for test, count in test_result.failures.items()
        ]
        return cls.of(problems, test_result.row_count, total_value)

    @property
    def succeeded(self) -> bool:
        """Whether downstream steps may run."""
        return self.status in ("pass", "warn")


@dataclass(frozen=True)
class Step:
    """A named action that runs only if the upstream steps in ``needs`` succeeded."""

    name: str
    action: Callable[[], Outcome]
    needs: tuple[str, ...] = ()


def format_run_name(run_at: datetime) -> str:
    """Format the run timestamp in UTC for use in file names and tags."""
    return f"{run_at.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


class Journal:
    """A durable log of one run's successful steps. Steps must be idempotent, as they can rerun until recorded."""

    def __init__(
        self, spark: SparkSession, path: str, retry_delay: timedelta = timedelta(0)
    ):
        self.folder = Folder(spark, path)
        self.retry_delay = retry_delay

    def run(self, step: Step) -> Outcome:
        """Return the recorded outcome if the step already succeeded. Otherwise run it, retrying once on failure."""
        filename = f"{step.name}.json"
        if self.folder.has(filename):
            record = self.folder.read_json(filename)
            total_value = record["total_value"] and Decimal(record["total_value"])
            return Outcome(
                record["status"],
                record["row_count"],
                total_value,
                tuple(record["problems"]),
            )
        # Resumable steps pass their output downstream through tables, so intermediate results can be cleaned up.
        with short_lived_results():
            outcome = self._run_with_retry(step)
        if outcome.succeeded:
            self.folder.create_json(filename, asdict(outcome))
        return outcome

    def _run_with_retry(self, step: Step) -> Outcome:
        try:
            outcome = step.action()
            if outcome.succeeded:
                return outcome
        except Exception:
            log.exception("Step %s raised an error and is tried once more", step.name)
        time.sleep(self.retry_delay.total_seconds())
        return step.action()


def run_steps(
    steps: Sequence[Step], journal: Journal | None = None, until: str | None = None
) -> dict[str, Outcome]:
    """Run the steps, or those up to and including ``until``, and return their outcomes by name."""
    if until is not None and until not in (step.name for step in steps):
        raise ValueError(f"There is no step {until!r}")
    outcomes: dict[str, Outcome] = {}
    for step in steps:
        if not all(outcomes[name].succeeded for name in step.needs):
            outcome = Outcome("skipped")
        else:
            outcome = journal.run(step) if journal else step.action()
        log.log(
            logging.INFO if outcome.status == "pass" else logging.WARNING,
            "Step %s: %s",
            step.name,
            outcome,
        )
        outcomes[step.name] = outcome
        if step.name == until:
            break
    return outcomes
