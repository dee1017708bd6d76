"""Merge batches into the students table only if SQL check failures stay within a multiple of the baseline."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tablewright.operators.merge import upsert
from tablewright.operators.stack import union_all
from tablewright.runtime.files import Folder
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.sql_files import SqlFile
from tablewright.sources.xml_files import XmlFiles
from tablewright.students.loads import StudentLoader
from tablewright.students.records import KEY
from tablewright.suite.outcomes import CASE_KEY, is_row_failed
from tablewright.suite.runner import run_file
from tablewright.suite.statements import QuerySession
from tablewright.suite.tables import RESULT_SCHEMA
from tablewright.warehouse.journal import Journal
from tablewright.warehouse.versions import Version

# Table name that the SQL checks use to query the version being validated.
CHECKED_NAME = "students"

_BASELINE = "baseline"
_REPORT_SCHEMA = """
    batch_no int, test_case_id string, failed_rows bigint, baseline_failed_rows bigint,
    candidate_rows bigint, published boolean, table_rows bigint"""


@dataclass(frozen=True)
class CheckDecision:
    """The publish decision for a version, the path to its check results, and the resulting table row count."""

    version: int
    results: str
    candidate_rows: int
    published: bool
    table_rows: int


class CheckedLoad:
    """Write-audit-publish loader for a students table. Check results and decisions are stored in ``<table>_checks``.

    :param limit: a candidate is rejected if any test case has more than ``limit`` times as many failed
        rows as in the baseline, which is the table before the first checked batch.
    """

    def __init__(
        self, loader: StudentLoader, checks: SqlFile, limit: float = 2
    ) -> None:
        self._loader = loader
        self._checks = checks
        self._limit = limit
        self._spark = loader.warehouse.spark
        self._table = loader.open_table()
        self._folder = Folder(
            self._spark, loader.warehouse.path(f"{loader.table}_checks")
        )
        self._decisions = Journal(self._spark, self._folder.child("decisions"))

    @freeing_scratch()
    def run(self, deliveries: XmlFiles) -> DataFrame:
        """Validate batches in ascending order, publish those that pass, and report per batch and test case.

        A rejected batch leaves the table unchanged and does not block later batches. A rerun, after an
        interruption or with new deliveries, validates only the batches without a stored decision.
        """
        if self._table.current is None:
            raise ValueError(f"{self._table.name} has to be loaded first")
        latest_decision = self.decision(_BASELINE) or self._decide(
            _BASELINE, self._table.current, None
        )
        batches = deliveries.batches()
        pending = [batch_no for batch_no in batches if not self.decision(batch_no)]
        if pending and pending != batches[-len(pending) :]:
            raise ValueError(f"batch {pending[0]} came after a newer batch was decided")
        parsed = (
            materialize(self._loader.read(deliveries, pending), ["batch_no"])
            if pending
            else None
        )
        for batch_no in batches:
            candidate = self._table.unpublished(batch_no)
            if batch_no in pending:
                delta = parsed.where(col("batch_no") == batch_no).drop("batch_no")
                candidate = candidate or self._table.write(
                    upsert(self._table.read(), delta, KEY), batch_no
                )
                self._decide(batch_no, candidate, latest_decision)
            latest_decision = self.decision(batch_no)
            if candidate and latest_decision.published:
                self._table.switch(candidate)
        return union_all(
            [
                create_local_dataframe(self._spark, [], _REPORT_SCHEMA),
                *map(self._report, batches),
            ]
        )

    def decision(self, batch_no: int | str) -> CheckDecision | None:
        """Return the stored decision for a batch, or None if there is none."""
        entry = self._decisions.get(str(batch_no))
        return CheckDecision(**entry) if entry else None

    def candidate(self, batch_no: int) -> DataFrame:
        """Read the candidate version of a checked batch, whether it was published or rejected."""
        return self._table.read(self._table.version(self.decision(batch_no).version))

    def _decide(
        self,
        batch_no: int | str,
        version: Version,
        previous_decision: CheckDecision | None,
    ) -> CheckDecision:
        """Check a written version and store the decision. The baseline has no previous decision and always passes."""
        df = self._table.read(version)
        results_path = self._folder.new_folder(f"results_{batch_no}").path
        run_file(
            self._checks, QuerySession(self._spark, {CHECKED_NAME: df}), results_path
        )
        exceeds_limit = col("failed_rows") > col("baseline_failed_rows") * self._limit
        passed = (
            previous_decision is None
            or self._failures(results_path).where(exceeds_limit).isEmpty()
        )
        row_count = df.count()
        decision = CheckDecision(
            version.number,
            results_path,
            row_count,
            passed,
            row_count if passed else self._table.read().count(),
        )
        self._decisions.put(str(batch_no), asdict(decision))
        return decision

    def _failures(self, results_path: str) -> DataFrame:
        """Count failed rows per test case in the given results and in the baseline results."""
        paths = {
            "failed_rows": results_path,
            "baseline_failed_rows": self.decision(_BASELINE).results,
        }
        read_results = self._spark.read.schema(RESULT_SCHEMA).parquet
        outcomes = union_all(
            (
                read_results(path).select(CASE_KEY, is_row_failed().alias(column))
                for column, path in paths.items()
            ),
            True,
        )
        return outcomes.groupBy(CASE_KEY).agg(
            *(count_if(column).alias(column) for column in paths)
        )

    def _report(self, batch_no: int) -> DataFrame:
        decision = self.decision(batch_no)
        metrics = decision.candidate_rows, decision.published, decision.table_rows
        return self._failures(decision.results).select(
            lit(batch_no), "*", *map(lit, metrics)
        )
