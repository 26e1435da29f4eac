"""Data-quality rules, their report and the gate that stops a run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import rint2

REPORT_COLUMNS = ("check", "severity", "passed", "failed", "pass_rate", "status", "note")


@dataclass(frozen=True)
class Rule:
    """One quality check: aggregate expressions giving the rows that pass
    and the rows in scope, evaluated together with every other rule in a
    single aggregation over the data."""
    check: str
    severity: str          # Critical, High or Medium
    passed: Column         # aggregate: rows in scope that pass
    total: Column          # aggregate: rows in scope
    check_id: str | None = None
    note: str | None = None   # template; {failed} is replaced by the failure count


def row_rule(check: str, severity: str, passes: Column, scope: Column | None = None,
             check_id: str | None = None) -> Rule:
    """A rule judged row by row: ``passes`` over the rows where ``scope``
    holds (all rows when no scope is given).  Null predicates fail."""
    in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    ok = in_scope & F.coalesce(passes, F.lit(False))
    return Rule(check, severity, F.count_if(ok), F.count_if(in_scope), check_id)


def evaluate_rules(df: DataFrame, rules: list[Rule], with_check_id: bool = False) -> DataFrame:
    """The report, one row per rule: check, severity, passed, failed
    (total - passed), pass_rate (percent to 2 places, 0 for an empty scope),
    status (PASS without failures, else WARN for Medium, else FAIL) and note.

    All rules share one scan and one aggregate; the one-row result is then
    turned into report rows by ``inline`` without leaving the cluster.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs += [r.passed.cast("long").alias(f"p{i}"), r.total.cast("long").alias(f"t{i}")]
    counts = df.agg(*aggs)
    rows = []
    for i, r in enumerate(rules):
        passed, total = F.col(f"p{i}"), F.col(f"t{i}")
        failed = total - passed
        if r.note is None:
            note = F.lit("")
        else:
            head, _, tail = r.note.partition("{failed}")
            note = F.concat(F.lit(head), failed.cast("string"), F.lit(tail))
        rows.append(F.struct(
            F.lit(r.check_id).cast("string").alias("check_id"),
            F.lit(r.check).alias("check"),
            F.lit(r.severity).alias("severity"),
            passed.alias("passed"),
            failed.alias("failed"),
            F.when(total > 0, rint2(F.lit(100.0) * passed / total)).otherwise(F.lit(0.0)).alias("pass_rate"),
            F.when(failed == 0, F.lit("PASS"))
             .when(F.lit(r.severity) == "Medium", F.lit("WARN"))
             .otherwise(F.lit("FAIL")).alias("status"),
            note.alias("note")))
    report = counts.select(F.inline(F.array(*rows)))
    cols = (["check_id"] if with_check_id else []) + list(REPORT_COLUMNS)
    return report.select(*cols)


def summarize_report(report: DataFrame) -> DataFrame:
    """passed_checks, warnings, critical_failures and the decision
    ('abort' when any Critical check failed, else 'continue').  A failed
    High or Medium check counts in none of them and never aborts."""
    crit = (F.col("severity") == "Critical") & (F.col("status") == "FAIL")
    summary = report.agg(
        F.count_if(F.col("status") == "PASS").cast("long").alias("passed_checks"),
        F.count_if(F.col("status") == "WARN").cast("long").alias("warnings"),
        F.count_if(crit).cast("long").alias("critical_failures"))
    return summary.withColumn(
        "decision", F.when(F.col("critical_failures") > 0, F.lit("abort")).otherwise(F.lit("continue")))


class QualityGateError(RuntimeError):
    """Raised when Critical checks failed; carries the failing report rows."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        names = ", ".join(f"{f['check']} ({f['failed']} failed)" for f in failures)
        super().__init__(f"stopped before loading, since {len(failures)} critical rule(s) were broken: {names}")


def enforce_gate(report: DataFrame, on_critical: str = "abort") -> DataFrame:
    """Stop the run when a Critical check failed (``on_critical='abort'``),
    or let it go on (``'report'``).  Only the few failing report rows reach
    the driver.  Returns the report unchanged."""
    if on_critical not in ("abort", "report"):
        raise ValueError("on_critical must be 'abort' or 'report'")
    if on_critical == "abort":
        bad = (report.where((F.col("severity") == "Critical") & (F.col("status") == "FAIL"))
                     .select("check", "failed").collect())
        if bad:
            raise QualityGateError([r.asDict() for r in bad])
    return report
