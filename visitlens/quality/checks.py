"""Check definitions, evaluation and the pass/fail gate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.referrer import DEFAULT_LABELS
from visitlens.schemas import CURATED_SCHEMA, RUN_DATE, STANDARDISED_SCHEMA

COLUMN_TYPE = "column_type"
ROW_COUNT_POSITIVE = "row_count_positive"
VALID_VALUES = "valid_values"
VALID_MIN = "valid_min"
NULL_SHARE = "null_share"

PASS, FAIL, ERROR = "pass", "fail", "error"

REPORT_COLUMNS = ("check_name", "column_name", "observed", "outcome")



@dataclass(frozen=True)
class Check:
    """One named check.  A type check lists every (column, type) it covers.

    A share check allows as large a share of NULL values as ``null_share`` (NULL
    values, rows) has, compared exactly; it observes the rows above that.
    """

    name: str
    kind: str
    column: str | None = None
    types: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    valid_values: tuple[str, ...] = ()
    valid_min: int | None = None
    null_share: tuple[int, int] = (0, 1)


def _types_of(schema) -> tuple[tuple[str, str], ...]:
    return tuple((f.name, f.dataType.simpleString()) for f in schema.fields)


# The standardised layer's suite: eight column types and a non-empty day.
STANDARDISED_SUITE: tuple[Check, ...] = (
    Check("standardised_types", COLUMN_TYPE, types=_types_of(STANDARDISED_SCHEMA)),
    Check("standardised_not_empty", ROW_COUNT_POSITIVE),
)

# The curated layer's suite: four column types, a non-empty day, allowed labels and minimums.
CURATED_SUITE: tuple[Check, ...] = (
    Check("curated_types", COLUMN_TYPE, types=_types_of(CURATED_SCHEMA)),
    Check("curated_not_empty", ROW_COUNT_POSITIVE),
    Check("curated_label_allowed", VALID_VALUES, column="domain_of_interest", valid_values=DEFAULT_LABELS),
    Check("curated_count_min", VALID_MIN, column="unique_events", valid_min=0),
    Check("curated_rank_min", VALID_MIN, column="rank", valid_min=0),
)


def curated_suite_for(labels: Sequence[str], least: int = 0) -> tuple[Check, ...]:
    """Checks of a ranking with labels of its own, each of which must have ``least`` visitors or more."""
    types, not_empty, *_ = CURATED_SUITE
    return (types, not_empty,
            Check("curated_label_allowed", VALID_VALUES, column="domain_of_interest", valid_values=tuple(labels)),
            Check("curated_count_min", VALID_MIN, column="unique_events", valid_min=least))


class DataQualityError(RuntimeError):
    """A check could not be evaluated, or did not pass."""

    def __init__(self, message: str, failures: Sequence = ()):
        super().__init__(message)
        self.failures = list(failures)


def suite_from_frame(specs: DataFrame, suite: str) -> tuple[Check, ...]:
    """Build a suite from a spec table (suite, check_id, check_name, check_kind, column_name,
    expected_type, valid_values, valid_min).  Rows of one type check share its name."""
    rows = (
        specs.where(F.col("suite") == suite)
        .select("check_id", "check_name", "check_kind", "column_name", "expected_type", "valid_values", "valid_min")
        .collect()
    )
    rows.sort(key=lambda r: r["check_id"])
    checks: list[Check] = []
    types: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        if r["check_kind"] == COLUMN_TYPE:
            if r["check_name"] not in types:
                types[r["check_name"]] = []
                checks.append(Check(r["check_name"], COLUMN_TYPE))
            # A type row without a column names nothing to check.
            if r["column_name"] is not None:
                types[r["check_name"]].append((r["column_name"], r["expected_type"]))
        elif r["check_kind"] == ROW_COUNT_POSITIVE:
            checks.append(Check(r["check_name"], ROW_COUNT_POSITIVE))
        elif r["check_kind"] == VALID_VALUES:
            checks.append(Check(r["check_name"], VALID_VALUES, column=r["column_name"],
                                valid_values=tuple(r["valid_values"] or ())))
        elif r["check_kind"] == VALID_MIN:
            checks.append(Check(r["check_name"], VALID_MIN, column=r["column_name"], valid_min=r["valid_min"]))
        else:
            raise ValueError(f"unknown check kind {r['check_kind']!r}")
    return tuple(
        Check(c.name, c.kind, types=tuple(types[c.name])) if c.kind == COLUMN_TYPE else c for c in checks
    )


# ------------------------------------------------------------------ evaluation

def type_mismatches(df: DataFrame, check: Check) -> list[str]:
    """Columns of a type check that are absent or of another type; no data is read."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [name for name, expected in check.types if actual.get(name) != expected]


def _metric(df: DataFrame, check: Check) -> Column | None:
    """Aggregate expression of a data check, or None when it cannot be evaluated."""
    if check.kind == ROW_COUNT_POSITIVE:
        return F.count(F.lit(1))
    if check.column not in df.columns:
        return None
    value = F.col(check.column)
    if check.kind == VALID_VALUES:
        return F.count_if(value.isNotNull() & ~value.isin(*check.valid_values))
    if check.kind == VALID_MIN:
        return F.count_if(value < F.lit(check.valid_min))
    if check.kind == NULL_SHARE:
        nulls, rows = check.null_share
        # A product of two row counts may not fit a long.
        allowed = F.expr(f"(CAST({nulls} AS DECIMAL(19)) * CAST(count(1) AS DECIMAL(19))) DIV {max(rows, 1)}BD")
        return F.greatest(F.lit(0), F.count_if(value.isNull()) - allowed)
    raise ValueError(f"unknown check kind {check.kind!r}")


def _passes(check: Check, observed: Column) -> Column:
    if check.kind == ROW_COUNT_POSITIVE:
        return observed > 0
    return observed == 0


def _report_rows(df: DataFrame, suite: Sequence[Check]) -> tuple[list[Column], list[Column]]:
    """Aggregates to compute and one report struct per check over their results."""
    aggregates: list[Column] = []
    rows: list[Column] = []
    for i, check in enumerate(suite):
        column = F.lit(check.column).cast("string")
        if check.kind == COLUMN_TYPE:
            observed = F.lit(len(type_mismatches(df, check))).cast("bigint")
            outcome = F.when(observed == 0, F.lit(PASS)).otherwise(F.lit(FAIL))
        else:
            metric = _metric(df, check)
            if metric is None:
                observed = F.lit(None).cast("bigint")
                outcome = F.lit(ERROR)
            else:
                name = f"__metric_{i}"
                aggregates.append(metric.cast("bigint").alias(name))
                observed = F.coalesce(F.col(name), F.lit(0)).cast("bigint")
                outcome = F.when(_passes(check, observed), F.lit(PASS)).otherwise(F.lit(FAIL))
        rows.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                column.alias("column_name"),
                observed.alias("observed"),
                outcome.alias("outcome"),
            )
        )
    return aggregates, rows


def evaluate(df: DataFrame, suite: Sequence[Check], where: Column | None = None) -> DataFrame:
    """Report of ``suite`` over ``df`` (optionally filtered by ``where``), scanning it once."""
    scoped = df if where is None else df.where(where)
    aggregates, rows = _report_rows(scoped, suite)
    base = scoped.agg(*aggregates) if aggregates else scoped.sparkSession.range(1).select()
    return base.select(F.inline(F.array(*rows))).select(*REPORT_COLUMNS)


def evaluate_by_day(
    df: DataFrame,
    suite: Sequence[Check],
    days: DataFrame | None = None,
    day_column: str = RUN_DATE,
) -> DataFrame:
    """Report of ``suite`` for every day of ``df``, in one grouped scan.

    With ``days`` (a frame of one ``day_column``), exactly those days are
    reported, and a day without rows observes zero rows.
    """
    aggregates, rows = _report_rows(df, suite)
    if aggregates:
        per_day = df.groupBy(day_column).agg(*aggregates)
    else:
        per_day = df.select(day_column).distinct()
    if days is not None:
        per_day = days.select(day_column).distinct().join(per_day, day_column, "left")
    return per_day.select(day_column, F.inline(F.array(*rows))).select(day_column, *REPORT_COLUMNS)


def gate(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Decision per ``by`` group: 'error' when any check errored, else 'fail' when any failed,
    else 'pass'; ``failed_checks`` lists the names of checks not passing, sorted."""
    not_passing = F.when(F.col("outcome") != PASS, F.col("check_name"))
    return report.groupBy(*by).agg(
        F.when(F.count_if(F.col("outcome") == ERROR) > 0, F.lit(ERROR))
        .when(F.count_if(F.col("outcome") == FAIL) > 0, F.lit(FAIL))
        .otherwise(F.lit(PASS))
        .alias("gate"),
        F.array_sort(F.collect_set(not_passing)).alias("failed_checks"),
    )


def enforce(report: DataFrame, context: str = "") -> list:
    """Raise ``DataQualityError`` when the report holds an error (first) or a failed check.

    Only the rows that did not pass are brought to the driver: at most one per check.
    """
    bad = report.where(F.col("outcome") != PASS).collect()
    errors = [r for r in bad if r["outcome"] == ERROR]
    failures = [r for r in bad if r["outcome"] == FAIL]
    where = f" ({context})" if context else ""
    if errors:
        names = ", ".join(sorted({r["check_name"] for r in errors}))
        raise DataQualityError(f"data-quality checks could not be evaluated{where}: {names}", errors)
    if failures:
        names = ", ".join(sorted({r["check_name"] for r in failures}))
        raise DataQualityError(f"data-quality checks failed{where}: {names}", failures)
    return bad
