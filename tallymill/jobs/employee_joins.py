"""Three jobs that join employees to department names. They differ in how they handle missing and duplicate keys.

Each reads the employee files once and writes 'emp_no TAB first_name TAB gender TAB dept_name' lines.
The department table is broadcast if it is small enough; otherwise a shuffle join is used, with skewed
department keys spread across partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.columns import ColumnNames
from tallymill.jobs.result import JobResult
from tallymill.operators.joins import (
    broadcast_lookup_join,
    repartition_join,
    find_duplicate_keys,
    sort_merge_join,
)
from tallymill.operators.records import project_fields
from tallymill.sources.formats import DEPARTMENTS, EMPLOYEES, REJECT
from tallymill.sources.publish import publishing
from tallymill.sources.quarantine import Quarantine, quarantining
from tallymill.sources.sinks import write_lines
from tallymill.sources.storage import Storage, escape_glob
from tallymill.sources.text import scan_lines

_EMPLOYEE = ["emp_no", "first_name", "gender", "dept_no", REJECT]
_OUTPUT = ["emp_no", "first_name", "gender", "dept_name"]
_AMBIGUOUS_RECORDS = "_records/ambiguous"


def look_up_departments(
    spark: SparkSession,
    employees: ColumnNames,
    departments: ColumnNames,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Write every employee record with the last-listed name of its department, or 'Not Found'.

    Use this when no record may be dropped: duplicates and records with an unmatched department are kept.
    """

    def join(quarantine: Quarantine) -> DataFrame:
        employees_df = quarantine.parse(scan_lines(spark, employees), EMPLOYEES).select(
            *_EMPLOYEE
        )
        departments_df = read_departments(spark, departments, quarantine)
        return broadcast_lookup_join(
            employees_df, departments_df, "dept_no", dimension_order=["position"]
        )

    return _write_join_output(spark, join, output, strict)


def join_unique_employees(
    spark: SparkSession,
    employees: ColumnNames,
    departments: ColumnNames,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Write the last record per employee and department; unmatched departments get an empty name.

    Use this to build membership lists from input with duplicates. An employee seen in two departments appears in both.
    """

    def join(quarantine: Quarantine) -> DataFrame:
        employees_df = quarantine.parse(
            scan_lines(spark, employees, with_position=True), EMPLOYEES
        )
        return repartition_join(
            employees_df.select("position", *_EMPLOYEE),
            read_departments(spark, departments, quarantine),
            "dept_no",
            fact_id=["emp_no", REJECT],
            fact_order=["position"],
            dimension_order=["position"],
            broadcast_if_small=True,
        )

    return _write_join_output(spark, join, output, strict)


def join_listed_departments(
    spark: SparkSession,
    employees: ColumnNames,
    departments: ColumnNames,
    output: str,
    strict: bool = False,
) -> JobResult:
    """Write the employee records whose department is listed exactly once, and report duplicate department keys.

    Use this when a wrong name is worse than a missing record. Duplicate keys go to ``_rejected/repeated_departments``.
    """

    def join(quarantine: Quarantine) -> DataFrame:
        departments_df = read_departments(spark, departments, quarantine).drop(
            "position"
        )
        quarantine.set_aside(
            find_duplicate_keys(departments_df, "dept_no"), "repeated_departments"
        )
        employees_df = quarantine.parse(scan_lines(spark, employees), EMPLOYEES).select(
            *_EMPLOYEE
        )
        joined_df = sort_merge_join(
            employees_df, departments_df, "dept_no", how="left", broadcast_if_small=True
        )
        return joined_df.filter(col("dept_name").isNotNull() | col(REJECT).isNotNull())

    return _write_join_output(spark, join, output, strict)


def read_departments(
    spark: SparkSession, paths: ColumnNames, quarantine: Quarantine
) -> DataFrame:
    """Read the valid records from department files, each with the ``position`` of its source line."""
    return quarantine.screen(
        scan_lines(spark, paths, with_position=True), DEPARTMENTS
    ).drop("file_name")


def _write_join_output(
    spark: SparkSession,
    join: Callable[[Quarantine], DataFrame],
    output: str,
    strict: bool,
) -> JobResult:
    """Write the result of ``join`` and return the written rows.

    The output is unquoted, so a line with a tab inside a field cannot be parsed back. Such lines are counted
    as ``ambiguous_lines``, and their records are also saved in a Parquet sidecar directory that text readers ignore.
    """
    with publishing(spark, output) as staging_dir, quarantining(
        spark, staging_dir, strict
    ) as quarantine:
        ambiguous_df = quarantine.sift_lines(
            join(quarantine), EMPLOYEES.name, staging_dir, _OUTPUT
        )
        parseable_files = [
            escape_glob(f"{output}/{file.name}")
            for file in Storage(spark).children(staging_dir)
        ]
        if ambiguous_df is not None:
            ambiguous_df.write.parquet(f"{staging_dir}/{_AMBIGUOUS_RECORDS}")
            write_lines(ambiguous_df, staging_dir, _OUTPUT)
    field_indices = {name: index for index, name in enumerate(_OUTPUT)}
    parsed_df = project_fields(
        scan_lines(spark, parseable_files).select("line"),
        "line",
        field_indices,
        sep="\t",
    )
    if ambiguous_df is None:
        return JobResult(parsed_df, quarantine.counters)
    sidecar_df = spark.read.parquet(f"{output}/{_AMBIGUOUS_RECORDS}")
    return JobResult(
        parsed_df.union(sidecar_df),
        quarantine.counters | {"ambiguous_lines": sidecar_df.count()},
    )
