"""Employee and department reports. Deduplication keeps the most recently delivered record for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, year

from tallymill.functions.numbers import or_zero
from tallymill.operators.aggregates import count_by_key, last_by_key
from tallymill.operators.joins import (
    NOT_FOUND,
    broadcast_lookup_join,
    repartition_join,
    sort_merge_join,
)
from tallymill.operators.ordering import secondary_sort
from tallymill.operators.records import project_fields, tagged_union
from tallymill.operators.windows import (
    collapse_runs,
    with_row_number,
    with_preceding_aggregates,
)
from tallymill.sources.formats import DEPARTMENTS, EMPLOYEES
from tallymill.sources.publish import publish_table
from tallymill.sources.scratch import materialize, new_scratch_path
from tallymill.sources.tables import read_records, read_table

_EMPLOYEE_COLUMNS = ["emp_no", "first_name", "gender"]


def employee_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields used by the department joins from every employee line. Missing fields are null."""
    field_indices = {
        name: EMPLOYEES.columns.index(name) for name in [*_EMPLOYEE_COLUMNS, "dept_no"]
    }
    return project_fields(
        read_table(spark, data_dir, "employee_lines"), "line", field_indices
    )


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each employee."""
    return _latest(spark, data_dir, *EMPLOYEES.columns[1:])


def department_and_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union department and employee records, keyed by department and tagged with their source."""
    departments = _read_departments(spark, data_dir).drop("position")
    employees = _read_employees(spark, data_dir, "dept_no", *_EMPLOYEE_COLUMNS)
    return tagged_union(
        {"department": departments, "employee": employees}, "source_tag"
    )


def employees_with_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employee record with its department name, or 'Not Found' if unmatched."""
    employees = _read_employees(spark, data_dir, "dept_no", *_EMPLOYEE_COLUMNS)
    joined = broadcast_lookup_join(
        employees,
        _read_departments(spark, data_dir),
        "dept_no",
        dimension_order=["position"],
    )
    return joined.drop("dept_no")


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed employee-department pair, with the department name or an empty string."""
    employees = _read_employees(
        spark, data_dir, "dept_no", "position", *_EMPLOYEE_COLUMNS
    )
    order_by = ["position"]
    joined = repartition_join(
        employees,
        _read_departments(spark, data_dir),
        "dept_no",
        "emp_no",
        fact_order=order_by,
        dimension_order=order_by,
    )
    return joined.select(*_EMPLOYEE_COLUMNS, "dept_name")


def employees_of_listed_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee records whose department is listed exactly once, with the department name."""
    employees = _read_employees(spark, data_dir, "dept_no", *_EMPLOYEE_COLUMNS)
    return sort_merge_join(
        employees, _read_departments(spark, data_dir).drop("position"), "dept_no"
    ).drop("dept_no")


def department_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return current employees, clustered by department and sorted by hire date with nulls last."""
    employees = materialize(
        _latest(spark, data_dir, "dept_no", "first_name", "hire_date")
    )
    ranked = with_row_number(
        employees, "dept_no", [col("hire_date").isNull(), "hire_date", "emp_no"]
    )
    roster = secondary_sort(
        ranked.select("dept_no", "pos", "emp_no", "first_name", "hire_date"),
        "dept_no",
        ["pos"],
    )
    return publish_table(roster, output or new_scratch_path(spark, "roster"))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current employees by department and gender, including empty and unknown departments."""
    count_exprs = {
        "n_employees": count("*"),
        "n_female": count_if(col("gender") == "F"),
        "n_male": count_if(col("gender") == "M"),
        "n_other": count_if(~col("gender").isin("F", "M")),
    }
    employees = _latest(spark, data_dir, "dept_no", "gender")
    headcounts = employees.groupBy("dept_no").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    departments = last_by_key(
        _read_departments(spark, data_dir), "dept_no", ["position"]
    )
    return departments.join(headcounts, "dept_no", "full").select(
        "dept_no",
        coalesce("dept_name", lit(NOT_FOUND)).alias("dept_name"),
        *[or_zero(name).alias(name) for name in count_exprs],
    )


def hires_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current employees by department and hire year, with a running total per department."""
    employees = _latest(spark, data_dir, "dept_no", "hire_date").filter(
        col("hire_date").isNotNull()
    )
    hires = count_by_key(
        employees.withColumn("hire_year", year("hire_date")),
        ["dept_no", "hire_year"],
        "n_hires",
    )
    return hires.withColumn(
        "cum_hires",
        F.sum("n_hires").over(Window.partitionBy("dept_no").orderBy("hire_year")),
    )


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's department assignments, with the files in which each began and was superseded."""
    assignments = collapse_runs(
        _read_employees(spark, data_dir, "emp_no", "position", "dept_no"),
        "emp_no",
        "position",
        "dept_no",
    )
    return assignments.select(
        "emp_no",
        col("run_no").alias("stay_no"),
        "dept_no",
        col("first.file_name").alias("from_file"),
        col("next.file_name").alias("to_file"),
        col("n_rows").alias("n_lines"),
    )


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers by source and destination department, with the first and last files that record one."""
    records = _read_employees(spark, data_dir, "emp_no", "position", "dept_no")
    with_previous = with_preceding_aggregates(
        records,
        "emp_no",
        ["position"],
        maxima={"previous": struct("position", "dept_no")},
    )
    transfers = with_previous.filter(col("dept_no") != col("previous.dept_no"))
    return transfers.groupBy(
        col("previous.dept_no").alias("from_dept"), col("dept_no").alias("to_dept")
    ).agg(
        count("*").alias("n_moves"),
        F.min("position.file_name").alias("first_file"),
        F.max("position.file_name").alias("last_file"),
    )


def department_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's joiners and leavers per input file, with the resulting headcount.

    Only an employee's last record in each file is used. A department has rows only for files that changed its staff.
    """
    records = _read_employees(
        spark, data_dir, "emp_no", "file_name", "position", "dept_no"
    )
    latest_per_file = materialize(
        last_by_key(records, ["emp_no", "file_name"], ["position"]).drop("position")
    )
    with_previous = with_preceding_aggregates(
        latest_per_file,
        "emp_no",
        ["file_name"],
        maxima={"previous": struct("file_name", "dept_no")},
    )
    transitions = with_previous.select(
        "file_name",
        col("dept_no").alias("joined"),
        col("previous.dept_no").alias("left"),
    )
    changes = materialize(
        transitions.filter(~col("joined").eqNullSafe(col("left")))
        .unpivot("file_name", ["joined", "left"], "way", "dept_no")
        .dropna(subset="dept_no")
        .groupBy("dept_no", "file_name")
        .agg(
            *[
                count_if(col("way") == direction).alias(f"n_{direction}")
                for direction in ("joined", "left")
            ]
        )
    )
    net_change = col("n_joined") - col("n_left")
    history = with_preceding_aggregates(
        changes, "dept_no", ["file_name"], sums={"n_employees": net_change}
    )
    return history.withColumn("n_employees", col("n_employees") + net_change)


def _read_employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_records(spark, data_dir, "employee_lines", EMPLOYEES).select(*columns)


def _read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir, "department_lines", DEPARTMENTS).drop(
        "file_name"
    )


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    records = _read_employees(spark, data_dir, "emp_no", "position", *columns)
    return last_by_key(records, "emp_no", ["position"]).drop("position")
