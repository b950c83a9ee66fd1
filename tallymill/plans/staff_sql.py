"""DuckDB reference SQL for the reports in ``staff``."""

from tallymill.plans.shared_sql import DEPARTMENTS_CTES, EMPLOYEES_CTES

EMPLOYEE_KEY_FIELDS = """
SELECT file_name, line_no, f[1] AS emp_no, f[3] AS first_name, f[5] AS gender, f[7] AS dept_no
FROM (SELECT *, string_split(line, ',') AS f FROM employee_lines)"""

CURRENT_EMPLOYEES = (
    f"WITH {EMPLOYEES_CTES} SELECT * EXCLUDE (file_name, line_no) FROM staff"
)

DEPARTMENT_AND_EMPLOYEE_RECORDS = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT 'department' AS source_tag, dept_no, dept_name FROM departments
UNION ALL BY NAME
SELECT 'employee' AS source_tag, dept_no, emp_no, first_name, gender FROM employees"""

EMPLOYEES_WITH_DEPARTMENT_NAMES = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT emp_no, first_name, gender, coalesce(dept_name, 'Not Found') AS dept_name
FROM employees LEFT JOIN department_names USING (dept_no)"""

DEPARTMENT_MEMBERS = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT emp_no, first_name, gender, coalesce(dept_name, '') AS dept_name
FROM employees LEFT JOIN department_names USING (dept_no)
QUALIFY row_number() OVER (PARTITION BY dept_no, emp_no ORDER BY file_name DESC, line_no DESC) = 1"""

EMPLOYEES_OF_LISTED_DEPARTMENTS = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT emp_no, first_name, gender, dept_name FROM employees JOIN departments USING (dept_no)
WHERE dept_no IN (SELECT dept_no FROM departments GROUP BY dept_no HAVING count(*) = 1)"""

DEPARTMENT_ROSTER = f"""
WITH {EMPLOYEES_CTES}
SELECT dept_no, row_number() OVER (PARTITION BY dept_no ORDER BY hire_date NULLS LAST, emp_no) AS pos,
       emp_no, first_name, hire_date
FROM staff"""

DEPARTMENT_HEADCOUNT = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT dept_no, coalesce(dept_name, 'Not Found') AS dept_name, count(emp_no) AS n_employees,
       count(*) FILTER (gender = 'F') AS n_female, count(*) FILTER (gender = 'M') AS n_male,
       count(*) FILTER (gender NOT IN ('F', 'M')) AS n_other
FROM department_names FULL JOIN staff USING (dept_no) GROUP BY ALL"""

HIRES_BY_DEPARTMENT_YEAR = f"""
WITH {EMPLOYEES_CTES}
SELECT *, (sum(n_hires) OVER (PARTITION BY dept_no ORDER BY hire_year))::BIGINT AS cum_hires
FROM (SELECT dept_no, year(hire_date)::INTEGER AS hire_year, count(*) AS n_hires
      FROM staff WHERE hire_date IS NOT NULL GROUP BY ALL)"""

EMPLOYEE_DEPARTMENT_HISTORY = f"""
WITH {EMPLOYEES_CTES},
marked AS (
    SELECT *, dept_no IS DISTINCT FROM lag(dept_no) OVER (PARTITION BY emp_no ORDER BY file_name, line_no)
              AS moved
    FROM employees),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY emp_no ORDER BY file_name, line_no) AS stay_no
    FROM marked)
SELECT emp_no, stay_no, dept_no, min(file_name) AS from_file,
       lead(min(file_name)) OVER (PARTITION BY emp_no ORDER BY stay_no) AS to_file, count(*) AS n_lines
FROM numbered GROUP BY emp_no, stay_no, dept_no"""

DEPARTMENT_TRANSFERS = f"""
WITH {EMPLOYEES_CTES}
SELECT from_dept, dept_no AS to_dept, count(*) AS n_moves, min(file_name) AS first_file, max(file_name) AS last_file
FROM (SELECT *, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY file_name, line_no) AS from_dept FROM employees)
WHERE from_dept <> dept_no GROUP BY ALL"""

DEPARTMENT_HEADCOUNT_HISTORY = f"""
WITH {EMPLOYEES_CTES},
files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no FROM employees GROUP BY file_name),
snapshots AS (
    SELECT file_no, emp_no, dept_no FROM files JOIN employees AS e ON e.file_name <= files.file_name
    QUALIFY row_number() OVER (PARTITION BY file_no, emp_no ORDER BY e.file_name DESC, line_no DESC) = 1)
SELECT dept_no, file_name, count(*) FILTER (was IS NULL) AS n_joined, count(*) FILTER (still IS NULL) AS n_left,
       count(still) AS n_employees
FROM (SELECT *, true AS still FROM snapshots)
FULL JOIN (SELECT file_no + 1 AS file_no, emp_no, dept_no, true AS was FROM snapshots) USING (file_no, emp_no, dept_no)
JOIN files USING (file_no) GROUP BY dept_no, file_name HAVING n_joined + n_left > 0"""
