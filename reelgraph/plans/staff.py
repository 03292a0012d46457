"""Employee-department joins.  The department list is a small dimension: it
is broadcast after a row-count check, and joined by a plain shuffle join if it
ever outgrows the bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators.joins import broadcast_if_small
from reelgraph.sources import tables

MAX_BROADCAST_DEPARTMENTS = 100_000


def staff_pairs(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner equi-join on ``dno``: one row per matching pair; null matches nothing."""
    return employees.join(broadcast_if_small(departments, MAX_BROADCAST_DEPARTMENTS), "dno")


def employee_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee row with its department name and address."""
    pairs = staff_pairs(tables.employees(spark, folder, "ename", "dno", "address"),
                        tables.departments(spark, folder, "dname", "dno"))
    return pairs.select("ename", "dname", "address")


EMPLOYEE_DEPARTMENTS_SQL = """
SELECT e.ename, d.dname, e.address FROM employees e JOIN departments d ON e.dno = d.dno
"""


def employee_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The same pairs as one label ``ename dname``."""
    pairs = staff_pairs(tables.employees(spark, folder, "ename", "dno"),
                        tables.departments(spark, folder, "dname", "dno"))
    return pairs.select(F.concat("ename", F.lit(" "), "dname").alias("label"))


EMPLOYEE_LABELS_SQL = """
SELECT e.ename || ' ' || d.dname AS label FROM employees e JOIN departments d ON e.dno = d.dno
"""


def unmatched_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows whose department number is null or matches no department."""
    e = tables.employees(spark, folder, "ename", "dno", "address")
    d = broadcast_if_small(tables.departments(spark, folder, "dno"), MAX_BROADCAST_DEPARTMENTS)
    return e.join(d, "dno", "left_anti").select("ename", "dno", "address")


UNMATCHED_EMPLOYEES_SQL = """
SELECT ename, dno, address FROM employees e
WHERE e.dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""
