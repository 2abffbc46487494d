"""Connected groups of departments, courses and students.

Both reports build a bipartite graph from the logs and label its connected
components with :func:`coursepulse.operators.components.bipartite_components`.
No pairs of departments or students are ever formed: edges stay
(course, department) or (course, student), so a course shared by many
departments or taken by a third of all students adds only its own edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.components import bipartite_components
from coursepulse.sources.tables import read_departments, read_logs


def department_course_components(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Departments linked through shared courses: id, component_id (least id), component_size.

    Nodes are department ids that match ``departments.id`` on a row with a
    course; two departments are linked when rows of one course carry both.
    """
    ids = depts.select(F.col("id").alias("depart")).distinct()
    edges = (
        logs.where(F.col("courseid").isNotNull() & F.col("depart").isNotNull())
        .select("depart", "courseid")
        .distinct()
        .join(ids, "depart", "left_semi")
    )
    labels, _ = bipartite_components(edges, left="depart", right="courseid")
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("depart").cast("long").alias("id"),
        F.col("component").cast("long").alias("component_id"),
        F.col("component_size").cast("long"),
    )


def student_course_components(logs: DataFrame) -> DataFrame:
    """Connected groups of courses and students: least courseid, courses and students in each."""
    edges = logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()).select("courseid", "userid")
    courses, students = bipartite_components(edges, left="courseid", right="userid")
    n_courses = courses.groupBy("component").agg(F.count("*").alias("n_courses"))
    n_students = students.groupBy("component").agg(F.count("*").alias("n_students"))
    return n_courses.join(n_students, "component").select(
        F.col("component").cast("int").alias("component_id"), "n_courses", "n_students"
    )


def department_course_components_job(spark: SparkSession, root: str) -> DataFrame:
    return department_course_components(read_logs(spark, root), read_departments(spark, root))


def student_course_components_job(spark: SparkSession, root: str) -> DataFrame:
    return student_course_components(read_logs(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

DEPARTMENT_COURSE_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT l.depart AS d, l.courseid AS c FROM user_logs l JOIN departments x ON l.depart = x.id
  WHERE l.courseid IS NOT NULL
), links AS (
  SELECT DISTINCT a.d AS src, b.d AS dst FROM edges a JOIN edges b ON a.c = b.c
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), comp AS (
  SELECT src AS id, min(dst) AS component_id FROM reach GROUP BY src
)
SELECT CAST(id AS BIGINT) AS id, CAST(component_id AS BIGINT) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""
