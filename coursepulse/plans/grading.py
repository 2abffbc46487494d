"""How strictly courses grade, apart from how good their students are.

A course with weak students has low grades without being strict.  So each grade
is explained as the overall mean plus a number for the student and one for the
course, with all numbers kept small: the sum of squared errors and squared
numbers is least.  With the students' numbers put in terms of the courses', one
sparse system over the courses remains.  It is solved by conjugate gradients:
every step is a join and two sums over the tables, and never forms the system.

Students with the same courses enter the system alike, so each set of courses
is kept once with the number of its students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.codes import is_valid_grade
from coursepulse.sources.sinks import StoredTable, materialize, store
from coursepulse.sources.tables import read_logs


def course_grading_severity(logs: DataFrame, accuracy: float = 0.0005) -> DataFrame:
    """Per course: its grades, their mean, and the grade it would give an average student.

    A student's repeated rows in a course count once for each different grade.
    ``adjusted_grade`` is at most ``accuracy`` away from the exact solution.
    """
    grades = store(
        logs.where(is_valid_grade(F.col("namer_level")) & F.col("userid").isNotNull() & F.col("courseid").isNotNull())
        .select("userid", "courseid", F.col("namer_level").cast("int").alias("grade"))
        .distinct(),
        "grades",
    )
    mean = grades.df.agg(F.avg("grade")).first()[0]
    if mean is None:
        return grades.df.select("courseid", F.lit(0).cast("long").alias("n_grades"),
                                F.lit(0.0).alias("mean_grade"), F.lit(0.0).alias("adjusted_grade"))
    sets, state = _equations(grades.df, mean)
    solved = _solve(sets.df, state, accuracy)
    per_course = grades.df.groupBy("courseid").agg(F.count("*").alias("n_grades"), F.avg("grade").alias("mean_grade"))
    result = materialize(
        per_course.join(solved.df.select("courseid", (F.col("x") + mean).alias("adjusted_grade")), "courseid"), "grading_severity"
    )
    for table in (grades, sets, solved):
        table.drop()
    return result


def _equations(grades: DataFrame, mean: float) -> tuple[StoredTable, StoredTable]:
    """The sets of courses that students take, and the courses with the right side of their equations.

    With ``n`` grades of a student, the student's number is the sum of what the
    courses leave unexplained, divided by ``n + 1``.
    """
    student = Window.partitionBy("userid")
    rest = F.col("grade") - F.lit(mean)
    shared = rest - F.sum(rest).over(student) / (F.count("*").over(student) + 1)
    unit = 1 / (F.count("*").over(student) + 1)
    courses = grades.select("courseid", shared.alias("right"), unit.alias("unit")).groupBy("courseid").agg(
        (F.count("*") + 1).cast("double").alias("diagonal"),
        F.sum("right").alias("r"),
        (F.sum("unit") + 1).alias("surplus"),  # by which the diagonal exceeds the rest of the row
    )
    taken = grades.groupBy("userid").agg(F.array_sort(F.collect_list("courseid")).alias("courses"))
    known = store(taken.groupBy("courses").count().withColumn("set_id", F.monotonically_increasing_id()), "course_sets")
    sets = store(
        known.df.select("set_id", (F.col("count") / (F.size("courses") + 1)).alias("share"), F.explode("courses").alias("courseid")),
        "set_members",
    )
    known.drop()
    return sets, store(courses.withColumns({"x": F.lit(0.0), "p": F.col("r") / F.col("diagonal")}), "severity_steps")


def _solve(sets: DataFrame, state: StoredTable, accuracy: float) -> StoredTable:
    """Conjugate gradients, scaled by the diagonal, until no ``x`` can be off by more than ``accuracy``.

    Every row's diagonal exceeds the sum of its other entries by ``surplus``,
    so the largest error is at most the largest of residual through surplus.
    """
    energy = F.sum(F.col("r") * F.col("r") / F.col("diagonal"))
    size, error = state.df.agg(energy, F.max(F.abs("r") / F.col("surplus"))).first()
    while error > accuracy:
        in_set = F.sum("p").over(Window.partitionBy("set_id"))
        others = sets.join(state.df.select("courseid", "p"), "courseid").select("courseid", (F.col("share") * in_set).alias("q"))
        step = store(
            state.df.join(others.groupBy("courseid").agg(F.sum("q").alias("q")), "courseid").withColumn(
                "q", F.col("diagonal") * F.col("p") - F.col("q")
            ),
            "severity_steps",
        )
        length = size / step.df.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = step.df.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        before = size
        size, error = moved.agg(energy, F.max(F.abs("r") / F.col("surplus"))).first()
        following = store(
            moved.withColumn("p", F.col("r") / F.col("diagonal") + (size / before) * F.col("p")).drop("q"), "severity_steps"
        )
        state.drop()
        step.drop()
        state = following
    return state


def course_grading_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return course_grading_severity(read_logs(spark, root))
