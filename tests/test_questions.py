"""Dashboard questions: one answer per question, and SQL errors are raised."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from stockflow.plans import questions


def test_answers_follow_the_tags(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tags = Counter(r.intent for r in questions.tag_question_intent(spark, folder).collect())
    answers = questions.answer_question(spark, folder).collect()
    assert answers
    assert all(a.question_count <= tags[a.intent] and a.intent != "unresolved" for a in answers)


def test_all_rows_of_a_report_are_returned(spark):
    report = spark.range(10).withColumnRenamed("id", "units")
    rows = questions.answer_rows({"top_selling": report, "none": report.limit(0)}).collect()
    assert sorted(r.answer for r in rows) == [f'{{"units":{i}}}' for i in range(10)]


def test_run_sql_over_tables_and_errors(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = questions.run_sql(spark, folder, "SELECT count(*) AS n FROM products").first().n
    assert n > 0
    got = questions.run_sql(spark, folder, "SELECT msku FROM sku_sheet WHERE row_no = :r",
                            {"r": 2}).count()
    assert got == 1
    with pytest.raises(AnalysisException):
        questions.run_sql(spark, folder, "SELECT no_such_column FROM stock_movements").collect()
