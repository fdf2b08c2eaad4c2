"""The grade model: held-out ratings, and rows that carry nothing."""

import os

from pyspark.sql import functions as F

from collistar.llm import quality


def test_held_out_ratings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_grades(quality.graded(docs, labels.where(~held_out)))
    rated = quality.grade_documents(quality.graded(docs, labels.where(held_out)), model)
    good, keep = F.col("grade") == 2, F.col("p_top") >= 0.5
    kept, caught = rated.where("text IS NOT NULL").agg(F.avg(F.when(good, keep.cast("int"))), F.avg(F.when(~good, (~keep).cast("int")))).first()
    assert kept > 0.97 and caught > 0.9
    assert list(model.thresholds) == sorted(model.thresholds)


def test_odd_rows(spark):
    rated = spark.createDataFrame([("good words here", 1), ("bad", 0), (None, 1), ("x", None), ("", 0)] * 3, "text string, grade int")
    model = quality.fit_grades(rated)
    rows = quality.grade_documents(rated.withColumn("p_top", F.lit("taken")), model).collect()
    assert len(rows) == 15 and all(r.p_top == r.expected_grade == 0 for r in rows if not r.text)
    assert quality.fit_grades(rated.limit(0)) is None and quality.fit_grades(rated.where("grade = 1")) is None
    assert quality.grade_documents(rated, None).where("p_top IS NULL").count() == 15
