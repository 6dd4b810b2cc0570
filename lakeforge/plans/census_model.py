"""Salary classifier for the census table, trained and scored with Spark MLlib.

People whose record number is a multiple of five are held out; the model
learns from the others only. Categorical fields are indexed and one-hot
encoded, numeric fields are used as they are, and a logistic regression gives
the probability of the high salary class. The fitted pipeline is saved under
the work folder, and test accuracy and area under the ROC curve are written
beside it.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.census import HIGH, SALARY_CLASSES
from lakeforge.session import checkpoint_root
from lakeforge.sources.census import census_people

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def is_test_row(person_id: str = "person_id"):
    return (F.col(person_id) % 5) == 0


def salary_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=[f"{c}_num" for c in NUMERIC], outputCols=[f"{c}_imp" for c in NUMERIC])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                               standardization=True)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, model])


def _prepared(df: DataFrame) -> DataFrame:
    filled = df.select(
        "person_id", "salary",
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(f"{c}_num") for c in NUMERIC],
        (F.col("salary") == HIGH).cast("double").alias("label"))
    return filled


def census_salary_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out people with their actual salary class, predicted probability and class."""
    people = _prepared(census_people(spark, folder).where(F.col("salary").isin(SALARY_CLASSES)))
    train, test = people.where(~is_test_row()), people.where(is_test_row())
    fitted = salary_pipeline().fit(train)
    target = f"{checkpoint_root(spark)}/models/census_salary"
    fitted.write().overwrite().save(f"{target}/pipeline")
    scored = (fitted.transform(test)
              .select("person_id", "salary", "label",
                      vector_to_array("probability")[1].alias("p_high")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_high",
                                        metricName="areaUnderROC").evaluate(scored)
    result = scored.select("person_id", "salary", "p_high",
                           F.when(F.col("p_high") >= 0.5, F.lit(HIGH)).otherwise(F.lit("<=50K")).alias("predicted"))
    accuracy = result.agg(F.avg((F.col("predicted") == F.col("salary")).cast("double"))).first()[0]
    metrics = {"test_accuracy": accuracy, "test_auc": auc}
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{target}/metrics")
    return result
