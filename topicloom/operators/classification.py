"""Label prediction from topic mixtures using MLlib's multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.plans.bounds import collect_bounded
from topicloom.plans.storage import store

MAX_CLASSES = 10_000
# Light regularization keeps the coefficients finite when a topic occurs in only one class.
REG_PARAM = 0.01
# Train until the loss converges. MLlib also requires an iteration limit, so use the maximum int.
TOLERANCE, NO_LIMIT = 1e-4, 2**31 - 1


def predict_labels(scored: DataFrame, label_col: str, trains: Column) -> DataFrame:
    """Add ``predicted`` and its estimated probability, ``confidence``, to rows with a ``mixture``.

    The classifier is trained only on labelled rows where ``trains`` is true. If there are none,
    both new columns are null.
    """
    # The square root transform spreads out the small probabilities that distinguish secondary topics.
    df = store(
        scored.withColumns(
            {
                "known": F.when(trains, F.col(label_col)),
                "roots": array_to_vector(F.transform("mixture", F.sqrt)),
            }
        )
    )
    training = df.filter(F.col("known").isNotNull())
    label_rows = collect_bounded(
        training.select("known").distinct(), MAX_CLASSES, "different labels"
    )
    classes = F.lit(sorted(row.known for row in label_rows)).cast(
        f"array<{scored.schema[label_col].dataType.simpleString()}>"
    )
    if len(label_rows) < 2:
        df = df.withColumn("chances", F.array_repeat(F.lit(1.0), len(label_rows)))
    else:
        estimator = LogisticRegression(
            featuresCol="roots",
            labelCol="class",
            probabilityCol="chances",
            family="multinomial",
            regParam=REG_PARAM,
            maxIter=NO_LIMIT,
            tol=TOLERANCE,
        )
        label_index = F.array_position(classes, F.col("known")) - 1
        classifier = estimator.fit(training.select("roots", label_index.alias("class")))
        df = classifier.transform(df).withColumn("chances", vector_to_array("chances"))
    confidence = F.array_max("chances")
    predicted_index = (F.array_position("chances", confidence) - 1).cast("int")
    return df.select(
        *scored.columns,
        F.get(classes, predicted_index).alias("predicted"),
        confidence.alias("confidence"),
    )
