"""Learning analysts' table classes from stored dictionaries with Spark ML.

Features are built with built-in expressions from the table name: the
keyword rule's label and one token per keyword the name contains.  They are
hashed into a sparse vector and fed to a multinomial logistic regression,
whose training aggregates gradients across executors.  Column names and types
are left out: they differ little between the classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeplan.functions.labels import table_class
from lakeplan import rules
from lakeplan.functions.text import strip_ws

CLASSES = ("HECHO", "DIMENSION", "OTRO")


def name_key(c) -> Column:
    """The name a split is made on: stripped and lower-cased."""
    return F.lower(strip_ws(c))


# Name hints offered to the model besides the rule's keywords: words analysts use
# to mark facts and dimensions in table names.
EXTRA_HINTS = ("fact", "dim", "hecho", "dimension")


def name_tokens(tabla: Column) -> Column:
    """The keyword rule's label plus one token per keyword the name contains.

    Separate keyword tokens let the model learn which keywords analysts
    actually follow (the rule's ``ie`` fires on many non-facts) instead of
    trusting the rule's first match.
    """
    low = F.lower(tabla)
    hints = [*rules.FACT_KEYWORDS, *rules.DIMENSION_KEYWORDS, *EXTRA_HINTS]
    hits = F.filter(F.array(*[F.when(low.contains(k), F.lit("k:" + k)) for k in hints]), lambda x: x.isNotNull())
    return F.concat(F.array(F.concat(F.lit("rule:"), table_class(tabla))), hits)


def with_features(tables: DataFrame) -> DataFrame:
    return tables.withColumn("tokens", name_tokens(F.col("tabla")))


def name_folds(tables: DataFrame, seed: int, folds: int = 5) -> DataFrame:
    """Every distinct table name with one of ``folds`` seeded folds of equal size, give or take one name.

    Names are numbered in order of a seeded hash: within slices of the hash, and
    from there on by the sizes of the slices before, so no task holds all names.
    """
    order = F.xxhash64(F.lit(seed), "name")
    names = tables.select(name_key("tabla").alias("name")).distinct().withColumn("slice", F.shiftrightunsigned(order, 54))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = names.groupBy("slice").agg(F.count("*").alias("n"))
    starts = sizes.select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("slice").orderBy(order, "name"))
    return names.withColumn("place", place).join(starts, "slice").select("name", ((F.col("start") + F.col("place")) % folds).cast("int").alias("fold"))


def train(labeled: DataFrame, seed: int, num_features: int = 1 << 16) -> PipelineModel:
    """Fit hashing + logistic regression on rows with ``tokens`` and ``label_text``."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, family="multinomial")
    pipeline = Pipeline(stages=[indexer, hashing, lr])
    return pipeline.fit(labeled)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Class and confidence (highest class probability) for rows with ``tokens``."""
    labels = model.stages[0].labelsArray[0]
    if "label_text" not in rows.columns:
        rows = rows.withColumn("label_text", F.lit(labels[0]))
    scored = model.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="clase", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("confianza", F.array_max(vector_to_array(F.col("probability"))))
