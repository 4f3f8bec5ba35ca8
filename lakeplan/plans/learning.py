"""Learning job: predict a table class for every extracted table from analysts' stored labels."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import learn
from lakeplan.plans.corpus import Corpus
from lakeplan.session import stage, work_dir
from lakeplan.sources.tables import read_table

WB_KEY = ["area_id", "pbix_source", "workbook_stamp", "tabla"]
MODEL_KEY = ["area_id", "pbix_source", "tabla"]


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled stored tables with their features (labels outside the three classes are dropped)."""
    label = F.upper(F.trim(F.col("tipo")))
    tables = read_table(spark, root, "dict_tables").filter(label.isin(*learn.CLASSES) & F.col("tabla").isNotNull())
    return learn.with_features(tables.select(*WB_KEY, label.alias("label_text")))


def predict_table_class(
    spark: SparkSession, root: str, seed: int = 42, folds: int = 5, out_root: str | None = None
) -> DataFrame:
    """Class (HECHO, DIMENSION, OTRO) and confidence for every extracted table.

    The distinct names of labelled tables are dealt into ``folds``.  Each fold is
    predicted by a model that learned from the others, so no table's class comes
    from a label of its own name; tables of other names go to the first model.
    The models are stored under ``out_root`` with their seed, the accuracy over
    the held-out rows of all folds, and that of the most frequent class.
    """
    out_root = out_root or work_dir(spark, "table_class_model")
    labelled = training_rows(spark, root).withColumn("name", learn.name_key("tabla"))
    names = stage(learn.name_folds(labelled, seed, folds), "name_folds")
    labelled = stage(labelled.join(names, "name"), "labelled_tables")
    extracted = learn.with_features(Corpus(spark, root).tables()).withColumn("name", learn.name_key("tabla"))
    extracted = stage(extracted.join(names, "name", "left").withColumn("fold", F.coalesce("fold", F.lit(0))), "extracted_tables")

    held_out, predicted = [], []
    for fold in range(folds):
        mine = F.col("fold") == fold
        model = learn.train(labelled.filter(~mine), seed)
        model.write().overwrite().save(f"{out_root}/model/fold={fold}")
        held_out.append(learn.predict(model, labelled.filter(mine)).select("label_text", "clase"))
        predicted.append(learn.predict(model, extracted.filter(mine)).select(*MODEL_KEY, "clase", "confianza"))

    right = F.avg((F.col("clase") == F.col("label_text")).cast("double"))
    scored = reduce(DataFrame.unionByName, held_out).agg(F.count("*"), right, *[F.count_if(F.col("label_text") == c) for c in learn.CLASSES]).first()
    report = {"seed": seed, "held_out_rows": scored[0], "accuracy": scored[1], "majority_accuracy": max(scored[2:]) / max(scored[0], 1)}
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("overwrite").text(f"{out_root}/metrics")
    return reduce(DataFrame.unionByName, predicted)


def read_metrics(spark: SparkSession, out_root: str) -> dict:
    return json.loads(spark.read.text(f"{out_root}/metrics").first()[0])
