"""Jobs over the landed model files: parse, classify and check every model at once.

Each job takes the folder holding the input tables and returns a DataFrame.
Reports parse lazily; jobs that write dictionaries call ``parse_once`` first, so
that the landed files are read a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.operators import catalog, column_usage, extract, quality
from lakeplan.session import stage, work_dir
from lakeplan.sources.datasets import new_run_id, read_version, write_versions
from lakeplan.sources.tables import read_table

MODEL_KEY = ["area_id", "pbix_source"]


class Corpus:
    """The parsed corpus of one input folder, built lazily."""

    def __init__(self, spark: SparkSession, root: str | None, model_files: DataFrame | None = None):
        """Over the landed table under ``root``, or over any rows of that form."""
        self.spark = spark
        self.root = root
        self.model_files = read_table(spark, root, "model_files") if model_files is None else model_files
        self.files = extract.distinct_files(self.model_files)
        self.lines = extract.to_lines(self.files)
        self._parsed: dict[str, DataFrame] = {}

    def parse_once(self) -> Corpus:
        """Read the landed files once: store them without copies, and what each parser finds in them."""
        self.files = stage(self.files, "model_files")
        self.lines = extract.to_lines(self.files)
        self._parsed = {name: stage(getattr(self, name)(), name) for name in ("tables", "columns", "measures", "edges")}
        return self

    def _get(self, name: str, build) -> DataFrame:
        return self._parsed[name] if name in self._parsed else build()

    def models(self) -> DataFrame:
        return self.files.select(*MODEL_KEY).distinct()

    def tables(self) -> DataFrame:
        return self._get("tables", lambda: extract.extract_tables(self.files))

    def columns(self) -> DataFrame:
        return self._get("columns", lambda: extract.extract_columns(self.lines))

    def measures(self) -> DataFrame:
        return self._get("measures", lambda: extract.extract_measures(self.lines))

    def edges(self) -> DataFrame:
        return self._get("edges", lambda: extract.extract_relationships(self.lines))

    def classified_tables(self) -> DataFrame:
        return catalog.classify_tables(self.tables())

    def classified_edges(self) -> DataFrame:
        return catalog.classify_relationships(self.edges())

    def classified_columns(self) -> DataFrame:
        return catalog.classify_columns(self.columns(), self.classified_tables())

    def glossary(self) -> DataFrame:
        return catalog.glossary_rows(self.models())

    def sheets(self) -> dict[str, DataFrame]:
        """The five dictionary sheets of every model."""
        return {
            "Tablas": self.classified_tables(),
            "Columnas": self.classified_columns(),
            "Medidas": self.measures(),
            "Relaciones": self.classified_edges(),
            "Glosario": self.glossary(),
        }


def split_model_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, stripped lines of every landed model file."""
    return Corpus(spark, root).lines


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables of every model from its table file names, technical date tables dropped."""
    return Corpus(spark, root).tables()


def extract_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns and declared data types of every table."""
    return Corpus(spark, root).columns()


def extract_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures with their cleaned DAX."""
    return Corpus(spark, root).measures()


def extract_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Relationship edges of every model."""
    return Corpus(spark, root).edges()


def classify_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted table labelled HECHO, DIMENSION or OTRO."""
    return Corpus(spark, root).classified_tables()


def classify_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted edge labelled negocio or tecnica."""
    return Corpus(spark, root).classified_edges()


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted column with its table's class."""
    return Corpus(spark, root).classified_columns()


def glossary_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fixed glossary sheet of every model."""
    return Corpus(spark, root).glossary()


def dangling_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Business edges with an end table missing from their own model."""
    c = Corpus(spark, root)
    return quality.dangling_relationships(c.classified_edges(), c.tables())


def invalid_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures whose DAX is blank or still starts with '='."""
    return quality.invalid_measures(Corpus(spark, root).measures())


def facts_without_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Fact tables with no numeric column."""
    c = Corpus(spark, root)
    return quality.facts_without_numbers(c.classified_tables(), c.columns())


def unclosed_measure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Models where measure headers outnumber extracted measures."""
    c = Corpus(spark, root)
    return quality.unclosed_measure_audit(c.models(), extract.measure_header_counts(c.lines), c.measures())


def largest_models_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest models of each area by the bytes of their decomposed files."""
    from pyspark.sql import Window

    c = Corpus(spark, root)
    sizes = c.files.groupBy(*MODEL_KEY).agg(
        F.sum("size").cast("long").alias("bytes"), F.count(F.lit(1)).alias("archivos")
    )
    w = Window.partitionBy("area_id").orderBy(F.desc("bytes"), F.asc("pbix_source"))
    return (
        sizes.withColumn("rango", F.row_number().over(w))
        .filter(F.col("rango") <= k)
        .select("area_id", F.col("rango").cast("int").alias("rango"), "pbix_source", "bytes", "archivos")
    )


def area_catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per area: listed models, models with files, and extracted catalog sizes."""
    c = Corpus(spark, root).parse_once()
    listing = read_table(spark, root, "model_listing")
    parts = [
        listing.groupBy("area_id").agg(F.count(F.lit(1)).alias("modelos_listados")),
        c.models().groupBy("area_id").agg(F.count(F.lit(1)).alias("modelos_con_archivos")),
        c.tables().groupBy("area_id").agg(F.count(F.lit(1)).alias("tablas")),
        c.columns().groupBy("area_id").agg(F.count(F.lit(1)).alias("columnas")),
        c.measures().groupBy("area_id").agg(F.count(F.lit(1)).alias("medidas")),
        c.edges().groupBy("area_id").agg(F.count(F.lit(1)).alias("relaciones")),
    ]
    areas = listing.select("area_id").unionByName(c.model_files.select("area_id")).distinct()
    out = areas
    for p in parts:
        out = out.join(p, on="area_id", how="left")
    names = ["modelos_listados", "modelos_con_archivos", "tablas", "columnas", "medidas", "relaciones"]
    return out.select("area_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def export_model_dictionary(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the five dictionary sheets of every model as one version; rows per model and sheet.

    Without ``out_root`` they go to a fresh folder in the shared work area.
    """
    c = Corpus(spark, root).parse_once()
    out_root = out_root or work_dir(spark, "model_dictionary")
    run_id = run_id or new_run_id()
    sheets = c.sheets()
    write_versions({name.lower(): sheet for name, sheet in sheets.items()}, out_root, run_id)
    written = {name: read_version(spark, out_root, name.lower(), run_id) for name in sheets}
    return catalog.sheet_sizes(c.models(), written)


def table_data_sources(spark: SparkSession, root: str, connectors=rules.SOURCE_CONNECTORS) -> DataFrame:
    """The source systems that each model table is loaded from."""
    return extract.extract_data_sources(Corpus(spark, root).files, connectors)


def column_usage_in_models(spark: SparkSession, root: str) -> DataFrame:
    """How often DAX and relationships use each model column, so that unused ones can stay out of the lakehouse."""
    c = Corpus(spark, root)
    c.files = stage(c.files, "model_files")
    c.lines = extract.to_lines(c.files)
    return column_usage.column_usage(c.files, stage(c.columns(), "columns"), c.classified_edges())
