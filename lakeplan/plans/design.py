"""Jobs over stored dictionaries: consolidate, normalise and derive the lakehouse design.

The chain is consolidation -> normalisation -> canonical model -> keys,
partitioning, history and Bronze specification, all lazy DataFrames.
Jobs that make a dictionary or a piece of the design write it as a new version
under ``out_root`` (default: a fresh folder in the shared work area) and return
what was written.  ``design_run`` writes every stage of one run under a single
run id and the package manifest last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import design, dictionary, quality
from lakeplan.session import stage, work_dir
from lakeplan.sources.datasets import new_run_id, publish, read_version, write_csv, write_version, written_files
from lakeplan.sources.tables import read_table

SHEET_TABLES = {
    "tablas": "dict_tables",
    "columnas": "dict_columns",
    "medidas": "dict_measures",
    "relaciones": "dict_relationships",
}


class Dictionaries:
    """Stored dictionary sheets of one input folder and everything derived from them."""

    def __init__(self, spark: SparkSession, root: str, sheets: dict[str, DataFrame] | None = None):
        """Over the stored sheets under ``root``, or over fresh ``sheets`` of the same form."""
        self.spark = spark
        self.root = root
        self.raw = sheets or {k: read_table(spark, root, t) for k, t in SHEET_TABLES.items()}
        self.listing = read_table(spark, root, "model_listing")
        self._frozen: dict[str, DataFrame] = {}

    def freeze(self) -> None:
        """Keep the shared base of a multi-output run after its first use.

        The normalised sheets, canonical model, keys and attribute profile
        are persisted (memory, spilling to disk), so each written stage
        reuses them instead of recomputing consolidation.  Their lineage is
        a few scans and shuffles deep, so a lost block is cheap to rebuild.
        """
        for name in ("live", "tablas", "columnas", "medidas", "relaciones", "entities", "attributes", "edges", "pks", "profile", "fks"):
            self._frozen[name] = getattr(self, name)().persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for df in self._frozen.values():
            df.unpersist()
        self._frozen.clear()

    def _get(self, name: str, build) -> DataFrame:
        return self._frozen[name] if name in self._frozen else build()

    # consolidation
    def live(self) -> DataFrame:
        return self._get('live', lambda: dictionary.live_dictionaries(dictionary.workbooks(*self.raw.values()), self.listing))

    def selected(self) -> DataFrame:
        return dictionary.selected_workbooks(self.live())

    def consolidated(self, sheet: str) -> DataFrame:
        return dictionary.consolidate(self.raw[sheet], self.selected(), dictionary.SHEET_COLUMNS[sheet])

    def selected_models(self) -> DataFrame:
        return self.selected().select("area_id", "pbix_source")

    # normalisation
    def tablas(self) -> DataFrame:
        return self._get('tablas', lambda: dictionary.normalize_tables(self.consolidated("tablas")))

    def columnas(self) -> DataFrame:
        return self._get('columnas', lambda: dictionary.normalize_columns(self.consolidated("columnas")))

    def medidas(self) -> DataFrame:
        return self._get('medidas', lambda: dictionary.normalize_measures(self.consolidated("medidas")))

    def relaciones(self) -> DataFrame:
        return self._get('relaciones', lambda: dictionary.normalize_relationships(self.consolidated("relaciones")))

    # canonical model
    def entities(self) -> DataFrame:
        return self._get('entities', lambda: design.build_entities(self.tablas()))

    def attributes(self) -> DataFrame:
        return self._get('attributes', lambda: design.build_attributes(self.columnas()))

    def edges(self) -> DataFrame:
        return self._get('edges', lambda: design.build_relationships(self.relaciones()))

    def pks(self) -> DataFrame:
        return self._get('pks', lambda: design.infer_primary_keys(self.attributes()))

    def fks(self) -> DataFrame:
        return self._get('fks', lambda: design.infer_foreign_keys(self.edges(), self.pks()))

    def profile(self) -> DataFrame:
        return self._get('profile', lambda: design.attribute_profile(self.attributes()))

    def summary(self) -> DataFrame:
        return design.summarize(self.selected_models(), self.entities(), self.attributes(), self.edges())


def live_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """Every stored workbook with whether its model is listed and whether it is the newest."""
    return Dictionaries(spark, root).live()


def consolidate_dictionaries(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the consolidated sheets of the newest workbook of every live model; the column sheet.

    The glossary of those models and the workbooks of unlisted models are written too.
    """
    d = Dictionaries(spark, root)
    sheets = {f"consolidado_{name}": d.consolidated(name) for name in ("columnas", "tablas", "medidas", "relaciones")}
    more = {"glosario": _glossary_of(d.selected_models()), "diccionarios_huerfanos": dictionary.orphan_workbooks(d.live())}
    return publish(sheets | more, out_root or work_dir(spark, "consolidated"), run_id)


def normalize_dictionary(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the consolidated sheets with canonical names and types; the column sheet."""
    d = Dictionaries(spark, root)
    sheets = {f"normalizado_{name}": getattr(d, name)() for name in ("columnas", "tablas", "medidas", "relaciones")}
    return publish(sheets, out_root or work_dir(spark, "normalized"), run_id)


def identifier_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw names that collapse to one canonical identifier within an area."""
    d = Dictionaries(spark, root)
    return dictionary.identifier_collisions(d.raw["tablas"], d.raw["columnas"])


def diff_dictionary_versions(spark: SparkSession, root: str) -> DataFrame:
    """Column rows added or removed between each model's two newest dictionaries."""
    return dictionary.diff_dictionary_versions(read_table(spark, root, "dict_columns"))


def stale_dictionary_report(spark: SparkSession, root: str) -> DataFrame:
    """Listed models with no dictionary, or whose newest one predates the model file."""
    d = Dictionaries(spark, root)
    return dictionary.stale_dictionary_report(d.listing, dictionary.latest_stamps(*d.raw.values()))


def type_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw type labels with their canonical label and usage counts."""
    return dictionary.type_label_profile(read_table(spark, root, "dict_columns"))


def orphan_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stored columns whose table is missing from the same workbook's tables sheet."""
    return quality.orphan_columns(read_table(spark, root, "dict_columns"), read_table(spark, root, "dict_tables"))


def build_entities(spark: SparkSession, root: str) -> DataFrame:
    """Canonical entities, one per source table per model."""
    return Dictionaries(spark, root).entities()


def build_canonical_model(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the canonical model (attributes, entities, relationships, summary); the attributes with key-candidate flags."""
    d = Dictionaries(spark, root)
    model = {"atributos": d.attributes(), "entidades": d.entities(), "relaciones_canon": d.edges(), "resumen": d.summary()}
    return publish(model, out_root or work_dir(spark, "canonical_model"), run_id)


def build_canonical_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Canonical relationships between entities."""
    return Dictionaries(spark, root).edges()


def summarize_canonical_model(spark: SparkSession, root: str) -> DataFrame:
    """Per area: entities, attributes, relationships, facts and dimensions."""
    return Dictionaries(spark, root).summary()


def infer_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """One guessed primary key per entity."""
    return Dictionaries(spark, root).pks()


def infer_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys pointing at each parent's guessed primary key."""
    return Dictionaries(spark, root).fks()


def infer_keys(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the guessed keys; the canonical attributes flagged as primary or foreign keys."""
    d = Dictionaries(spark, root)
    attributes, pks = stage(d.attributes(), "attributes"), stage(d.pks(), "primary_keys")
    fks = stage(design.infer_foreign_keys(d.edges(), pks), "foreign_keys")
    keys = {"atributos_modelo": design.flag_keys(attributes, pks, fks), "claves_primarias": pks, "claves_foraneas": fks}
    return publish(keys, out_root or work_dir(spark, "keys"), run_id)


def recommend_partitioning(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write time partitioning advice for every entity."""
    d = Dictionaries(spark, root)
    advice = design.recommend_partitioning(d.entities(), d.profile())
    return publish({"particionado": advice}, out_root or work_dir(spark, "partitioning"), run_id)


def recommend_history(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write history policy advice for every entity."""
    d = Dictionaries(spark, root)
    advice = design.recommend_history(d.entities(), d.profile())
    return publish({"historizacion": advice}, out_root or work_dir(spark, "history"), run_id)


def bronze_objects(spark: SparkSession, root: str) -> DataFrame:
    """Bronze landing objects with their trace keys."""
    return design.bronze_objects(Dictionaries(spark, root).tablas())


def generate_bronze_spec(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the Bronze specification (objects, and fields also as CSV); the fields of every object."""
    d = Dictionaries(spark, root)
    out_root, run_id = out_root or work_dir(spark, "bronze_spec"), run_id or new_run_id()
    spec = {"bronze_columnas": design.bronze_columns(d.columnas()), "bronze_objetos": design.bronze_objects(d.tablas())}
    fields = publish(spec, out_root, run_id)
    write_csv(fields, f"{out_root.rstrip('/')}/bronze_csv/run_id={run_id}")
    return fields


def table_design_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per table of every model: its kind, likely key and partitioning advice."""
    d = Dictionaries(spark, root)
    return design.table_design_overview(d.entities(), d.profile())


def attribute_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Attributes declared with different canonical types within one entity."""
    return design.attribute_type_conflicts(Dictionaries(spark, root).attributes())


def pooled_entity_report(spark: SparkSession, root: str) -> DataFrame:
    """Models and raw tables feeding each entity, and whether they agree on its kind."""
    d = Dictionaries(spark, root)
    return design.pooled_entity_report(d.entities(), d.attributes())


STAGES = (
    "consolidado",
    "normalizado",
    "entidades",
    "atributos",
    "relaciones_canon",
    "claves_primarias",
    "claves_foraneas",
    "particionado",
    "historizacion",
    "bronze_objetos",
    "bronze_columnas",
)


def design_outputs(d: Dictionaries) -> dict[str, DataFrame]:
    """Every stage output of a design run, keyed by stage name (all carry area_id)."""
    attributes = d.attributes()
    pks = d.pks()
    fks = d.fks()
    profile = d.profile()
    entities = d.entities()
    return {
        "consolidado": d.columnas().select("area_id", "pbix_source", *dictionary.SHEET_COLUMNS["columnas"]),
        "normalizado": d.columnas(),
        "entidades": entities,
        "atributos": attributes,
        "relaciones_canon": d.edges(),
        "claves_primarias": pks,
        "claves_foraneas": fks,
        "particionado": design.recommend_partitioning(entities, profile),
        "historizacion": design.recommend_history(entities, profile),
        "bronze_objetos": design.bronze_objects(d.tablas()),
        "bronze_columnas": design.bronze_columns(d.columnas()),
    }


def write_manifest(spark: SparkSession, out_root: str, run_id: str, complete: bool) -> None:
    """The manifest of a run: every file that it wrote, with bytes and time; none while the run is not complete."""
    out_root = out_root.rstrip("/")
    files = written_files(spark, out_root).filter(F.col("archivo").contains(f"/run_id={run_id}/") & ~F.col("archivo").startswith("manifest/"))
    item = F.struct("archivo", "tamano_bytes", F.date_format("modificado", "yyyy-MM-dd'T'HH:mm:ss.SSS").alias("modificado"))
    manifest = files.filter(F.lit(complete)).agg(
        F.lit(run_id).alias("run_id"),
        F.lit(complete).alias("completo"),
        F.count(F.lit(1)).alias("total_artefactos"),
        F.sort_array(F.collect_list(item)).alias("artefactos"),
    )
    manifest.write.mode("overwrite").json(f"{out_root}/manifest/run_id={run_id}")


def write_design(d: Dictionaries, run_id: str, out_root: str) -> dict[str, DataFrame]:
    """Write every stage of a design under one run id, and the manifest last; the main stages.

    Each is written as ``out_root/<stage>/run_id=<run_id>``; rerunning a run id
    replaces that run only.  While it runs, its manifest says that it is not
    complete.
    """
    spark = d.spark
    write_version(d.selected_models(), out_root, "modelos", run_id)
    write_manifest(spark, out_root, run_id, complete=False)
    outputs = design_outputs(d)
    extra = {
        "consolidado_tablas": d.tablas().select("area_id", "pbix_source", *dictionary.SHEET_COLUMNS["tablas"]),
        "consolidado_medidas": d.medidas().select("area_id", "pbix_source", *dictionary.SHEET_COLUMNS["medidas"]),
        "consolidado_relaciones": d.relaciones().select(
            "area_id", "pbix_source", *dictionary.SHEET_COLUMNS["relaciones"]
        ),
        "normalizado_tablas": d.tablas(),
        "normalizado_medidas": d.medidas(),
        "normalizado_relaciones": d.relaciones(),
        "glosario": _glossary_of(d.selected_models()),
        "diccionarios_huerfanos": dictionary.orphan_workbooks(d.live()),
        "atributos_modelo": design.flag_keys(d.attributes(), d.pks(), d.fks()),
        "resumen": d.summary(),
    }
    for name, df in (outputs | extra).items():
        write_version(df, out_root, name, run_id)
    write_csv(read_version(spark, out_root, "bronze_columnas", run_id), f"{out_root.rstrip('/')}/bronze_csv/run_id={run_id}")
    write_manifest(spark, out_root, run_id, complete=True)
    return outputs


def design_run(spark: SparkSession, root: str, run_id: str, out_root: str) -> DataFrame:
    """Run consolidation through the Bronze specification as one versioned run; the rows of each stage by area."""
    d = Dictionaries(spark, root)
    d.freeze()
    outputs = write_design(d, run_id, out_root)
    areas = d.selected_models().select("area_id").distinct()
    counts = None
    for step in outputs:
        written = read_version(spark, out_root, step, run_id)
        c = written.groupBy("area_id").agg(F.count(F.lit(1)).alias("filas")).withColumn("etapa", F.lit(step))
        counts = c if counts is None else counts.unionByName(c)
    grid = areas.select("area_id", F.explode(F.array(*map(F.lit, STAGES))).alias("etapa"))
    result = grid.join(counts, on=["area_id", "etapa"], how="left").select(
        "area_id",
        F.lit(run_id).alias("run_id"),
        "etapa",
        F.coalesce(F.col("filas"), F.lit(0)).cast("long").alias("filas"),
    )
    result = stage(result, "design_counts")
    d.release()
    return result


def _glossary_of(models: DataFrame) -> DataFrame:
    from lakeplan.operators.catalog import glossary_rows

    return glossary_rows(models.distinct())


def design_run_end_to_end(spark: SparkSession, root: str, run_id: str = "design_run", out_root: str | None = None) -> DataFrame:
    """Row counts per area and stage of one complete, versioned design run."""
    return design_run(spark, root, run_id, out_root or work_dir(spark, "design"))
