"""Corpus parsers: model files -> lines -> tables, columns, measures, edges.

All parsers run over every model of every area in one job, with built-in
expressions only.  The shape of the plan is deliberate:

* ``distinct_files`` deduplicates landed copies with one aggregation keyed
  by the file identity; that is the only shuffle of the parse.  It moves
  whole file rows (one row per file), never exploded lines.
* ``to_lines`` explodes text into numbered lines after that shuffle, so the
  lines of a file sit in the partition of their file.
* Every parser window is partitioned by the file identity (a superset of
  nothing else), which the deduplication already satisfies: Spark adds a
  sort inside each partition but no further exchange.

Windows are per file, never global, so one huge model spreads over many
tasks by file and no task holds more than its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.functions.labels import is_technical_table
from lakeplan.functions.text import LINE_BREAK, clean_dax, split_reference, strip_ws, text_after

FILE_KEY = ["area_id", "pbix_source", "kind", "file_name"]
MODEL_KEY = ["area_id", "pbix_source"]
TABLE_SUFFIX = ".tmdl"


def distinct_files(model_files: DataFrame) -> DataFrame:
    """One row per landed file identity; copies landed twice count once.

    Copies are exact, so any of them may stand for the file.
    """
    return model_files.groupBy(*FILE_KEY).agg(
        F.first("text").alias("text"),
        F.first("size").alias("size"),
        F.first("mtime_ns").alias("mtime_ns"),
    )


def to_lines(files: DataFrame) -> DataFrame:
    """Numbered, stripped lines of every file.

    Text splits at CR LF, CR or LF; a final line break adds no empty line
    and an empty text gives no rows.  Lines are stripped of Unicode white
    space at both ends; blank lines are kept as ``''``.
    """
    body = F.regexp_replace(F.col("text"), r"(\r\n|\r|\n)\z", "")
    # Lines are stripped inside the exploded array, so the strip runs once per
    # line even when later filters are pushed below this projection.
    stripped = F.transform(F.split(body, LINE_BREAK), lambda raw: strip_ws(raw))
    parts = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(stripped)
    return files.select(*FILE_KEY, F.posexplode(parts).alias("pos", "line")).select(
        *FILE_KEY,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def table_name(file_name) -> Column:
    """Table name of a table file: the file name with every ``.tmdl`` removed."""
    return F.replace(F.col(file_name) if isinstance(file_name, str) else file_name, F.lit(TABLE_SUFFIX), F.lit(""))


def _is_table_file() -> Column:
    return (F.col("kind") == "table") & F.col("file_name").endswith(TABLE_SUFFIX)


def extract_tables(files: DataFrame, technical_prefixes=rules.TECHNICAL_TABLE_PREFIXES) -> DataFrame:
    """One table per ``.tmdl`` table file (case-sensitive suffix), technical ones removed.

    Content is never read, so a zero-byte file is still a table.
    """
    return (
        files.filter(_is_table_file())
        .select(*MODEL_KEY, table_name("file_name").alias("tabla"))
        .filter(~is_technical_table("tabla", technical_prefixes))
    )


def extract_columns(lines: DataFrame, technical_prefixes=rules.TECHNICAL_TABLE_PREFIXES) -> DataFrame:
    """Columns and declared types of every non-technical table file.

    A line starting with ``column `` is a header; a later line containing
    ``dataType:`` emits the pending header with its type and clears it.  So
    among marker lines, a type line emits exactly when the marker line
    before it is a header.
    """
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    header = F.col("line").startswith("column ")
    typed = ~header & F.col("line").contains("dataType:")
    markers = (
        lines.filter(_is_table_file())
        .withColumn("tabla", table_name("file_name"))
        .filter(~is_technical_table("tabla", technical_prefixes))
        .filter(header | typed)
        .select(
            *FILE_KEY,
            "tabla",
            "line_no",
            header.alias("is_header"),
            F.when(header, strip_ws(F.replace(F.col("line"), F.lit("column "), F.lit("")))).alias("name"),
            F.when(~header, text_after("line", "dataType:")).alias("tipo"),
        )
    )
    paired = markers.select(
        "*",
        F.lag("is_header").over(w).alias("prev_header"),
        F.lag("name").over(w).alias("prev_name"),
    )
    return paired.filter(
        ~F.col("is_header") & F.coalesce(F.col("prev_header"), F.lit(False)) & (F.col("prev_name") != "")
    ).select(*MODEL_KEY, "tabla", F.col("prev_name").alias("columna"), "tipo")


def measure_blocks(lines: DataFrame) -> DataFrame:
    """Closed measure blocks with their ordered parts, before cleaning.

    A ``measure `` line opens a block and drops any open one.  Inside a block
    an ``expression:`` line adds the text after its marker and never closes;
    any other line is added, and the first one ending in ``)`` closes the
    block.  Technical tables are included.  Unclosed blocks emit nothing.
    """
    w_file = Window.partitionBy(*FILE_KEY).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    header = F.col("line").startswith("measure ")
    expression = ~header & F.col("line").contains("expression:")
    in_blocks = (
        lines.filter(_is_table_file())
        .select(
            *FILE_KEY,
            "line_no",
            "line",
            header.alias("is_header"),
            expression.alias("is_expression"),
            F.sum(header.cast("int")).over(w_file).alias("block"),
        )
        .filter(F.col("block") > 0)
    )
    w_block = Window.partitionBy(*FILE_KEY, "block")
    closer = ~F.col("is_header") & ~F.col("is_expression") & F.col("line").endswith(")")
    marked = in_blocks.select(
        "*",
        F.min(F.when(closer, F.col("line_no"))).over(w_block).alias("close_no"),
        F.max(F.when(F.col("is_header"), strip_ws(F.replace(F.col("line"), F.lit("measure "), F.lit(""))))).over(
            w_block
        ).alias("medida"),
    )
    part = F.when(F.col("is_expression"), text_after("line", "expression:")).otherwise(F.col("line"))
    return (
        marked.filter(F.col("close_no").isNotNull() & ~F.col("is_header") & (F.col("line_no") <= F.col("close_no")))
        .groupBy(*FILE_KEY, "block", "medida")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", part.alias("part")))).alias("parts"))
        .select(
            *FILE_KEY,
            "block",
            "medida",
            F.array_join(F.transform("parts", lambda p: p["part"]), " ").alias("raw_dax"),
        )
    )


def extract_measures(lines: DataFrame) -> DataFrame:
    """Measures of every table file, with DAX cut at metadata and cleaned."""
    return measure_blocks(lines).select(
        *MODEL_KEY,
        table_name("file_name").alias("tabla"),
        "medida",
        clean_dax("raw_dax").alias("dax"),
    )


def extract_relationships(lines: DataFrame) -> DataFrame:
    """Relationship edges of every relationships file.

    ``fromColumn:`` sets the pending reference (the last wins, an empty one
    cancels); ``toColumn:`` with a pending reference emits one edge and
    clears it.  So among marker lines, a ``toColumn:`` emits exactly when the
    marker before it is a non-empty ``fromColumn:``.
    """
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    is_from = F.col("line").startswith("fromColumn:")
    is_to = F.col("line").startswith("toColumn:")
    # The text after the marker that opens the line.
    rest_from = strip_ws(F.col("line").substr(F.lit(len("fromColumn:") + 1), F.length("line")))
    rest_to = strip_ws(F.col("line").substr(F.lit(len("toColumn:") + 1), F.length("line")))
    markers = (
        lines.filter(F.col("kind") == "relationships")
        .filter(is_from | is_to)
        .select(*FILE_KEY, "line_no", is_from.alias("is_from"), F.when(is_from, rest_from).otherwise(rest_to).alias("ref"))
    )
    paired = markers.select(
        "*",
        F.lag("is_from").over(w).alias("prev_from"),
        F.lag("ref").over(w).alias("prev_ref"),
    )
    edges = paired.filter(
        ~F.col("is_from") & F.coalesce(F.col("prev_from"), F.lit(False)) & (F.col("prev_ref") != "")
    ).select(*MODEL_KEY, split_reference("prev_ref").alias("o"), split_reference("ref").alias("d"))
    return edges.select(
        *MODEL_KEY,
        F.col("o.table").alias("tabla_origen"),
        F.col("o.column").alias("columna_origen"),
        F.col("d.table").alias("tabla_destino"),
        F.col("d.column").alias("columna_destino"),
    )


def measure_header_counts(lines: DataFrame) -> DataFrame:
    """Per model, lines of ``.tmdl`` table files that open a measure."""
    return (
        lines.filter(_is_table_file() & F.col("line").startswith("measure "))
        .groupBy(*MODEL_KEY)
        .agg(F.count(F.lit(1)).alias("encabezados"))
    )


def extract_data_sources(files: DataFrame, connectors=rules.SOURCE_CONNECTORS) -> DataFrame:
    """The distinct sources that the query of every non-technical table opens.

    A source is a connector's name, an opening parenthesis and a double-quoted
    text (``origen``), perhaps followed by a second one (``base``).  Comment
    lines do not count.  A table without a source gives one row of nulls.
    """
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    names = "|".join(name.replace(".", r"\.") for name in connectors)
    call = F.lit(rf"(?<![\p{{L}}\p{{N}}_])({names})\s*\(\s*({quoted})(?:\s*,\s*({quoted}))?")
    code = F.regexp_replace("text", r"(?U)(^|\r|\n)[^\S\r\n]*//[^\r\n]*", "$1")

    def unquoted(c: Column) -> Column:
        return F.when(c != "", F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')))

    found = F.arrays_zip(*[F.regexp_extract_all(code, call, F.lit(group)) for group in (1, 2, 3)])
    return (
        files.filter(_is_table_file())
        .select(*MODEL_KEY, table_name("file_name").alias("tabla"), F.inline_outer(found))
        .toDF(*MODEL_KEY, "tabla", "conector", "origen", "base")
        .filter(~is_technical_table("tabla"))
        .withColumns({"origen": unquoted(F.col("origen")), "base": unquoted(F.col("base"))})
        .distinct()
    )
