"""File scans and sinks: CSV and JSON Lines in, CSV, JSON Lines and Parquet out.

Sinks that write per company partition the output folder by ``company`` and
overwrite dynamically, so a run replaces only the companies it produced and
leaves the other companies' folders as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.functions import records
from postmarket.session import grouped_listing, scratch_dir


WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A folder of CSV exports per company, with each column's type taken from all its values.

    Whole numbers become BIGINT, other numbers DOUBLE, ``yyyy-MM-dd`` days DATE, and all else,
    columns without a value among it, stays text. ``company`` comes first; it is the text in the
    folders' names, whatever it looks like.
    """
    names = [c for c in spark.read.csv(path, header=True).columns if c != "company"]
    # Declared as text, so that neither the values nor the folders' names are converted.
    declared = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "company"]])
    text = spark.read.schema(declared).csv(path, header=True, escape='"', enforceSchema=False)
    kinds = {"bigint": lambda c: c.rlike(WHOLE) & c.try_cast("bigint").isNotNull(),
             "double": lambda c: c.rlike(NUMBER),
             "date": lambda c: c.rlike(DAY) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()}
    fits = text.agg(*[F.bool_and(fit(F.col(f"`{c}`"))).alias(f"{k} {kind}")
                      for k, c in enumerate(names) for kind, fit in kinds.items()]).first()
    types = [next((kind for kind in kinds if fits[f"{k} {kind}"]), "string") for k in range(len(names))]
    return text.select("company", *[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(names, types)])


def select_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick the declared columns by name (extra columns ignored) and cast them.

    A missing declared column raises. Casting after a by-name pick avoids the
    positional binding a partial schema would get from the CSV reader. Whole
    numbers written with a zero fraction (``19345.0``) are read as integers;
    other values that do not fit the declared type become null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")

    def typed(field: T.StructField) -> Column:
        c = df[field.name]
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            raw = c.cast("string")
            number, text = raw.try_cast(field.dataType), F.trim(raw)
            whole = F.regexp_replace(text, r"\.0*$", "")
            # Most values are plain whole numbers, which need no patterns.
            return (F.when(number.cast("string") == raw, number)
                    .when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), whole.try_cast(field.dataType))
                    .alias(field.name))
        return c.try_cast(field.dataType).alias(field.name)

    return df.select(*[typed(f) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with headers, replacing any old output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_company_csv(df: DataFrame, path: str, order: Sequence[str] = ("week",)) -> None:
    """One ordered CSV file with a header per company, under ``company=<key>/``.

    Only the companies present in ``df`` are replaced. Rows of a company are
    gathered into one task, which suits per-company tables of bounded size
    (weekly rows over a fixed span).
    """
    (df.repartition("company").sortWithinPartitions("company", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("company").csv(path))


def write_json_lines(df: DataFrame, path: str, by: str = "company",
                     spread_by: Sequence[str] = ()) -> None:
    """One JSON object per row, keys in column order and nulls written out.

    Rows go to ``<by>=<key>/`` folders; only the keys present are replaced.
    The JSON text still carries every column, the partition key included.
    Rows are range-partitioned on ``by`` and ``spread_by`` first, so each task
    writes few folders and a large folder is split across tasks.
    """
    ordered = df.repartitionByRange(by, *spread_by)
    (ordered.select(ordered[by].alias("_partition_key"),
                    records.to_record(df.columns).alias("value"))
     .withColumnRenamed("_partition_key", by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).text(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by ``write_json_lines``: the typed fields plus the raw ``record`` text."""
    lines = spark.read.text(path).select("value")
    parsed = records.from_record("value", schema)
    return lines.select(parsed.alias("r"), lines["value"].alias("record")).select("r.*", "record")


def clustered(df: DataFrame, by: Sequence[str], spread_by: Sequence[str] = ()) -> DataFrame:
    """Rows range-partitioned on the folder keys, so each task writes few folders.

    Without it every task writes a file into every folder it holds rows for
    (tasks x folders small files). ``spread_by`` adds a finer key so a large
    folder (a hot company) is still split across tasks. The number of tasks is
    fixed: where each of many folders gets few rows, creating the files takes the
    time, and partitions merged by their bytes would leave that to one or two tasks.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *by, *spread_by)


def write_partitioned_parquet(df: DataFrame, path: str, by: Sequence[str] = ("company",),
                              spread_by: Sequence[str] | None = None) -> None:
    """Parquet partitioned by ``by``; only the partitions present in ``df`` are replaced.

    With ``spread_by`` the rows are first clustered on the folder keys (see
    ``clustered``).
    """
    if not by:
        raise ValueError("name the partition columns; use write_table for a new folder")
    out = clustered(df, by, spread_by) if spread_by is not None else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def clear_gone_companies(rows: DataFrame, path: str, fmt: str, companies: Sequence[str] | None = None,
                         by: Sequence[str] = ("company",)) -> None:
    """Empty the stored folders of companies that a run covered but has no rows for.

    A partitioned overwrite with ``rows`` leaves the folders of all other
    companies as they were. Those among ``companies`` (all of them for a full
    run) get a table without rows. ``by`` are the folder keys, ``company`` among them.
    Called before ``rows`` are written, it has nothing to list or compare in a new folder.
    """
    spark = rows.sparkSession
    try:
        with grouped_listing(spark):
            stored = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    if "company" not in stored.columns:  # nothing has been written for any company
        return
    stored = stored.select(*[F.col(c).cast("string").alias(c) for c in by]).distinct()
    if companies is not None:
        stored = stored.where(F.col("company").isin(list(companies)))
    gone = stored.join(rows.select(*by).distinct(), list(by), "left_anti").collect()
    columns = ([T.StructField("value", T.StringType())] if fmt == "text"
               else [f for f in rows.schema.fields if f.name not in by])
    for keys in gone:
        folder = "/".join(f"{name}={value}" for name, value in zip(by, keys))
        (spark.createDataFrame([], T.StructType(columns)).write.mode("overwrite")
         .format(fmt).save(f"{path}/{folder}"))


def write_table(df: DataFrame, path: str) -> None:
    """Parquet in a new folder; an existing folder is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def company_from_path(path_col: str = "_metadata.file_path") -> Column:
    """The company key taken from a file path (``.../company=<key>/file`` or ``.../<key>/file``)."""
    path = F.col(path_col)
    partitioned = F.regexp_extract(path, r"company=([^/]+)/[^/]*$", 1)
    parent = F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)
    return F.when(partitioned != "", partitioned).otherwise(parent)


def read_company_csv(spark: SparkSession, paths: str | Sequence[str],
                     schema: T.StructType) -> DataFrame:
    """Per-company CSV exports with the declared columns, found by each file's own header.

    Files may differ in the order of their columns and hold more of them; a file that
    lacks a declared column raises, naming it. Texts may hold commas, quotes and line
    breaks. Because of the line breaks a file is read by one task, so a large export
    should come as several files. ``company`` is taken from each file's folder.
    """
    path = F.col("_metadata.file_path")
    with grouped_listing(spark):
        lines = spark.read.text(paths)
    # A file's first line starts in its first block and has the lowest running number there.
    first = (lines.where(F.col("_metadata.file_block_start") == 0)
             .select(path.alias("file"), "value", F.monotonically_increasing_id().alias("number"))
             .groupBy("file").agg(F.min_by("value", "number").alias("line")))
    headers_path = scratch_dir(spark, "export-headers")
    first.write.parquet(headers_path)
    headers = spark.read.parquet(headers_path)
    width = headers.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    places = [f"_c{i}" for i in range(width)]
    cells = ", ".join(f"{place} string" for place in places)
    line = F.regexp_replace("line", "^\ufeff", "")
    named = headers.select("file", F.from_csv(line, cells, {"escape": '"'}).alias("cells"))
    named = named.select("file", F.array(*[F.col(f"cells.{place}") for place in places]).alias("names"))

    wanted = [f for f in schema.fields if f.name != "company"]
    declared = F.array(*[F.lit(f.name) for f in wanted])
    absent = F.array_except(declared, "names")
    lacking = named.select("file", absent.alias("absent")).where(F.size("absent") > 0).first()
    if lacking:
        raise ValueError(f"missing columns in {lacking.file}: {list(lacking.absent)}")

    with grouped_listing(spark):
        cell_rows = spark.read.schema(cells).csv(paths, escape='"', multiLine=True)
    records = cell_rows.select(path.alias("file"), F.array(*places).alias("values"))
    first_cell = F.regexp_replace(F.element_at("values", 1), "^\ufeff", "")
    is_header = first_cell.eqNullSafe(F.element_at("names", 1)) & F.slice("values", 2, width).eqNullSafe(
        F.slice("names", 2, width))
    # One row per file, like the list of files that a scan holds, so the records need no shuffle.
    layouts = F.broadcast(named.select(
        "file", "names", company_from_path("file").alias("company"),
        F.transform(declared, lambda name: F.array_position("names", name).cast("int")).alias("at")))
    found = records.join(layouts, "file").where(~is_header)
    text = found.select("company", *[F.element_at("values", F.col("at")[k]).alias(f.name)
                                     for k, f in enumerate(wanted)])
    return select_declared(text, T.StructType([T.StructField("company", T.StringType()), *wanted]))
