"""Exact deduplication with streaming state kept on disk.

Two restartable streams keep a store of documents up to date. The first reads
new files and appends one fingerprint per row: the SHA-256 of the text without
white space, the row's id and length, and where its content lies (file and row).
The second keeps, per digest and for ever, the group's size and the row that
stays. Its state lives in RocksDB on local disk with checkpoints in the store, so
it outgrows memory and survives lost executors. Rows of a group of two or more are
hits: their full bytes are compared before any of them counts as a copy.

Of equal texts the row with the most characters stays, then the smallest id, then
the first content location. Null texts count as empty and equal each other and
texts of white space only. A null id sorts after all others. An empty table gives
an empty result. Everything is DataFrame functions: no Python runs on the tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.llm.components import possible_matches
from postmarket.session import ANY_FILE_AGE, scratch_dir

# Characters that do not count when texts are compared.
WHITE_SPACE = " \n\t\r\v\f"

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition's store reserves megabytes that it may never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def compared_text(text: Column) -> Column:
    """The text without white space; replacing one character at a time is the fast way."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _run(stream, checkpoint: str) -> None:
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start() \
        .awaitTermination()


def update_store(spark: SparkSession, documents: str, store: str) -> None:
    """Takes the files that are new under ``documents`` into the store's fingerprints and state."""
    schema = spark.read.parquet(documents).schema
    # Streams refuse the path of a single file but take a pattern that matches it or a folder.
    source = (spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
              .parquet(f"{documents[:-1]}[{documents[-1]}]"))
    fingerprints = source.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.unhex(F.sha2(compared_text(F.col("text")), 256)).alias("digest"),
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("location"))
    _run(fingerprints.writeStream.format("parquet").option("path", f"{store}/fingerprints"),
         f"{store}/checkpoints/fingerprints")

    kept = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        groups = (spark.readStream.schema(spark.read.parquet(f"{store}/fingerprints").schema)
                  .option("maxFileAge", ANY_FILE_AGE)
                  .parquet(f"{store}/fingerprints")
                  .groupBy("digest")
                  .agg(F.count("*").alias("group_size"),
                       F.min(F.struct((-F.col("chars")).alias("shortness"),
                                      F.col("doc_id").isNull().alias("no_id"),
                                      "doc_id", "location")).alias("stays")))

        # Each batch writes the groups that it changed; a repeated batch replaces its own rows.
        _run(groups.writeStream.outputMode("update").foreachBatch(
            lambda changed, batch: changed.write.mode("overwrite")
            .parquet(f"{store}/groups/batch={batch}")), f"{store}/checkpoints/groups")
    finally:
        for name, value in kept.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def duplicates(spark: SparkSession, documents: str, store: str) -> DataFrame:
    """Every row of the store's documents with the row that stays for its text."""
    fingerprints = spark.read.parquet(f"{store}/fingerprints")
    try:
        written = spark.read.option("basePath", f"{store}/groups").parquet(f"{store}/groups")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # Without a single row no batch has run, so there is no group.
        written = fingerprints.select(
            "digest", F.lit(0).alias("batch"), F.lit(0).cast("long").alias("group_size"),
            F.struct("doc_id", "location").alias("stays")).limit(0)
    groups = (written.groupBy("digest")
              .agg(F.max_by(F.struct("group_size", "stays"), "batch").alias("last"))
              .select("digest", "last.*"))

    hits = f"{store}/hits-{scratch_dir(spark, 'run').rpartition('-')[2]}"
    (fingerprints.join(groups.where("group_size > 1").select("digest"), "digest")
     .select("digest", "location").write.parquet(hits))
    texts = spark.read.parquet(documents).select(
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("location"),
        F.col("text"))
    # The hits grow with the texts, so the join is planned as a shuffle at every size. Texts that
    # are no hits are left out before it.
    # All texts of a group are equal when its smallest and largest are. Each task sends on two
    # texts per group at most, however many copies it has seen.
    found = spark.read.parquet(hits)
    possible = possible_matches(texts, F.col("location"), found, F.col("location"))
    compared = (possible.hint("merge").join(found, "location")
                .select("digest", compared_text(F.col("text")).alias("text"))
                .groupBy("digest").agg((F.min("text") == F.max("text")).alias("same_bytes")))
    proven = groups.join(compared, "digest", "left")
    rows = fingerprints.join(proven, "digest", "left")
    # A row whose bytes are not proven equal to its group's stands for itself.
    alone = ~F.coalesce("same_bytes", F.lit(False))
    return rows.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (alone | (F.col("location") == F.col("stays.location"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which row stays."""
    documents = f"{data_dir}/documents.parquet"
    store = scratch_dir(spark, "exact-dedup")
    update_store(spark, documents, store)
    return duplicates(spark, documents, store)
