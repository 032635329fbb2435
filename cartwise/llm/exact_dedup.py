"""Exact deduplication as a stateful stream.

Each document is reduced to a ledger row: the digest of its text, its id and
the file that holds it.  Ledger rows stream into a keyed state that lives on
disk (RocksDB) and never expires.  Per digest it retains the stable identifier
of the document that stays, the locator of its content and the number of
copies; the texts themselves never enter the state.  Where a digest was hit
more than once, the full texts are read again and compared with each other, so
a digest that two texts share cannot merge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import read_table, unused_name
from cartwise.session import fresh_work_dir, freeze

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each partition has a store of its own; without this each reserves several MB of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

LEDGER = "digest string, doc_id bigint, row bigint, file string"
#: Bits of a filter: half a million rows of 64 at most, which every task can hold.
FILTER_BITS = 1 << 25


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_groups(spark: SparkSession, ledger_folder: str, state_folder: str) -> DataFrame:
    """Stream the ledger files not seen yet into the state and return the state.

    One row per digest: ``digest``, ``group_size``, ``keep_id`` (the largest
    ``doc_id``, null only if there is no other), ``keep_row`` and ``keep_file``.
    The state folder is the stream's checkpoint: calling again after a stop or
    after new files came takes up where it ended, and counts no file twice.
    """
    session = spark.newSession()  # the state's settings stay out of the caller's session
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    groups = (session.readStream.schema(LEDGER).parquet(ledger_folder).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "row", "file")).alias("keeper")))
    query = (groups.writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", state_folder).trigger(availableNow=True).start())
    query.awaitTermination()
    state = spark.read.format("statestore").load(state_folder)
    size, keeper = (F.col(f"value.`{f.name}`") for f in state.schema["value"].dataType.fields)
    return state.select(F.col("key.digest").alias("digest"), size.alias("group_size"),
                        keeper["doc_id"].alias("keep_id"), keeper["row"].alias("keep_row"),
                        keeper["file"].alias("keep_file"))


def _short(digest: Column | str) -> Column:
    """Eight bytes that stand for a digest where a rare mix-up does no harm."""
    return F.xxhash64(digest)


def _likely(df: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``df``: rows whose ``key`` may be in ``listed``, and rows whose ``key`` is not.

    Each listed key sets one bit of a table of fixed size.  Longer lists let more
    rows into the first part, but no list makes Spark shuffle all texts.
    """
    word, bits = (unused_name(df, n) for n in ("word", "bits"))
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS))
    table = (listed.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias(word))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias(bits)))
    looked_up = df.join(F.broadcast(table), F.shiftright(bit, 6) == F.col(word), "left")
    is_set = F.coalesce(F.getbit(F.col(bits), bit.bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 1
    return looked_up.where(is_set).drop(word, bits), looked_up.where(~is_set).drop(word, bits)


def _differing_texts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that more than one text shares.

    Most documents without copies are sorted out before texts are shuffled.  The
    smallest and the largest text of a digest are the same if all are; both
    combine before the shuffle, so a digest with many copies costs a row per task.
    """
    hits = freeze(groups.where("group_size > 1").select(_short("digest").alias("short")), "hit_list")
    copies, _ = _likely(texts.withColumn("short", _short("digest")), "short", hits)
    return (copies.groupBy("digest").agg(F.min("text").alias("lowest"), F.max("text").alias("highest"))
            .where("lowest <> highest").select("digest"))


def _groups_by_text(texts: DataFrame, ledger: DataFrame, shared: DataFrame) -> DataFrame:
    """Ledger rows of shared digests, grouped by the text itself."""
    named = (texts.join(shared, "digest").select("digest", "doc_id", "text").distinct())
    rows = ledger.join(shared, "digest").alias("l").join(
        named.alias("t"), (F.col("l.digest") == F.col("t.digest"))
        & F.col("l.doc_id").eqNullSafe(F.col("t.doc_id"))).select("l.*", "text")
    groups = rows.groupBy("digest", "text").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row", "file")).alias("keeper"))
    return rows.join(groups, ["digest", "text"]).select(
        "doc_id", "row", "digest", "group_size", F.col("keeper.doc_id").alias("keep_id"),
        F.col("keeper.row").alias("keep_row"), F.col("keeper.file").alias("keep_file"))


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: its digest, its group and whether it stays.

    Texts are equal when identical; null counts as empty.  Of equal texts the
    largest ``doc_id`` stays; among rows that repeat it, one does.  Returns
    ``doc_id``, ``digest``, ``group_size``, ``keep_id``, ``keep_file`` and
    ``kept``; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    folder = fresh_work_dir(spark, "exact_dedup")
    entries = docs.select(digest(text).alias("digest"), doc_id,
                          F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file"))
    entries.write.parquet(f"{folder}/ledger")
    ledger = spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
    groups = update_groups(spark, f"{folder}/ledger", f"{folder}/state")

    texts = docs.select(digest(text).alias("digest"), doc_id, text.alias("text"))
    shared = freeze(_differing_texts(texts, groups), "shared_digests")
    found = ledger.drop("file").join(groups, "digest")
    columns = ["doc_id", "row", "digest", "group_size", "keep_id", "keep_row", "keep_file"]
    if shared.isEmpty():
        found = found.select(columns)
    else:
        found = found.join(shared, "digest", "left_anti").select(columns).union(
            _groups_by_text(texts, ledger, shared).select(columns))
    return found.withColumn("kept", F.col("row") == F.col("keep_row")).drop("row", "keep_row")


def keep_distinct(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns are unchanged.

    Dropped rows are named by id and text.  Where a row that stays is repeated
    with the same id, all but one of its repeats go as well.
    """
    key, own_id, own_digest = (unused_name(docs, n) for n in ("row_key", "own_id", "own_digest"))
    # Not made distinct: the joins below do not need it, and Spark can then split a text with many copies.
    gone = freeze(duplicate_groups(docs).where("not kept").select(
        _short(F.struct("doc_id", "digest")).alias(key), F.col("doc_id").alias(own_id),
        F.col("digest").alias(own_digest), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeats")),
        "dropped")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = (docs.withColumn(own_id, F.col("doc_id").cast("bigint")).withColumn(own_digest, sha256(text))
             .withColumn(key, _short(F.struct(F.col(own_id).alias("doc_id"), F.col(own_digest).alias("digest")))))

    def listed(rows: DataFrame, names: DataFrame, how: str) -> DataFrame:
        a, b = rows.alias("a"), names.alias("b")
        return a.join(b, (F.col(f"a.{own_digest}") == F.col(f"b.{own_digest}"))
                      & F.col(f"a.{own_id}").eqNullSafe(F.col(f"b.{own_id}")), how)

    # The short keys spare most texts a shuffle; whether a row is meant is decided by id and digest.
    likely, others = _likely(named, key, gone.select(key))
    kept = others.union(listed(likely, gone, "left_anti"))
    repeated = gone.where("repeats")
    if not repeated.isEmpty():
        kept = kept.union(listed(likely, repeated, "left_semi").dropDuplicates([own_id, own_digest]))
    return kept.drop(key, own_id, own_digest)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate group and verdict for every document."""
    groups = duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"),
                         "keep_file")
