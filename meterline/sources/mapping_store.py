"""The principal-to-tenant mapping table: creation, validated appends and
type-2 reassignments.

The table is a Parquet folder with the declared seven-column schema.  Writes
never overwrite a path that is being read: an append adds files, and a
reassignment writes a new version folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import checkpoint_dir
from meterline.sources.schemas import TENANT_KEY_MAPPING
from meterline.sources.table_store import quarantine

REQUIRED = ["principal_name", "principal_type", "tenant_id", "effective_from"]
COLUMNS = [f.name for f in TENANT_KEY_MAPPING.fields]
FAR_FUTURE = "9999-12-31"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_mapping_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the mapping table at ``path`` if it is missing and return it.

    The four key columns are declared NOT NULL in the schema, and every
    append checks them before writing."""
    if not _exists(spark, path):
        spark.createDataFrame([], TENANT_KEY_MAPPING).write.mode("errorifexists").parquet(path)
    return read_mapping_table(spark, path)


def read_mapping_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TENANT_KEY_MAPPING).parquet(path).select(*COLUMNS)


def _end(c: str = "effective_to"):
    return F.coalesce(F.col(c), F.to_date(F.lit(FAR_FUTURE)))


def flag_overlaps(rows: DataFrame) -> DataFrame:
    """Add ``overlaps``: the row's period [effective_from, effective_to)
    intersects another row's period of the same principal (exact name).

    Sorted by start, a row meets an earlier row when it starts before the
    latest end seen so far, and meets a later one when the next start falls
    before its own end; so no pairs are formed.  Each window holds one
    principal's rows."""
    w = Window.partitionBy("principal_name").orderBy("effective_from", _end(), "tenant_id",
                                                     "principal_type", "tenant_name", "notes")
    prev_end = F.max(_end()).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("effective_from").over(w)
    hit = ((prev_end.isNotNull() & (F.col("effective_from") < prev_end))
           | (next_start.isNotNull() & (next_start < _end())))
    return rows.withColumn("overlaps", hit)


def validate_mappings(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidate rows into (accepted, rejected-with-reason).

    Exact repeated rows count once.  A row is rejected when a required column
    is null, when ``effective_to <= effective_from``, or when its period
    overlaps another surviving row of the same principal (both are rejected).
    """
    rows = candidates.select(*COLUMNS).distinct()
    missing = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    inverted = F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from"))
    reason = (F.when(missing, F.lit("missing required column"))
              .when(inverted, F.lit("effective_to not after effective_from")))
    tagged = rows.withColumn("reason", reason)
    first_pass = tagged.where(F.col("reason").isNull()).drop("reason")
    early_rejects = tagged.where(F.col("reason").isNotNull())
    flagged = flag_overlaps(first_pass)
    accepted = flagged.where(~F.col("overlaps")).drop("overlaps")
    overlap_rejects = (flagged.where(F.col("overlaps")).drop("overlaps")
                       .withColumn("reason", F.lit("overlapping period for principal")))
    return accepted, early_rejects.unionByName(overlap_rejects)


def append_mappings(spark: SparkSession, candidates: DataFrame, path: str,
                    quarantine_path: str) -> DataFrame:
    """Validate ``candidates`` and append the accepted rows to the table.

    Rows already stored (compared null-safely on all seven columns) are
    skipped, so running the same append twice adds nothing; the remaining
    rows are validated together with the stored ones, so a new row may not
    overlap a stored period.  Rejected rows go to ``quarantine_path`` with a
    reason.  Returns the stored table read back.
    """
    stored = create_mapping_table(spark, path)
    cand = candidates.select(*COLUMNS).distinct()
    cond = None
    for c in COLUMNS:
        e = cand[c].eqNullSafe(stored[c])
        cond = e if cond is None else (cond & e)
    new = cand.join(stored, cond, "left_anti")
    accepted, rejected = validate_mappings(new.unionByName(stored))
    to_write = accepted.join(stored, [accepted[c].eqNullSafe(stored[c]) for c in COLUMNS], "left_anti")
    rejected = rejected.join(stored, [rejected[c].eqNullSafe(stored[c]) for c in COLUMNS], "left_anti")
    # Cut the lineage (reliable checkpoint in the shared folder) before
    # appending into the folder the plan reads from.
    checkpoint_dir(spark)
    to_write = to_write.checkpoint(eager=True)
    quarantine(rejected, quarantine_path)
    to_write.write.mode("append").parquet(path)
    return read_mapping_table(spark, path)


def reassign_principals(mapping: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply tenant reassignment requests as type-2 changes.

    Per principal, the open rows and the requests form one timeline.  On a date
    with several entries the latest request counts, and a request that names the
    tenant already in force changes nothing.  Each entry ends where the next one
    begins, so that exactly one row stays open.  Closed rows are kept unchanged,
    and a principal without a mapping gains its first row.  The result is the new
    version of the table; write it to a new location.
    """
    open_rows = mapping.where(F.col("effective_to").isNull()).select(*COLUMNS)
    closed = mapping.where(F.col("effective_to").isNotNull()).select(*COLUMNS)
    principals = changes.select("principal_name").distinct()
    untouched = open_rows.join(principals, "principal_name", "left_anti").select(*COLUMNS)
    note = F.concat(F.lit("reassigned by request "), F.col("request_id"))
    requests = changes.select(*[note.alias("notes") if c == "notes" else F.lit(None).cast("date").alias(c) if c == "effective_to" else F.col(c)
                                for c in COLUMNS], F.col("requested_at").alias("_at"), F.col("request_id").alias("_id"))
    kept = open_rows.join(principals, "principal_name", "left_semi").select(*COLUMNS)
    entries = requests.unionByName(kept, allowMissingColumns=True)
    # Stored rows have no request time and so come last on their date.
    latest = Window.partitionBy("principal_name", "effective_from").orderBy(
        F.desc_nulls_last("_at"), F.desc_nulls_last("_id"), "tenant_id", "tenant_name", "notes")
    entries = entries.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    in_order = Window.partitionBy("principal_name").orderBy("effective_from")
    changed = F.lag("tenant_id").over(in_order)
    entries = entries.withColumn("_before", changed).where(F.col("_before").isNull() | (F.col("_before") != F.col("tenant_id")))
    timeline = entries.withColumn("effective_to", F.lead("effective_from").over(in_order)).select(*COLUMNS)
    return closed.unionByName(untouched).unionByName(timeline)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest version folder of a table under ``base``, if there is one."""
    found, n = None, 0
    while _exists(spark, path := os.path.join(base, f"v{n:05d}")):
        found, n = path, n + 1
    return found


def write_version(df: DataFrame, base: str) -> str:
    """Write a new version folder of a table under ``base`` and return it."""
    spark = df.sparkSession
    n = 0
    while _exists(spark, os.path.join(base, f"v{n:05d}")):
        n += 1
    target = os.path.join(base, f"v{n:05d}")
    df.write.mode("errorifexists").parquet(target)
    return target
