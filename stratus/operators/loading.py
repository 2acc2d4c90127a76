"""Loading typed observations: batch ingest, catch-up merge and plain appends.

The three may write to one table in any order, one at a time. They draw ids
from one place and leave out requests that the table has already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import ingest
from stratus.runtime import work_root
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stratus.sources.sinks import create_if_absent, read_batches, table_exists, write_batch

QUARANTINE_COLUMNS = ["request_id", "reasons", "reason"]


def typed(df: DataFrame, schema: T.StructType = OBSERVATION_SCHEMA) -> DataFrame:
    """Project to the columns of the typed table with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# A row that came from a request keeps its number beside the sixteen columns; readers of the typed table don't see it.
STORED_SCHEMA = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("request_id", T.LongType())])


def append_observations(
    spark: SparkSession, batch: DataFrame, target: str, batch_id: int, unique: bool = False
) -> DataFrame:
    """Append ``batch`` to the typed table at ``target`` as batch ``batch_id``.

    Creates the table when absent. Retrying a ``batch_id`` replaces that
    batch, so a retry never doubles rows. The rows keep their ids, which count
    as given from then on. With ``unique``, a batch with an id that occurs twice
    or that another batch has is refused. Returns the table's content.
    """
    create_if_absent(spark, target, OBSERVATION_SCHEMA)
    ids = batch.agg(F.min("id").alias("low"), F.max("id").alias("top"), F.count("id").alias("rows"), F.count_distinct("id").alias("ids")).first()
    if ids["top"] is not None:
        if unique:
            clash = _others(spark, target, batch_id).filter(F.col("id").between(ids["low"], ids["top"]))
            if ids["ids"] < ids["rows"] or not clash.join(batch.select("id"), "id", "left_semi").isEmpty():
                raise ValueError(f"batch {batch_id} has ids that occur twice or are already stored")
        _mark_ids(spark, target, batch_id, ids["low"], ids["top"])
    write_batch(typed(batch), target, batch_id)
    return read_batches(spark, target, OBSERVATION_SCHEMA).select(*OBSERVATION_COLUMNS)


def _others(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """The rows of all other batches: a retried batch doesn't meet its own."""
    return read_batches(spark, target, STORED_SCHEMA).filter(F.coalesce("batch_id", F.lit(-1)) != F.lit(batch_id))


ID_MARKS = "_id_marks"
ID_MARK_SCHEMA = T.StructType([T.StructField("first_id", T.LongType()), T.StructField("max_id", T.LongType())])


def _mark_ids(spark: SparkSession, target: str, batch_id: int, first: int, last: int) -> None:
    write_batch(spark.createDataFrame([(first, last)], ID_MARK_SCHEMA), f"{target}/{ID_MARKS}", batch_id)


def reserve_ids(
    spark: SparkSession, target: str, batch_id: int, rows: int, start: int | None = None, above: int = 0
) -> int:
    """Reserve ``rows`` ids for a batch before its rows are written; return the first one.

    All writers draw ids here or mark those they bring, so no id is given twice.
    New ids lie above all marked ones and above ``above``. The range is saved in a small marks table in a hidden folder of the target
    (readers of the target skip it), one row a batch. A batch that stops after
    this keeps its range: the next batch starts above it, and a retry takes it
    again. A retry that has more rows than before takes new ids above all others.
    A target without marks is scanned once for its largest id.
    """
    marks = f"{target}/{ID_MARKS}"
    top = None
    if table_exists(spark, marks):
        saved = read_batches(spark, marks, ID_MARK_SCHEMA)
        own = saved.filter(F.col("batch_id") == F.lit(batch_id)).first()
        fits = own and own["first_id"] > above and own["max_id"] - own["first_id"] + 1 >= rows
        if fits and start in (None, own["first_id"]):
            return own["first_id"]
        top = saved.agg(F.max("max_id")).first()[0]
    if top is None:
        top = _others(spark, target, batch_id).agg(F.max("id")).first()[0]
    first = start if start is not None else max(top or 0, above) + 1
    taken = _others(spark, target, batch_id).filter(F.col("id").between(first, first + rows - 1))
    if not taken.isEmpty():
        raise ValueError(f"ids from {first} on are already stored")
    _mark_ids(spark, target, batch_id, first, first + rows - 1)
    return first


def not_stored(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted requests that ``stored`` lacks.

    A stored row with a request number stands for that request. One without came
    from elsewhere: it stands for the request with its trace id. Untraced rows
    match nothing and go around the join, where they would meet in one huge key.
    """
    traced = F.coalesce(F.col("trace_id") != "no_trace_id", F.lit(False))
    loaded = stored.filter("request_id is not null").select("request_id")
    traces = stored.filter(F.col("request_id").isNull() & traced).select("trace_id")
    fresh = accepted.join(loaded, "request_id", "left_anti")
    return fresh.filter(traced).join(traces, "trace_id", "left_anti").unionByName(fresh.filter(~traced))


# Rows of a batch that go into one file: later loads open every file of the table.
ROWS_PER_FILE = 200_000


def _write_numbered(
    spark: SparkSession, fresh: DataFrame, target: str, batch_id: int, start: int | None = None, above: int = 0
) -> DataFrame:
    """Give accepted requests their ids, write them as one batch and return its rows."""
    if rows := fresh.count():
        first = reserve_ids(spark, target, batch_id, rows, start, above)
        numbered = ingest.assign_ids(fresh, first, materialize_input=False, partitions=-(-rows // ROWS_PER_FILE))
        write_batch(typed(numbered, STORED_SCHEMA), target, batch_id)
    else:
        write_batch(spark.createDataFrame([], STORED_SCHEMA), target, batch_id)
    written = read_batches(spark, target, OBSERVATION_SCHEMA).filter(F.col("batch_id") == F.lit(batch_id))
    return written.select(*OBSERVATION_COLUMNS)


def load_validated(
    spark: SparkSession,
    checked: DataFrame,
    target: str,
    quarantine_path: str,
    batch_id: int,
    start: int | None = None,
) -> DataFrame:
    """Append the accepted rows of ``checked`` (output of ``ingest.validated``) as one batch.

    Accepted requests are numbered from ``start`` (default: after all ids given
    so far) and written as batch ``batch_id`` of the typed table; every other
    request goes to the quarantine table with its reason. Stored rows are not
    looked at: the caller sees to it that no request comes twice. ``checked``
    should be cheap to read twice (checkpointed). Returns the rows appended.
    """
    create_if_absent(spark, target, OBSERVATION_SCHEMA)
    written = _write_numbered(spark, ingest.accepted_rows(checked), target, batch_id, start)
    write_batch(ingest.rejected_rows(checked), quarantine_path, batch_id)
    return written


def ingest_responses(
    spark: SparkSession,
    responses: DataFrame,
    target: str,
    quarantine_path: str,
    batch_id: int,
    start: int | None = None,
) -> DataFrame:
    """Validate, flatten and append one batch of landed responses.

    Requests that the table has already are left out (see ``not_stored``), so
    other writers may have loaded the same responses. The validated batch is
    checkpointed once so that the accepted and the quarantined rows share one
    parse of the bodies. Returns the rows appended by this batch.
    """
    known = table_exists(spark, target)
    work_root(spark)
    checked = ingest.validated(responses).checkpoint(eager=True)
    if not known:
        return load_validated(spark, checked, target, quarantine_path, batch_id, start)
    fresh = not_stored(ingest.accepted_rows(checked), _others(spark, target, batch_id)).checkpoint()
    written = _write_numbered(spark, fresh, target, batch_id, start)
    _quarantine(spark, checked, quarantine_path, batch_id)
    return written


QUARANTINE_SCHEMA = "request_id long, reasons array<string>, reason string"


def _quarantine(spark: SparkSession, checked: DataFrame, path: str, batch_id: int) -> None:
    """Write rejected requests that no other batch has quarantined."""
    rejected = ingest.rejected_rows(checked)
    if table_exists(spark, path):
        before = spark.read.schema(QUARANTINE_SCHEMA + ", batch_id long").parquet(path).filter(F.col("batch_id") != batch_id)
        rejected = rejected.join(before.select("request_id"), "request_id", "left_anti").select(*QUARANTINE_COLUMNS)
    write_batch(rejected, path, batch_id)


def merge_new_observations(
    spark: SparkSession,
    responses: DataFrame,
    target: str,
    batch_id: int,
    base: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Insert into ``target`` the accepted requests that it lacks; return the inserted rows.

    Rows already there stay as they are. ``base`` holds observations kept
    elsewhere that count as stored too; new ids lie above theirs. Running again
    inserts nothing; retrying a ``batch_id`` replaces that batch's own rows.
    Rejected requests go to ``quarantine_path`` if it is given.
    """
    create_if_absent(spark, target, OBSERVATION_SCHEMA)
    work_root(spark)
    checked = ingest.validated(responses).checkpoint(eager=True)
    stored, above = _others(spark, target, batch_id).select(*STORED_SCHEMA.fieldNames()), 0
    if base is not None:
        stored = stored.unionByName(base.select(*OBSERVATION_COLUMNS), allowMissingColumns=True)
        above = base.agg(F.max("id")).first()[0] or 0
    fresh = not_stored(ingest.accepted_rows(checked), stored).checkpoint()
    written = _write_numbered(spark, fresh, target, batch_id, above=above)
    if quarantine_path:
        _quarantine(spark, checked, quarantine_path, batch_id)
    return written
