"""Objects that no project has taken in within a day of their arrival.

An object is reported once a day has passed since its extraction, by the clock of
the extracts themselves, and only if no membership of its snapshot had arrived by
then. Extracts arrive in order of their extraction time, so that time serves as
watermark: it tells when an object's day is over. Memberships are kept for good,
since an object may arrive long after the projects that list it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codecensus.functions.constants import PROJECT_TYPE
from codecensus.session import keep_state_on_disk
from codecensus.sources import schemas
from codecensus.sources.finished import stored
from codecensus.streaming.census_streams import extract_stream

REPORTED = "idkey bigint, snap int, objtyp int, extracted_at timestamp"
PATIENCE = "INTERVAL 1 DAY"


def _objects(keys: DataFrame) -> DataFrame:
    return keys.where(F.col("objtyp") != PROJECT_TYPE).select("idkey", "snap", "objtyp", "extracted_at")


def _members(memberships: DataFrame) -> DataFrame:
    return memberships.select("idobj", F.col("snap").alias("member_snap"), F.col("extracted_at").alias("joined_at"))


def _in_time() -> Column:
    return F.expr(f"idkey = idobj AND snap = member_snap AND joined_at <= extracted_at + {PATIENCE}")


def start_unassigned_objects(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start writing objects to `out` whose day is over and that are in no project; by default, stop at the last file."""
    keep_state_on_disk(spark)
    objects = _objects(extract_stream(spark, source, "code_keys")).withWatermark("extracted_at", "0 seconds")
    members = _members(extract_stream(spark, source, "objpro")).withWatermark("joined_at", "0 seconds")
    # Repeated rows change nothing in the join, so only the few objects that it reports are compared with each other.
    reported = (objects.join(members, _in_time(), "left_outer").where("idobj IS NULL")
                .select("idkey", "snap", "objtyp", "extracted_at").dropDuplicates())
    return (reported.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint or f"{out.rstrip('/')}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start(f"{out.rstrip('/')}/rows"))


def unassigned_objects(spark: SparkSession, source: str, out: str) -> DataFrame:
    """(idkey, snap, objtyp, extracted_at) of all objects without a project, once no more input is to come.

    Beside what the stream has reported, objects whose day isn't over are judged by
    what has arrived. The stream waits for the slower of its two inputs, so the last
    two days before that one's end are looked at again; rows reported before count once.
    """
    keys, memberships = (spark.read.schema(schemas.EXTRACTS[table]).parquet(f"{source.rstrip('/')}/{table}")
                         for table in ("code_keys", "objpro"))
    objects, members = _objects(keys), _members(memberships)
    ends = objects.agg(F.max("extracted_at").alias("end")).union(members.agg(F.max("joined_at")))
    # Without any membership the stream reports nothing, and every object is open.
    since = ends.agg(F.when(F.count("end") == 2, F.min("end")).alias("end")).select(F.expr(f"end - 2 * {PATIENCE}")).first()[0]
    late = objects if since is None else objects.where(F.col("extracted_at") >= F.lit(since))
    reported = stored(spark, f"{out.rstrip('/')}/rows", REPORTED)
    return reported.union(late.join(members, _in_time(), "left_anti")).distinct()
