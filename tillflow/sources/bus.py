"""The message bus: reading records, decoding JSON values, encoding and publishing.

A bus record carries one transaction as UTF-8 JSON in ``value``. Decoding keeps
one row per record and never fails: text that is not one JSON object gives an
all-null row, and a bad field nulls only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillflow.functions.eventtime import parse_event_time
from tillflow.schema import BUS_SCHEMA, TRANSACTION_FIELDS, WIRE_SCHEMA


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """Bus records stored as Parquet in the bus's own record layout."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet table as a stream: a folder that files are dropped into, or one
    Parquet file (streamed through its folder, picked by name).

    ``file_glob`` picks files by name inside the folder ``path``.
    """
    folder = path.rstrip("/")
    if file_glob is None:
        listed = spark.read.schema(schema).parquet(folder).inputFiles()
        name = folder.rsplit("/", 1)[-1]
        if len(listed) == 1 and listed[0].rstrip("/").endswith("/" + name):
            folder, file_glob = folder.rsplit("/", 1)[0], name
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_bus_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bus records as a stream from Parquet, the offline stand-in for ``read_kafka``."""
    return read_file_stream(spark, path, BUS_SCHEMA, file_glob, max_files_per_trigger)


def read_text_messages(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Messages published to a folder as JSON lines, one ``value`` per line.

    The offline counterpart of a topic: ``publish_folder`` writes it, and
    ``decode_transactions(..., keep_position=False)`` decodes it, batch or
    stream.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(folder)


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Reader options for one bus topic.

    ``starting_offsets`` is ``latest``, ``earliest`` or per-partition JSON.
    ``min_partitions`` splits large offset ranges over more tasks than the
    topic has partitions; ``max_offsets_per_trigger`` caps one micro-batch so
    a backlog drains in bounded steps. Offsets that expired unread fail the
    stream, as Spark does by default, instead of being skipped.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one bus topic; yields the record layout of ``BUS_SCHEMA``.

    Needs the Spark Kafka connector on the classpath. ``starting_offsets`` is
    ``latest``, ``earliest`` or per-partition JSON (see ``resume_offsets_json``).
    """
    opts = kafka_options(servers, topic, starting_offsets, min_partitions, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


# Strict JSON: no single quotes, no bare NaN or infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = " \t\r\n"


def is_object(text: Column, listed: Column) -> Column:
    """Whether a trimmed text is one complete JSON object.

    ``listed`` are the records found in the text as a list. Joined objects give several, and
    text after an object breaks the list. A text with a bracket that might close the list
    early must also hold as the value of a field, where that does not work.
    """
    alone = text.startswith("{") & text.endswith("}") & (F.size(listed) == 1)
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v struct<transaction_id: string>", _STRICT)
    return alone & (~text.contains("]") | as_field["v"].isNotNull())


def _listed(text: str, schema: StructType) -> Column:
    """The records in a text, read as the items of a list; once, whatever is asked of the result.

    Filters do not move below an unfolded list, so no message is parsed again for them.
    """
    records = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), _STRICT)
    return F.explode_outer(F.array(records)).alias("listed")


def complete_objects(messages: DataFrame, *carry: str) -> DataFrame:
    """``text`` and the columns ``carry`` of each record whose value is one complete JSON object."""
    texts = messages.select(*carry, F.trim(F.col("value").cast("string"), F.lit(_SPACE)).alias("text"))
    listed = texts.select("*", _listed("text", StructType(WIRE_SCHEMA.fields[:1])))
    return listed.where(is_object(F.col("text"), F.col("listed"))).drop("listed")


def decode_transactions(
    messages: DataFrame, keep_position: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Decode each bus record into the eight transaction fields.

    Works on batch and streaming frames alike. With ``keep_position`` the
    record's ``partition`` and ``offset`` lead the columns; ``carry`` names
    further record columns to keep, renamed with a ``bus_`` prefix.
    """
    kept = (["partition", "offset"] if keep_position else []) + [f"bus_{c}" for c in carry]
    texts = messages.select(
        *[F.col(c) for c in ("partition", "offset") if keep_position],
        *[F.col(c).alias(f"bus_{c}") for c in carry],
        F.trim(F.col("value").cast("string"), F.lit(_SPACE)).alias("text"),
    )
    listed = texts.select("*", _listed("text", WIRE_SCHEMA))
    complete = F.when(is_object(F.col("text"), F.col("listed")), F.get("listed", F.lit(0)))
    decoded = listed.select(*kept, "text", complete.alias("data"))
    fields = {c: F.col(f"data.{c}") for c in TRANSACTION_FIELDS}
    # The text "NaN" is an amount. Only messages that hold it are searched again.
    is_nan = F.col("text").contains('"NaN"') & (F.get_json_object("text", "$.amount") == "NaN")
    no_number = F.col("data").isNotNull() & fields["amount"].isNull()
    fields["amount"] = F.when(no_number & is_nan, F.lit(float("nan"))).otherwise(fields["amount"])
    fields["timestamp"] = parse_event_time(fields["timestamp"])
    return decoded.select(*kept, *[c.alias(name) for name, c in fields.items()])


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Encode each row as one JSON object with the eight keys, in ``value``.

    Nulls are written as JSON null, NaN amounts as the string ``"NaN"`` and the
    event time as UTC wall time with six fraction digits, so decoding the value
    gives back the row.
    """
    record = F.struct(*[F.col(c) for c in TRANSACTION_FIELDS])
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return tx.select(F.to_json(record, options).alias("value"))


def publish_folder(values: DataFrame, path: str) -> None:
    """Append encoded values to a folder as text files, one message per line."""
    values.select("value").write.mode("append").text(path)


def publish_kafka(values: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Send encoded values as unkeyed messages to ``topic``.

    A batch frame is written at once; a streaming frame starts a query (give
    it a ``checkpoint``) and the query is returned.
    """
    out = values.select(F.col("value").cast("binary").alias("value"))
    if out.isStreaming:
        writer = (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()
    return None
