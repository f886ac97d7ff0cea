"""A star schema of sales: facts that refer to users, dates and labels by key.

``load`` adds one named batch of transactions to a warehouse folder. A key is the
MD5 of what its row stands for, so every load gives the same member the same key
without asking the others. The log names the loads that finished. Readers
follow it, so a load that broke off is invisible and can be repeated, and loading
a finished batch again does nothing.

Folder layout, where ``load`` is the load that wrote the rows::

    facts/load=…              one row per transaction, keys instead of labels
    user/load=…, date/load=…  members the load brought
    city/load=…, …            all labels after the load, one spelling each
    spellings/load=…          how often the load had each spelling
    log                       finished loads, in order
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.labels import count_spellings, preferred
from tillflow.schema import TRANSACTION_FIELDS
from tillflow.streaming.sinks import read_sink

LABELS = ("city", "category", "payment_method")
LOG = "number long, name string, load string"
FACTS = (
    "transaction_id string, user_key binary, city_key binary, category_key binary, "
    "payment_method_key binary, amount double, quantity int, timestamp timestamp, event_date date, load string"
)
SPELLINGS = "column string, spelling string, member string, rows long, load string"
USERS = "user_key binary, user_id string, load string"
DATES = "event_date date, year int, month int, week int, weekday int, load string"


def key_of(member: str | Column) -> Column:
    """A member's key; null for null."""
    return F.unhex(F.md5(member))


def _finished(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """The rows that finished loads wrote to a table."""
    log = read_sink(spark, f"{folder}/log", LOG).select("load")
    return read_sink(spark, f"{folder}/{table}", schema).join(log, "load", "left_semi")


def labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """The dimension of a label column: ``<column>_key, <column>``, one row per label."""
    log = read_sink(spark, f"{folder}/log", LOG)
    newest = log.agg(F.max_by("load", "number").alias("load"))
    schema = f"{column}_key binary, {column} string, load string"
    return read_sink(spark, f"{folder}/{column}", schema).join(newest, "load", "left_semi").drop("load")


def users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension: ``user_key, user_id``, one row per exact id."""
    return _finished(spark, folder, "user", USERS).drop("load")


def dates(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension, one row per UTC date with sales; weeks are ISO weeks, 1 is Monday."""
    return _finished(spark, folder, "date", DATES).drop("load")


def load(tx: DataFrame, folder: str, name: str) -> bool:
    """Load the transactions ``tx`` as batch ``name``; False if that batch is there already.

    Every row becomes one fact, repeated and all-null rows included. Run one load
    of a warehouse at a time.
    """
    spark = tx.sparkSession
    log = read_sink(spark, f"{folder}/log", LOG)
    if not log.where(F.col("name") == name).isEmpty():
        return False
    this = uuid.uuid4().hex
    counted = [count_spellings(tx, c).select(F.lit(c).alias("column"), "spelling", "member", "rows") for c in LABELS]
    reduce(DataFrame.union, counted).write.parquet(f"{folder}/spellings/load={this}")
    new = spark.read.parquet(f"{folder}/spellings/load={this}")
    known = _finished(spark, folder, "spellings", SPELLINGS).drop("load").unionByName(new)
    known = known.groupBy("column", "spelling", "member").agg(F.sum("rows").alias("rows"))

    facts = tx.withColumns({"user_key": key_of("user_id"), "event_date": F.to_date("timestamp")})
    for c in LABELS:
        spelled = preferred(known.where(F.col("column") == c))
        dimension = spelled.groupBy(key_of("member").alias(f"{c}_key")).agg(F.first("label").alias(c))
        dimension.write.parquet(f"{folder}/{c}/load={this}")
        keys = new.where(F.col("column") == c).select(F.col("spelling").alias(c), key_of("member").alias(f"{c}_key"))
        facts = facts.join(keys, c, "left")
    columns = [f.split()[0] for f in FACTS.split(", ")[:-1]]
    facts.select(*columns).write.parquet(f"{folder}/facts/load={this}")

    written = spark.read.parquet(f"{folder}/facts/load={this}")
    people = tx.select(key_of("user_id").alias("user_key"), "user_id").where("user_id is not null").distinct()
    people.join(users(spark, folder), "user_key", "left_anti").write.parquet(f"{folder}/user/load={this}")
    days = written.select("event_date").where("event_date is not null").distinct()
    days.join(dates(spark, folder), "event_date", "left_anti").select(
        "event_date",
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        F.weekofyear("event_date").alias("week"),
        (F.weekday("event_date") + 1).alias("weekday"),
    ).write.parquet(f"{folder}/date/load={this}")

    number = log.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    spark.createDataFrame([(number, name, this)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return True


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All facts with the labels of their dimensions, and their UTC date."""
    sales = _finished(spark, folder, "facts", FACTS).join(users(spark, folder), "user_key", "left")
    for c in LABELS:
        sales = sales.join(labels(spark, folder, c), f"{c}_key", "left")
    return sales.select(*TRANSACTION_FIELDS, "event_date")
