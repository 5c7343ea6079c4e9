"""Publishing only what keeps every declared rule of the eight warehouse tables.

Tables are judged parents first, so a row whose parent wasn't published is an orphan itself: a refused
customer takes their orders along, and those orders their lines. What is refused goes to quarantine tables
with the reason.

Rows that break a key rule are found from the key columns alone and are stored as small tables of faulty keys.
Their size is then known when the full rows are judged, so that Spark can broadcast them instead of shuffling
the full rows. Beyond the broadcast threshold it shuffles as usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.integrity import NULLABLE
from quarry.schemas import FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE_COLUMNS, WAREHOUSE_TABLES, warehouse_names, warehouse_schema
from quarry.session import file_system
from quarry.sources.catalog import fresh_location, point_table
from quarry.sources.tables import Tables, stored

PUBLISHED = "published"
# What can become of a row; it gets the first that applies.
OUTCOMES = ["null_column", "too_long", "key_conflict", "repeated_row", "orphan", PUBLISHED]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def column_fault(table: str) -> Column:
    """``null_column``, ``too_long`` or NULL, from the row alone."""
    columns = WAREHOUSE_COLUMNS[table]
    return (F.when(_any([F.col(c).isNull() for c, _, _, _ in columns if c not in NULLABLE]), "null_column")
            .when(_any([F.length(c) > width for c, _, width, _ in columns if width is not None]), "too_long"))


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(left, right)])


def judge_rows(table: str, rows: DataFrame, published: dict[str, DataFrame], scratch: str) -> DataFrame:
    """The rows of a table with their ``outcome`` and ``copies``.

    Equal refused rows can be one row that counts them; a published row always has one copy. ``published`` holds
    the published rows of the parent tables. Faulty keys are stored below ``scratch``.
    """
    names, key = warehouse_names(table), PRIMARY_KEYS[table]
    judged = rows.select(*names, column_fault(table).alias("outcome"))

    shared = stored(rows.groupBy(*[F.col(c).alias(f"shared_{c}") for c in key]).agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1").drop("n"), f"{scratch}/{table}-shared-keys")
    on_shared = _same(key, shared.columns)
    alone = judged.join(shared, on_shared, "left_anti").withColumn("copies", F.lit(1).cast("bigint"))
    distinct = judged.join(shared, on_shared, "left_semi").groupBy(*names, "outcome").agg(F.count(F.lit(1)).alias("copies"))
    # A key is in conflict if no one row has all its copies. Told by the copies, the distinct rows have the same columns here as
    # in the join below, so Spark finds them once for both.
    variants = (distinct.groupBy(*[F.col(c).alias(f"shared_{c}") for c in key])
                .agg((F.max("copies") < F.sum("copies")).alias("in_conflict")))
    together = (distinct.join(variants, on_shared)
                .withColumn("outcome", F.coalesce("outcome", F.when(F.col("in_conflict"), "key_conflict"))))
    # Of equal rows without a fault, one goes on and the others are repeats.
    split = F.when(F.col("outcome").isNull() & (F.col("copies") > 1),
                   F.array(F.struct(F.lit(None).cast("string").alias("outcome"), F.lit(1).cast("bigint").alias("copies")),
                           F.struct(F.lit("repeated_row").alias("outcome"), (F.col("copies") - 1).alias("copies")))
                   ).otherwise(F.array(F.struct("outcome", "copies")))
    together = together.select(*names, F.explode(split).alias("part")).select(*names, "part.*")
    judged = alone.unionByName(together)

    parents = [(columns, parent, parent_key) for child, columns, parent, parent_key in FOREIGN_KEYS if child == table]
    for i, (columns, parent, parent_key) in enumerate(parents):
        orphaned = [f"orphaned_{c}" for c in columns]
        missing = stored(rows.select(*[F.col(c).alias(o) for c, o in zip(columns, orphaned)]).distinct()
                          .join(published[parent], _same(orphaned, parent_key), "left_anti"), f"{scratch}/{table}-orphans-{i}")
        judged = (judged.join(missing, _same(columns, orphaned), "left")
                  .withColumn("outcome", F.coalesce("outcome", F.when(F.col(orphaned[0]).isNotNull(), "orphan")))
                  .drop(*orphaned))
    return judged.select(*names, F.coalesce("outcome", F.lit(PUBLISHED)).alias("outcome"), "copies")


def publish_consistent(spark: SparkSession, t, namespace: str, base: str) -> DataFrame:
    """Publish the consistent part of the warehouse tables ``t`` as ``<namespace>.<table>``, and the refused rows as
    ``<namespace>.<table>_quarantine`` with ``outcome`` (the reason) and ``copies`` (how many equal rows it stands for).

    Each table is written once, split by outcome, below ``base``. The catalog is switched when all eight are written.
    Returns the number of input rows per table and outcome, zero counts included.
    """
    folders: dict[str, str] = {}
    published: dict[str, DataFrame] = {}
    for table in WAREHOUSE_TABLES:
        folder = folders[table] = fresh_location(base, f"{namespace}.{table}")
        rows = judge_rows(table, t[table], published, f"{folder}-keys")
        refused = F.col("outcome") != PUBLISHED
        rows.withColumn("refused", refused).write.partitionBy("refused").parquet(folder)
        for part in ("false", "true"):
            fs, outcome_folder = file_system(spark, f"{folder}/refused={part}")
            fs.mkdirs(outcome_folder)
        published[table] = spark.read.schema(warehouse_schema(table)).parquet(f"{folder}/refused=false")
    for table, folder in folders.items():
        schema = warehouse_schema(table)
        point_table(spark, f"{namespace}.{table}", f"{folder}/refused=false", schema)
        point_table(spark, f"{namespace}.{table}_quarantine", f"{folder}/refused=true",
                    schema.add("outcome", "string").add("copies", "long"))
    return outcome_counts(spark, namespace)


def outcome_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows per table and outcome of the last publication in ``namespace``."""
    counts = []
    for table in WAREHOUSE_TABLES:
        counts.append(spark.table(f"{namespace}.{table}").groupBy(F.lit(table).alias("table_name"),
                      F.lit(PUBLISHED).alias("outcome")).agg(F.count(F.lit(1)).alias("rows")))
        counts.append(spark.table(f"{namespace}.{table}_quarantine").groupBy(F.lit(table).alias("table_name"), "outcome")
                      .agg(F.sum("copies").alias("rows")))
    every = (spark.createDataFrame([(table,) for table in WAREHOUSE_TABLES], "table_name string")
             .withColumn("outcome", F.explode(F.array(*[F.lit(o) for o in OUTCOMES]))))
    return (every.join(reduce(DataFrame.unionByName, counts), ["table_name", "outcome"], "left")
            .select("table_name", "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def published_tables(spark: SparkSession, namespace: str) -> Tables:
    """The published tables, by their warehouse names."""
    return Tables({table: spark.table(f"{namespace}.{table}") for table in WAREHOUSE_TABLES})
