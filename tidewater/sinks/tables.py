"""Catalog tables with idempotent batch commits and additive schema evolution.

Every table lives below one lakehouse root as an external Parquet table,
partitioned by a hidden ``_commit`` column. A batch is written with dynamic
partition overwrite into its own ``_commit`` value, so a retried batch
replaces itself instead of appending twice. Readers drop ``_commit``.

A rewrite (compaction, erasure) writes a new folder beside the old one and
then points the catalog at it, so readers see the table before or after it.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = logging.getLogger(__name__)
COMMIT_COLUMN = "_commit"
OWNER_PROPERTY = "tidewater.lakehouse"
# Table properties with this prefix name the last commit of each job that a rewrite has merged.
MERGED_PROPERTY = "tidewater.merged."
GENERATION = "@"
# Files of a compacted table: at most one is smaller than SMALL_FILE, none larger than LARGE_FILE.
SMALL_FILE, FULL_FILE, LARGE_FILE = 64 << 20, 320 << 20, 512 << 20

# Type changes an append may make to an existing column: table type -> batch type.
WIDENINGS = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"),
             ("tinyint", "int"), ("tinyint", "bigint"), ("float", "double")}


class SchemaEvolutionError(ValueError):
    """A batch cannot be appended without losing or reinterpreting data."""


def _split(table_id: str) -> tuple[str, str]:
    ns, _, name = table_id.rpartition(".")
    return (ns or "default"), name


def _plain(location: str) -> str:
    """A folder's name without the scheme that the catalog adds to local ones."""
    return re.sub("^file:/+", "/", location).rstrip("/")


def _q(ident: str) -> str:
    return "`" + ident.replace("`", "``") + "`"


class Lakehouse:
    """Namespaces and tables of one lakehouse root, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ensured: set[str] = set()
        self._made: set[str] = set()
        self._merged_commits: dict[str, dict[str, str]] = {}

    # ------------------------------------------------------------ layout

    def namespace_location(self, namespace: str) -> str:
        return f"{self.root}/{namespace}.db"

    def table_location(self, table_id: str) -> str:
        ns, name = _split(table_id)
        return f"{self.namespace_location(ns)}/{name}"

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)} "
                       f"LOCATION '{self.namespace_location(namespace)}'")

    def _registered_location(self, table_id: str) -> str | None:
        if not self.spark.catalog.tableExists(table_id):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._ident(table_id)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        return None

    def _made_by_lakehouse(self, table_id: str) -> bool:
        details = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._ident(table_id)}").collect()}
        owned = self.spark.sql(f"SHOW TBLPROPERTIES {self._ident(table_id)}").where(F.col("key") == OWNER_PROPERTY)
        return details.get("Type") == "EXTERNAL" and not owned.isEmpty()

    def _ident(self, table_id: str) -> str:
        ns, name = _split(table_id)
        return f"{_q(ns)}.{_q(name)}"

    def exists(self, table_id: str) -> bool:
        loc = self._registered_location(table_id)
        return loc is not None and re.sub(f"{GENERATION}[^/]*$", "", _plain(loc)) == _plain(self.table_location(table_id))

    # ------------------------------------------------------------ DDL

    def ensure_table(self, table_id: str, schema: T.StructType) -> None:
        """Create the table from ``schema`` if this lakehouse does not have it yet.

        A catalog entry of the same name that an earlier lakehouse made
        elsewhere is re-pointed here; being external, its files are left
        alone. Any other table of that name is an error and stays.
        """
        if table_id in self._ensured:
            return
        ns, _ = _split(table_id)
        self.ensure_namespace(ns)
        if self.exists(table_id):
            self._ensured.add(table_id)
            return
        if self.spark.catalog.tableExists(table_id):
            if not self._made_by_lakehouse(table_id):
                raise ValueError(f"{table_id} exists and was not made by a lakehouse; it is left as it is")
            self.spark.sql(f"DROP TABLE {self._ident(table_id)}")
        data = [f for f in schema.fields if f.name != COMMIT_COLUMN]
        full = T.StructType(data + [T.StructField(COMMIT_COLUMN, T.StringType())])
        empty = self.spark.createDataFrame([], full)
        (empty.write.format("parquet").mode("ignore").partitionBy(COMMIT_COLUMN)
         .option("path", self.table_location(table_id)).saveAsTable(table_id))
        self._made.add(_plain(self.table_location(table_id)))
        self._set_properties(table_id, {OWNER_PROPERTY: "true"})
        self._ensured.add(table_id)

    def table_schema(self, table_id: str) -> T.StructType:
        return T.StructType([f for f in self.spark.table(table_id).schema.fields if f.name != COMMIT_COLUMN])

    # ------------------------------------------------------------ writes

    def commit(self, df: DataFrame, table_id: str, commit_id: str, evolve: bool = False) -> None:
        """Write ``df`` as commit ``commit_id`` of the table, replacing an earlier try of it.

        Creates the table from the data's schema when missing. With
        ``evolve`` the table first grows to take the batch (see
        :meth:`evolve_for`); otherwise columns are matched by name, ignoring
        case, and a column that the table lacks raises
        :class:`SchemaEvolutionError`.
        """
        self.ensure_table(table_id, df.schema)
        if commit_id <= self._merged(table_id).get(commit_id.rpartition("-")[0], ""):
            return  # a replay of a batch whose rows a rewrite has merged
        if evolve:
            self.evolve_for(table_id, df.schema)
        target = self.table_schema(table_id)
        by_lower = {f.name.lower(): f.name for f in df.schema.fields}
        unknown = by_lower.keys() - {f.name.lower() for f in target.fields} - {COMMIT_COLUMN}
        if unknown:
            raise SchemaEvolutionError(f"{table_id} has no column {', '.join(sorted(unknown))}")
        cols = []
        for f in target.fields:
            src = by_lower.get(f.name.lower())
            cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
        out = df.select(*cols, F.lit(commit_id).alias(COMMIT_COLUMN))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table_id)
        self.spark.catalog.refreshTable(table_id)  # a batch may have been written by another session

    def evolve_for(self, table_id: str, incoming: T.StructType) -> None:
        """Grow the table so a batch with schema ``incoming`` fits.

        Names match ignoring case. New columns are added at the end; a column
        widens from int to bigint or float to double; columns missing from
        the batch read null. Names that collide once lower-cased, and any
        other type change, are rejected.
        """
        lowered = [f.name.lower() for f in incoming.fields]
        if len(set(lowered)) != len(lowered):
            raise SchemaEvolutionError(f"batch columns collide once lower-cased: {incoming.fieldNames()}")
        current = {f.name.lower(): f for f in self.table_schema(table_id).fields}
        added, widened = [], []
        for f in incoming.fields:
            have = current.get(f.name.lower())
            if have is None:
                added.append(f)
                continue
            a, b = have.dataType.simpleString(), f.dataType.simpleString()
            if a == b or (b, a) in WIDENINGS:
                continue
            if (a, b) in WIDENINGS:
                widened.append((have.name, f.dataType))
                continue
            raise SchemaEvolutionError(f"column {have.name}: cannot change {a} to {b}")
        if added:
            cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self._ident(table_id)} ADD COLUMNS ({cols})")
        if widened:
            self._rewrite_schema(table_id, dict(widened))

    def _rewrite_schema(self, table_id: str, widen: dict[str, T.DataType]) -> None:
        """Re-register the table with wider column types over the same files.

        Parquet readers widen int to bigint and float to double on read, so
        existing files stay valid under the recorded wider schema.
        """
        schema = self.table_schema(table_id)
        fields = [T.StructField(f.name, widen.get(f.name, f.dataType), True) for f in schema.fields]
        loc = self._registered_location(table_id)
        merged = self._merged(table_id)
        self.spark.sql(f"DROP TABLE {self._ident(table_id)}")
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"CREATE TABLE {self._ident(table_id)} ({cols}, {COMMIT_COLUMN} STRING) USING parquet "
                       f"PARTITIONED BY ({COMMIT_COLUMN}) LOCATION '{loc}'")
        self._set_properties(table_id, {OWNER_PROPERTY: "true"} | {MERGED_PROPERTY + k: v for k, v in merged.items()})

    # ------------------------------------------------------------ rewrites

    def _set_properties(self, table_id: str, properties: dict[str, str]) -> None:
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self._ident(table_id)} SET TBLPROPERTIES ({listed})")

    def _merged(self, table_id: str) -> dict[str, str]:
        """The last merged commit of every job that writes the table."""
        if table_id not in self._merged_commits:
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self._ident(table_id)}").collect()
            self._merged_commits[table_id] = {r[0][len(MERGED_PROPERTY):]: r[1] for r in rows
                                              if r[0].startswith(MERGED_PROPERTY)}
        return self._merged_commits[table_id]

    def file_sizes(self, table_id: str) -> DataFrame:
        """``path`` and ``length`` of the table's data files; their content is not read."""
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").load(self._registered_location(table_id)).select("path", "length"))

    def rewrite(self, table_id: str, rows: DataFrame, erase: bool = False) -> None:
        """Replace the table's rows by ``rows``, made from them, in a new file for each of their partitions.

        Readers see the old rows until all new ones are written; a failure
        before that leaves the table as it was. Run it while no job writes the
        table. Jobs go on appending afterwards, and a batch that one of them
        replays is not added again. The old files stay for readers that still
        use them; with ``erase`` those that this lakehouse made in this run are
        deleted, and any others are logged for deletion.
        """
        old = self._registered_location(table_id)
        new = f"{self.table_location(table_id)}{GENERATION}{uuid.uuid4().hex[:12]}"
        last = self.spark.table(table_id).select(COMMIT_COLUMN).distinct().groupBy(
            F.regexp_extract(COMMIT_COLUMN, "^(.*)-", 1).alias("job")).agg(F.max(COMMIT_COLUMN).alias("id"))
        merged = self._merged(table_id) | {r["job"]: r["id"] for r in last.collect()}
        columns = self.table_schema(table_id).fieldNames()
        (rows.select(*columns, F.lit("rewritten").alias(COMMIT_COLUMN))
         .write.partitionBy(COMMIT_COLUMN).parquet(new))
        self._made.add(_plain(new))
        self._set_properties(table_id, {MERGED_PROPERTY + k: v for k, v in merged.items()})
        self.spark.sql(f"ALTER TABLE {self._ident(table_id)} SET LOCATION '{new}'")
        self._merged_commits[table_id] = merged
        if erase and _plain(old) in self._made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        elif erase:
            LOG.warning("%s was rewritten; delete its old files in %s", table_id, old)

    def compact(self, table_id: str) -> tuple[int, int]:
        """Merge the table's small files; returns the number of files before and after."""
        sizes = self.file_sizes(table_id).agg(
            F.count("*").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
            F.count_if(F.col("length") < SMALL_FILE).alias("small"), F.count_if(F.col("length") > LARGE_FILE).alias("large")).first()
        if sizes["small"] <= 1 and not sizes["large"]:
            return sizes["files"], sizes["files"]
        files = -(-sizes["bytes"] // FULL_FILE)
        # Tasks read the files themselves: shuffled rows would take many times their room.
        self.rewrite(table_id, self.read(table_id).coalesce(files if sizes["large"] else min(files, sizes["files"])))
        return sizes["files"], self.file_sizes(table_id).count()

    # ------------------------------------------------------------ reads

    def read(self, table_id: str) -> DataFrame:
        """The table's rows without the commit column, as last committed by any session."""
        self.spark.catalog.refreshTable(table_id)
        return self.spark.table(table_id).drop(COMMIT_COLUMN)

    def tables(self, namespace: str) -> list[str]:
        """This lakehouse's tables in a namespace, which other lakehouses may share."""
        return [t.name for t in self.spark.catalog.listTables(namespace) if self.exists(f"{namespace}.{t.name}")]
