"""Tables that jobs replace or extend in one step.

Every write goes to a new folder under ``<root>/data`` and stays invisible until a manifest names it.  A manifest is one small
file per version, ``<root>/manifests/<version>.json``: it lists the folders that make up each table.  It is written under
another name and then renamed, which fails if the version exists already.  Readers take the highest version, so they see all
tables of a commit or none of them, and a job killed at any point leaves the version before it in use.  Folders are never
changed once written, which keeps earlier versions readable; ``unused_folders`` tells which ones no version needs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = "all"


class ConcurrentCommit(RuntimeError):
    """Another job committed a version since this one read the store; nothing was changed."""


class _Files:
    """The few file operations that Spark has no DataFrame call for, on any file system that Hadoop knows."""

    def __init__(self, spark: SparkSession, root: str):
        self.gateway, self.hadoop = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.context = self.hadoop.FileContext.getFileContext(self.path(root).toUri(), conf)
        self.system = self.path(root).getFileSystem(conf)

    def path(self, name: str):
        return self.hadoop.Path(name)

    def names(self, folder: str) -> list[str]:
        """Names in ``folder``, or none if it doesn't exist."""
        if not self.system.exists(self.path(folder)):
            return []
        return [status.getPath().getName() for status in self.system.listStatus(self.path(folder))]

    def read(self, name: str) -> str:
        stream = self.system.open(self.path(name))
        try:
            return self.gateway.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Write a whole file in one step; False if there is one of that name."""
        draft = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self.system.create(self.path(draft), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        try:
            self.context.rename(self.path(draft), self.path(name), self.gateway.new_array(self.hadoop.Options.Rename, 0))
        except Exception as error:
            if "FileAlreadyExistsException" not in str(error):
                raise
            self.system.delete(self.path(draft), False)
            return False
        return True


class TableStore:
    """Named tables under one folder, with all their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = _Files(spark, self.root)

    def versions(self) -> list[int]:
        """Numbers of all versions, ascending."""
        return sorted(int(name[:-5]) for name in self.files.names(f"{self.root}/manifests") if name.endswith(".json"))

    def manifest(self, version: int | None = None) -> dict:
        """What version ``version`` (else the newest) holds; an empty store has version 0 and no tables."""
        if version is None:
            version = max(self.versions(), default=0)
        if version == 0:
            return {"version": 0, "label": None, "tables": {}}
        return json.loads(self.files.read(f"{self.root}/manifests/{version:012d}.json"))

    def labelled(self) -> dict[str, int]:
        """The newest version published under each label."""
        found: dict[str, int] = {}
        for version in self.versions():
            manifest = self.manifest(version)
            if manifest["label"] is not None and "restores" not in manifest:
                found[manifest["label"]] = version
        return found

    def write(self, rows: DataFrame, fmt: str = "parquet", options: dict | None = None, partition_by: Iterable[str] = (),
              writer: Callable[[DataFrame, str], None] | None = None) -> dict:
        """Write ``rows`` to a new folder, by ``writer`` if given; returns the entry that ``commit`` takes."""
        folder = f"data/{uuid.uuid4().hex}"
        if writer:
            writer(rows, f"{self.root}/{folder}")
        else:
            rows.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(f"{self.root}/{folder}")
        return {"format": fmt, "schema": rows.schema.json(), "parts": {WHOLE: folder}}

    def write_parts(self, rows: DataFrame, part: Column, together: bool = False) -> dict:
        """As ``write``, for a table in parts that can be replaced one by one; ``part`` names each row's part.

        ``together`` says that few tasks hold rows of each part already, so that they need not be shuffled for it.
        """
        folder = f"data/{uuid.uuid4().hex}"
        # Each part comes from few tasks, unless it is large.
        named = rows.withColumn("part", part.cast("string"))
        dealt = named if together else named.hint("rebalance", "part")
        dealt.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        names = [name for name in self.files.names(f"{self.root}/{folder}") if name.startswith("part=")]
        return {"format": "parquet", "schema": rows.schema.json(),
                "parts": {name[len("part="):]: f"{folder}/{name}" for name in names}}

    def commit(self, tables: dict[str, dict], label: str | None = None, after: dict | None = None, **more) -> int:
        """Make ``tables`` the newest version, in one step; tables not named stay as they are.

        ``after`` is the manifest that the job started from, if it read the store.  When another version came since,
        ``ConcurrentCommit`` is raised.
        """
        after = after or self.manifest()
        new = {"version": after["version"] + 1, "label": label, "tables": {**after["tables"], **tables}, **more}
        if not self.files.write_new(f"{self.root}/manifests/{new['version']:012d}.json", json.dumps(new)):
            raise ConcurrentCommit(f"version {new['version']} of {self.root} exists already")
        return new["version"]

    def replace(self, name: str, rows: DataFrame, **how) -> DataFrame:
        """Replace table ``name`` by ``rows`` and read it back.  ``rows`` may come from the table itself."""
        self.commit({name: self.write(rows, **how)})
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to a Parquet table, writing only them."""
        before = self.manifest()
        entry = self.write(rows)
        entry["parts"] = {**before["tables"].get(name, {"parts": {}})["parts"], entry["parts"][WHOLE]: entry["parts"][WHOLE]}
        self.commit({name: entry}, after=before)
        return self.read(name)

    def restore(self, version: int) -> int:
        """Make the tables of an earlier version current again, as a new version."""
        old = self.manifest(version)
        now = self.manifest()
        return self.commit(old["tables"], old["label"], {"version": now["version"], "tables": {}}, restores=old.get("restores", version))

    def paths(self, name: str, version: int | None = None) -> list[str]:
        """Folders that hold table ``name``, for readers with options of their own."""
        return [f"{self.root}/{folder}" for folder in self.manifest(version)["tables"][name]["parts"].values()]

    def read(self, name: str, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """Table ``name`` as of a version; of a table in parts, only ``parts`` if they are given."""
        manifest = self.manifest(version)
        if name not in manifest["tables"]:
            raise KeyError(f"no table {name} in version {manifest['version']} of {self.root}")
        entry = manifest["tables"][name]
        schema = StructType.fromJson(json.loads(entry["schema"]))
        wanted = entry["parts"].values() if parts is None else [entry["parts"][p] for p in dict.fromkeys(parts) if p in entry["parts"]]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).format(entry["format"])
        return reader.load([f"{self.root}/{folder}" for folder in wanted]).select(*schema.names)

    def unused_folders(self) -> list[str]:
        """Data folders that no version names: writes that never were committed.  No job may be writing meanwhile."""
        used = {folder.split("/")[1] for version in self.versions() for entry in self.manifest(version)["tables"].values()
                for folder in entry["parts"].values()}
        return [f"{self.root}/data/{name}" for name in self.files.names(f"{self.root}/data") if name not in used]
