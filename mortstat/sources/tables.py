"""Reading the register's relations from a folder of Parquet extracts.

Each relation is read with its declared schema. Before any data is scanned the
file footer schema is compared with the declaration, so a missing column or a
changed type stops the job with a clear message.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mortstat.schemas import RELATIONS


class SchemaMismatch(ValueError):
    """An extract does not carry the declared columns and types."""


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Extract paths whose footer schema was already checked, per Spark application.
# Reading a footer schema runs a small job, so each path is checked once.
_CHECKED: set[tuple[str, str, str]] = set()


def read_relation(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema, checked first.

    The footer schema is compared with the declaration the first time a path
    is read in a Spark application; later reads of the same path and
    declaration go straight to the declared-schema scan.
    """
    declared = schema if schema is not None else RELATIONS[name]
    path = f"{folder.rstrip('/')}/{name}.parquet"
    key = (spark.sparkContext.applicationId, path, declared.json())
    if key not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Register:
    """Lazily loaded relations of one death-certificate register."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_relation(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> "Register":
        """A copy of this register with one relation swapped for ``df``."""
        other = Register(self.spark, self.folder, dict(self._cache))
        other._cache[name] = df
        return other

    @property
    def certificates(self) -> DataFrame:
        return self.table("certificates")

    @property
    def causes(self) -> DataFrame:
        return self.table("causes")

    @property
    def death_details(self) -> DataFrame:
        return self.table("death_details")

    @property
    def facilities(self) -> DataFrame:
        return self.table("facilities")

    @property
    def registrations(self) -> DataFrame:
        return self.table("registrations")

    @property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @property
    def patient_cards(self) -> DataFrame:
        return self.table("patient_cards")

    @property
    def hospital_stays(self) -> DataFrame:
        return self.table("hospital_stays")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")

    @property
    def stay_diagnoses(self) -> DataFrame:
        return self.table("stay_diagnoses")

    @property
    def population(self) -> DataFrame:
        return self.table("population")


def register(spark: SparkSession, folder: str) -> Register:
    return Register(spark, folder)


def files_version(reg: Register, names: list[str]) -> str:
    """A digest of the files behind the relations: their paths, sizes and times of change.

    It stays the same until an extract is replaced. Relations that do not come from files count as unchanged.
    """
    hadoop, found = reg.spark.sparkContext._jvm.org.apache.hadoop.fs, hashlib.sha256()
    conf = reg.spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        for file in sorted(reg.table(name).inputFiles()):
            path = hadoop.Path(file)
            status = path.getFileSystem(conf).getFileStatus(path)
            found.update(f"{name} {file} {status.getLen()} {status.getModificationTime()}\n".encode())
    return found.hexdigest()[:16]
