"""Table layers: directories of Parquet files with per-file min/max key statistics for file pruning.

Keys are strings, integers or dates. The statistics are stored as JSON values that sort in the same order as the keys.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.operators.skew import KeySet

MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class DataFile:
    """A data file's name, size and min/max values for each key column."""

    name: str
    n_bytes: int
    ranges: Mapping[str, Sequence]


@dataclass(frozen=True)
class Layer:
    """The output of one write: its directory, its JSON schema and the files that still hold current rows."""

    folder: str
    schema: dict
    files: Sequence[DataFile] = ()

    @classmethod
    def write(
        cls, df: DataFrame, keys: Sequence[str], table_path: str, folder: str
    ) -> "Layer":
        """Write a layer range-partitioned and sorted by key, so each key spans few files. Hot keys span several."""
        # Salt with the partition ID to spread exact duplicates. Exclude doubles, whose sums could differ on a retry.
        hash_columns = (
            f"`{name}`"
            for name, dtype in df.dtypes
            if dtype in ("string", "date", "int", "bigint")
        )
        salted_df = with_columns(
            df,
            _spread=f"xxhash64({', '.join([*hash_columns, 'spark_partition_id()'])})",
        )
        sorted_df = (
            salted_df.repartitionByRange(*keys, "_spread")
            .drop("_spread")
            .sortWithinPartitions(*keys)
        )
        sorted_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            f"{table_path}/{folder}"
        )
        return cls(folder, df.schema.jsonValue()).listed(
            df.sparkSession, table_path, keys
        )

    @classmethod
    def from_json(cls, data: Mapping) -> "Layer":
        """Deserialize a layer from the output of ``dataclasses.asdict``."""
        return cls(
            data["folder"],
            data["schema"],
            [DataFile(**file) for file in data.get("files", ())],
        )

    @property
    def n_bytes(self) -> int:
        """The total size of the listed files in bytes."""
        return sum(file.n_bytes for file in self.files)

    def listed(
        self, spark: SparkSession, table_path: str, keys: Sequence[str]
    ) -> "Layer":
        """Return a copy listing every non-empty file in the directory with its statistics. Reads only key columns."""
        range_exprs = ", ".join(
            f"array(min({key}), max({key})) AS {key}" for key in keys
        )
        by_file = self._read(spark, table_path, [""]).groupBy(
            "_metadata.file_name", "_metadata.file_size"
        )
        file_stats = sorted(
            by_file.agg(
                *alias_exprs(ranges=f"to_json(struct({range_exprs}))")
            ).collect()
        )
        return replace(
            self,
            files=[
                DataFile(name, n_bytes, json.loads(ranges_json))
                for name, n_bytes, ranges_json in file_stats
            ],
        )

    def scan(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Read the listed files."""
        return self._read(spark, table_path, [file.name for file in self.files])

    def _read(
        self, spark: SparkSession, table_path: str, file_names: Sequence[str]
    ) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema))
        return reader.parquet(
            *(f"{table_path}/{self.folder}/{name}" for name in file_names)
        )


@dataclass(frozen=True)
class KeySpans:
    """Value ranges that cover a set of keys, stored as sorted ``starts`` and ``ends`` for each key column."""

    starts: Mapping[str, list]
    ends: Mapping[str, list]

    @classmethod
    def of(cls, key_set: KeySet) -> "KeySpans":
        """Build one range per distinct value if the key set is broadcastable, otherwise one min/max range per column."""

        def aggregate_columns(agg_template: str) -> dict[str, list]:
            fields = ", ".join(
                f"{agg_template.format(column)} AS {column}"
                for column in key_set.keys.columns
            )
            return json.loads(
                key_set.keys.selectExpr(f"to_json(struct({fields}))").first()[0]
            )

        if key_set.is_broadcast:
            values = aggregate_columns("sort_array(collect_set({}))")
            return cls(values, values)
        return cls(
            aggregate_columns("array(min({}))"), aggregate_columns("array(max({}))")
        )

    def meet(self, file: DataFile) -> bool:
        """Return whether the file's key ranges overlap these ranges, meaning it may contain one of the keys."""
        for column, (min_value, max_value) in file.ranges.items():
            index = bisect_left(self.ends[column], min_value)
            if (
                index == len(self.ends[column])
                or self.starts[column][index] > max_value
            ):
                return False
        return True


def prune_files(
    layers: Iterable[Layer], predicate: Callable[[DataFile], bool]
) -> list[Layer]:
    """Keep only the files that match ``predicate``, dropping any layers left empty."""
    pruned_layers = (
        replace(layer, files=list(filter(predicate, layer.files))) for layer in layers
    )
    return [layer for layer in pruned_layers if layer.files]
