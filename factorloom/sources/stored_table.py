"""A merge-on-read Parquet table with incremental, crash-safe updates."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.expressions import with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.operators.rows import union_panels
from factorloom.operators.skew import KeySet, with_group_aggregates
from factorloom.sources.files import resolve_hadoop_path, read_json, write_json
from factorloom.sources.layers import KeySpans, Layer, prune_files

# Once a table has this many layers, its small, recent layers are compacted before the next update.
MAX_LAYERS = 8


class LayeredTable:
    """A table of Parquet layers, where each key's current rows come from the latest layer that contains the key.

    An update writes the rows for its keys once, as a new layer, and commits by adding it to the ``_table.json``
    manifest. Until then, readers see the previous version. The manifest stores each file's key ranges, so an update
    opens only files that may contain its keys. Fully superseded files are dropped from the manifest, so a full rerun
    leaves one layer. Keys must be non-null strings, integers or dates. Only one job may update a table at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ("ts_code",)
    ) -> None:
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._manifest_path = f"{path}/_table.json"
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return bool(self.layers())

    @property
    def columns(self) -> list[str]:
        """The column names across all layers; empty before the first write."""
        return list(
            dict.fromkeys(
                field["name"]
                for layer in self.layers()
                for field in layer.schema["fields"]
            )
        )

    def layers(self) -> list[Layer]:
        """Return the active layers, oldest first. An empty table has one layer with no files."""
        manifest = read_json(self.spark, self._manifest_path) or {
            "keys": self._keys,
            "layers": [],
        }
        if manifest["keys"] != self._keys:
            raise ValueError(
                f"{self.path} is keyed by {manifest['keys']}, not by {self._keys}"
            )
        # Manifests written by earlier library versions list directories but not files.
        return [
            (
                layer
                if "files" in entry
                else layer.listed(self.spark, self.path, self._keys)
            )
            for entry, layer in zip(
                manifest["layers"], map(Layer.from_json, manifest["layers"])
            )
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until the next update."""
        layers = self.layers()
        if not layers:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._current(layers)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows``, replacing all existing rows that have a matching key."""
        layers = self._compacted()
        new_layer = self._write(rows)
        affected_layers = (
            self._touched(layers, KeySet.of(self._scan(new_layer), *self._keys))
            if layers
            else []
        )
        self._commit(self._without_covered(layers, affected_layers, new_layer))

    def upsert(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert ``rows`` and return all current rows for their keys.

        ``merge_fn`` receives the new and existing rows for those keys and returns the rows to keep. If it is
        insensitive to order and duplicates, batches can safely arrive out of order or be replayed.
        """
        layers, affected_layers = self._compacted(), []
        if layers:
            keys = KeySet.of(rows, *self._keys)
            if affected_layers := self._touched(layers, keys):
                rows = rows.unionByName(self._newest(affected_layers, keys.keep))
        new_layer = self._write(merge_fn(rows))
        self._commit(self._without_covered(layers, affected_layers, new_layer))
        return self._scan(new_layer)

    def update_columns(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the whole table with ``transform``, which must preserve every row and its key."""
        self._commit([self._write(transform(self.read()))])

    def unused_paths(self) -> list[str]:
        """Return orphaned directories and files that are not in the manifest. The caller must delete them."""
        active_files = {
            layer.folder: {file.name for file in layer.files} for layer in self.layers()
        }
        orphans = [
            folder for folder in self._names("layer-*") if folder not in active_files
        ]
        for folder, file_names in active_files.items():
            orphans += [
                f"{folder}/{name}"
                for name in self._names(f"{folder}/*.parquet")
                if name not in file_names
            ]
        return [f"{self.path}/{name}" for name in sorted(orphans)]

    def _names(self, pattern: str) -> list[str]:
        fs, hadoop_path = resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return [status.getPath().getName() for status in fs.globStatus(hadoop_path)]

    def _scan(self, layer: Layer) -> DataFrame:
        return layer.scan(self.spark, self.path)

    def _stacked(self, layers: Sequence[Layer], **extra_columns: str) -> DataFrame:
        layer_dfs = (
            with_columns(self._scan(layer), _layer=str(i), **extra_columns)
            for i, layer in enumerate(layers)
        )
        return union_panels(*layer_dfs)

    @staticmethod
    def _touched(layers: Sequence[Layer], keys: KeySet) -> list[Layer]:
        return prune_files(layers, KeySpans.of(keys).meet)

    def _current(self, layers: Sequence[Layer]) -> DataFrame:
        """Merge layers on read. The base layer is by far the largest, so filter only files that overlap the deltas."""
        base_layer, *delta_layers = layers
        if not delta_layers:
            return self._scan(base_layer)
        changed_keys = KeySet.of(self._stacked(delta_layers), *self._keys)
        changed_ranges = KeySpans.of(changed_keys)
        unchanged_dfs = map(
            self._scan,
            prune_files([base_layer], lambda file: not changed_ranges.meet(file)),
        )
        filtered_dfs = (
            changed_keys.drop(self._scan(layer))
            for layer in prune_files([base_layer], changed_ranges.meet)
        )
        return union_panels(
            *unchanged_dfs, *filtered_dfs, self._newest(delta_layers, lambda rows: rows)
        )

    def _newest(
        self, layers: Sequence[Layer], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows from the latest layer of each key that passes ``key_filter``."""
        df = key_filter(self._stacked(layers))
        if len(layers) > 1:
            df = (
                with_group_aggregates(df, self._keys, "*", _last="max(_layer)")
                .filter("_layer = _last")
                .select(*df.columns)
            )
        return df.drop("_layer")

    def _without_covered(
        self,
        layers: Sequence[Layer],
        affected_layers: Sequence[Layer],
        new_layer: Layer,
    ) -> list[Layer]:
        """Return the layers with ``new_layer`` appended, dropping affected files whose keys are all superseded."""
        superseded_files = {
            file.name for layer in affected_layers for file in layer.files
        }
        if superseded_files:
            combined_df = self._stacked(
                [*affected_layers, new_layer], _file="_metadata.file_name"
            )
            key_files_df = combined_df.select(*self._keys, "_layer", "_file").distinct()
            ranked_df = with_columns(
                key_files_df,
                _age=f"rank() {TimeSeriesWindow('_layer DESC', self._keys).ordered}",
            )
            superseded_files -= {
                name
                for (name,) in ranked_df.filter("_age = 1")
                .select("_file")
                .distinct()
                .collect()
            }
        return [
            *prune_files(layers, lambda file: file.name not in superseded_files),
            new_layer,
        ]

    def _compacted(self) -> list[Layer]:
        """Run size-tiered compaction if the table has reached ``MAX_LAYERS``, and return the resulting layers.

        Merging starts at the first layer no larger than all later layers combined, so a row is rewritten as its
        layer doubles in size. At least the last two layers are merged.
        """
        layers = self.layers()
        if len(layers) < MAX_LAYERS:
            return layers
        sizes = [layer.n_bytes for layer in layers]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return self._commit(
            [*layers[:start], self._write(self._current(layers[start:]))]
        )

    def _write(self, rows: DataFrame) -> Layer:
        folder = f"layer-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return Layer.write(rows, self._keys, self.path, folder)

    def _commit(self, layers: Sequence[Layer]) -> list[Layer]:
        """Commit the non-empty layers to the manifest, then delete superseded layers written by this instance."""
        layers = [layer for layer in layers if layer.files] or [layers[-1]]
        write_json(
            self.spark,
            self._manifest_path,
            {"keys": self._keys, "layers": list(map(asdict, layers))},
        )
        for superseded_dir in self._own_folders - {layer.folder for layer in layers}:
            fs, hadoop_path = resolve_hadoop_path(
                self.spark, f"{self.path}/{superseded_dir}"
            )
            fs.delete(hadoop_path, True)
            self._own_folders.remove(superseded_dir)
        return layers
