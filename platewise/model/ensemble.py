"""A fitted tree ensemble: a feature encoding and regression trees, stored as two Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from platewise.model import kernels
from platewise.model.encoding import CATEGORICAL, Encoding
from platewise.operators.sizing import collect_bounded
from platewise.schema import MODEL_NODES, MODEL_SLOTS, to_ddl
from platewise.sources import tables

# About 12x a full model of 600 trees of depth 6. Capped because the trees are sent to every executor.
MAX_NODES = 1_000_000
_SAVE_ID = "save_id"

# Pickle the kernels by value so executors need numpy but do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that predicts the sum of a row's leaf values. Splits go left when feature <= threshold."""

    encoding: Encoding
    nodes: pd.DataFrame

    @classmethod
    def from_nodes(cls, encoding: Encoding, nodes: DataFrame) -> TreeModel:
        nodes_pdf = collect_bounded(
            nodes.select(*MODEL_NODES.columns), MAX_NODES, "tree nodes"
        ).to_pandas()
        return cls(
            encoding,
            nodes_pdf.drop_duplicates().sort_values(
                ["tree", "node"], ignore_index=True
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model from a folder, raising ``ValueError`` if its two tables have different save ids."""
        slots = tables.load(spark, folder, MODEL_SLOTS)
        nodes = tables.load(spark, folder, MODEL_NODES)
        if slots.schema["slot"].metadata.get(_SAVE_ID) != nodes.schema[
            "slot"
        ].metadata.get(_SAVE_ID):
            raise ValueError(f"{folder} holds a half-saved model")
        return cls.from_nodes(Encoding.from_frame(slots), nodes)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the encoding, feature names and trees to a folder, overwriting any existing model."""
        metadata = {_SAVE_ID: uuid4().hex}
        for table, df in (
            (MODEL_SLOTS, self.encoding.to_frame(spark)),
            (MODEL_NODES, self.node_frame(spark)),
        ):
            writer = (
                df.withMetadata("slot", metadata).coalesce(1).write.mode("overwrite")
            )
            writer.parquet(tables.table_path(folder, table))
        return folder

    def node_frame(self, spark: SparkSession) -> DataFrame:
        """Return the tree nodes as a Spark DataFrame."""
        return spark.createDataFrame(
            pa.Table.from_pandas(self.nodes, preserve_index=False),
            to_ddl(MODEL_NODES.columns),
        )

    @property
    def n_trees(self) -> int:
        return self.nodes["tree"].nunique()

    @property
    def base_value(self) -> float:
        """The expected prediction: the sum of leaf values, each weighted by its fraction of the training cover."""
        leaves = self.nodes[self.nodes["slot"] < 0]
        roots = self.nodes[self.nodes["node"] == 0]
        weights = leaves["cover"] / leaves["tree"].map(roots.set_index("tree")["cover"])
        return float((leaves["leaf_value"] * weights).sum())

    def first_trees(self, n: int) -> TreeModel:
        """Return the model truncated to its first ``n`` trees."""
        return TreeModel(self.encoding, self.nodes[self.nodes["tree"] < n])

    def predict(self, pitches: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return pitches.withColumn("prediction", self.prediction())

    def prediction(self) -> Column:
        """Return a column expression that computes each row's prediction."""
        nodes = self._kernel_nodes()

        @arrow_udf("double")
        def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            scorer = kernels.Scorer(kernels.build_trees(nodes))
            for inputs in map(kernels.to_numpy, batches):
                yield pa.array(scorer(inputs, [range(len(inputs))])[0])

        return predict(*self._kernel_inputs())

    def predictions(self, scenarios: Sequence[Mapping[str, Column]]) -> Column:
        """Return an array column with one prediction per scenario, where each scenario overrides some inputs.

        Each row is sent to the Python worker once, along with its overrides, regardless of the number of scenarios.
        """
        nodes = self._kernel_nodes()
        columns = self._kernel_inputs()
        indices_by_scenario = []
        for overrides in scenarios:
            column_indices = []
            for position, name in enumerate(self.encoding.by_input()):
                column_indices.append(len(columns) if name in overrides else position)
                if name in overrides:
                    columns.append(
                        self.encoding.compact(name, overrides[name]).cast("double")
                    )
            indices_by_scenario.append(column_indices)

        @arrow_udf("array<double>")
        def predict_scenarios(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            scorer = kernels.Scorer(kernels.build_trees(nodes))
            for inputs in map(kernels.to_numpy, batches):
                yield kernels.columns_to_list_array(scorer(inputs, indices_by_scenario))

        return predict_scenarios(*columns)

    def attributions(self) -> Column:
        """Return each row's SHAP values as an array in slot order. With ``base_value`` they sum to the prediction."""
        nodes = self._kernel_nodes()
        slots = [slot.slot for slot in self.encoding.slots]

        @arrow_udf("array<double>")
        def compute_shap_values(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            explainer = kernels.Explainer(kernels.build_trees(nodes), slots)
            for inputs in map(kernels.to_numpy, batches):
                yield kernels.columns_to_list_array(explainer(inputs))

        return compute_shap_values(*self._kernel_inputs())

    def interactions(self, pairs: Sequence[tuple[str, str]]) -> Column:
        """Return each row's SHAP interaction values as an array aligned with ``pairs`` (all sorted input pairs)."""
        nodes = self._kernel_nodes()
        source_by_slot = {slot.slot: slot.source_column for slot in self.encoding.slots}

        @arrow_udf("array<double>")
        def compute_shap_interactions(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            explainer = kernels.InteractionExplainer(
                kernels.build_trees(nodes), source_by_slot, pairs
            )
            for inputs in map(kernels.to_numpy, batches):
                yield kernels.columns_to_list_array(explainer(inputs))

        return compute_shap_interactions(*self._kernel_inputs())

    def _kernel_inputs(self) -> list[Column]:
        return [
            self.encoding.compact(name).cast("double")
            for name in self.encoding.by_input()
        ]

    def _kernel_nodes(self) -> dict[str, np.ndarray]:
        """Return the node columns as arrays, adding each split's input index and whether it tests a one-hot feature."""
        input_names = list(self.encoding.by_input())
        input_index_by_slot = {
            slot.slot: input_names.index(slot.source_column)
            for slot in self.encoding.slots
        }
        one_hot_slots = [
            slot.slot for slot in self.encoding.slots if slot.kind == CATEGORICAL
        ]
        slots = self.nodes["slot"]
        nodes = self.nodes.assign(
            source=slots.map({**input_index_by_slot, -1: -1}),
            indicator=slots.isin(one_hot_slots),
        )
        return {name: nodes[name].to_numpy() for name in nodes.columns.drop("gain")}
