"""Save a survival forest as Parquet tables and load it without access to the source tables."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.forest.trees import Trees
from staycurve.functions.arrays import columns_to_numpy
from staycurve.operators.scaling import FeatureScaler
from staycurve.runtime import run_concurrently
from staycurve.sources.folders import Folder
from staycurve.sources.versions import VersionStore


class ModelError(FileNotFoundError):
    """The saved model is missing or incomplete."""


def has_model(folder: Folder) -> bool:
    """Return whether a model has been saved in ``folder``."""
    return bool(VersionStore(folder).committed())


def get_latest_version(folder: Folder) -> int:
    """Return the latest committed model version in ``folder``."""
    if not (committed_versions := VersionStore(folder).committed()):
        raise ModelError(f"No model has been saved in {folder.path}.")
    return committed_versions[-1]


def save_model(
    model: SurvivalForest, folder: Folder, *artifact_writers: Callable[[Folder], object]
) -> list:
    """Save ``model`` as the next version in ``folder``, superseding earlier versions.

    Calls each of ``artifact_writers`` with the new version's folder to save related artifacts, and
    returns their results. The version is committed only after all writes succeed, so a failure
    leaves the previous version active. Jobs scoring with the previous version are unaffected.
    """
    spark = folder.spark
    versions = VersionStore(folder)
    manifest = {}

    def save_table(name: str, df: DataFrame, target: Folder) -> DataFrame:
        stored_df = target.write_table(name, df)
        manifest[name] = {
            "files": len((target / name).names()),
            "schema": stored_df.schema.toDDL(),
        }
        return stored_df

    def save_trees(target: Folder) -> None:
        save_table("leaf_curves", model.leaf_curves, target)
        risks = model.leaf_risks()
        nodes = model.nodes().append_column(
            "risk", pa.array(risks[model.trees.is_node])
        )
        save_table("nodes", spark.createDataFrame(nodes), target)

    tables = dict(
        scaler=model.scaler.to_frame(spark), timeline=model.timeline, rows=model.rows
    )
    writers = [
        *artifact_writers,
        save_trees,
        *(partial(save_table, *item) for item in tables.items()),
    ]
    with versions.attempt(versions.next_number()) as (version_folder, metadata):
        results = run_concurrently(
            spark, *(partial(write, version_folder) for write in writers)
        )
        metadata.update(
            settings=asdict(model.settings), n_rows=model.n_rows, parts=manifest
        )
    return results[: len(artifact_writers)]


def load_model(folder: Folder, version: int | None = None) -> SurvivalForest:
    """Load the given model ``version`` from ``folder``, defaulting to the latest."""
    spark = folder.spark
    versions = VersionStore(folder)
    resolved_version = get_latest_version(folder) if version is None else version
    metadata = versions.note(resolved_version)
    source = versions.folder(resolved_version)
    tables = {}
    for name, table_info in metadata["parts"].items():
        if len((source / name).names()) != table_info["files"]:
            raise ModelError(
                f"The model in {source.path} lacks files of its part {name!r}."
            )
        tables[name] = spark.read.schema(table_info["schema"]).parquet(
            (source / name).path
        )

    settings = ForestSettings(**metadata["settings"])
    scaler, nodes = run_concurrently(
        spark,
        lambda: FeatureScaler.from_frame(tables["scaler"]),
        tables["nodes"].toArrow,
    )
    trees, risks = _trees_from_nodes(nodes, scaler, settings)
    return SurvivalForest(
        settings=settings,
        scaler=scaler,
        trees=trees,
        rows=tables["rows"],
        n_rows=metadata["n_rows"],
        timeline=tables["timeline"],
        curves=lambda: tables["leaf_curves"],
        leaf_risks=lambda: risks,
    )


def _trees_from_nodes(
    nodes: pa.Table, scaler: FeatureScaler, settings: ForestSettings
) -> tuple[Trees, np.ndarray]:
    trees = Trees.unsplit(settings.n_trees, settings.max_depth)
    splits = nodes.drop_null()
    tree, node, threshold = columns_to_numpy(splits, "tree", "node", "threshold")
    trees.feature[tree, node] = pc.index_in(
        splits["feature"], pa.array(scaler.features)
    ).to_numpy()
    trees.threshold[tree, node] = threshold
    risks = np.zeros(trees.feature.shape)
    tree, node, risk = columns_to_numpy(nodes, "tree", "node", "risk")
    risks[tree, node] = risk
    return trees, risks
