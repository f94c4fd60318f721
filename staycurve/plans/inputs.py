"""Input tables for jobs, each read or built at most once per run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.functions.times import moment
from staycurve.operators.accounts import (
    account_features,
    accounts_as_of,
    customers,
    lifetime_us,
)
from staycurve.operators.activity import activity_anchors
from staycurve.operators.features import build_feature_table
from staycurve.operators.labels import to_labelled_subjects
from staycurve.runtime import (
    run_concurrently,
    materialize,
    repartition_to_cores,
    create_local_frame,
)
from staycurve.schemas import FEATURES, KEY, SOURCE_SCHEMAS, to_ddl
from staycurve.settings import AS_OF
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import load_model
from staycurve.sources.scoring_lines import parse_lines, read_lines
from staycurve.sources.tables import read_source


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded source and derived tables for a given ``location`` and ``as_of`` time.

    ``ignored_ids`` overrides the source ignore list. ``files`` is a path to CSV files to read
    instead of the source scoring lines.
    """

    spark: SparkSession
    location: str
    as_of: datetime = AS_OF
    ignored_ids: Sequence[int] | None = None
    files: str | None = None

    def open(self, *table_names: str) -> list[DataFrame]:
        """Load the named tables concurrently, since each requires a file listing."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in table_names)
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        """One row per account."""
        return read_source(self.spark, self.location, "restaurants")

    @cached_property
    def users(self) -> DataFrame:
        """One row per staff user."""
        return read_source(self.spark, self.location, "restaurant_users")

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per table session (a restaurant tab)."""
        return read_source(self.spark, self.location, "table_sessions")

    @cached_property
    def bills(self) -> DataFrame:
        """One row per payer's share of a session's bill."""
        return read_source(self.spark, self.location, "individual_bills")

    @cached_property
    def ignored(self) -> DataFrame:
        """Restaurant ids to exclude."""
        if self.ignored_ids is None:
            return read_source(self.spark, self.location, "ignored_restaurants")
        return create_local_frame(
            self.spark,
            zip(self.ignored_ids),
            to_ddl(SOURCE_SCHEMAS["ignored_restaurants"]),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Parsed scoring input lines with their validation results."""
        if self.files is not None:
            return parse_lines(read_lines(self.spark, self.files))
        raw_lines = read_source(self.spark, self.location, "scoring_lines")
        return parse_lines(repartition_to_cores(raw_lines, "line_id"))

    @cached_property
    def accounts(self) -> DataFrame:
        """Account features for all restaurants."""
        return account_features(self.restaurants, self.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        """Accounts that have at least one user and are not on the ignore list."""
        return customers(*self.open("accounts", "users", "ignored"))

    @cached_property
    def subjects(self) -> DataFrame:
        """Customers with a valid lifetime. Does not read the sessions table."""
        return to_labelled_subjects(self.customers, lifetime_us(self.as_of))

    @cached_property
    def anchors(self) -> DataFrame:
        """Latest session time per restaurant id, checkpointed."""
        return materialize(activity_anchors(self.sessions))

    def build_features(self) -> DataFrame:
        """Build the feature table without checkpointing it, for jobs that read it once."""
        sources = self.open("restaurants", "users", "sessions", "ignored")
        return build_feature_table(*sources, self.as_of)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, checkpointed to avoid rescanning sessions on later passes."""
        return materialize(self.build_features())

    @cached_property
    def training_rows(self) -> DataFrame:
        """Feature rows with a valid label, converted to survival subjects."""
        return to_labelled_subjects(
            self.features.drop("fantasy_name", "created_at", "deleted_at")
        )

    def model(self, model_dir: str | None, forest: ForestSettings) -> SurvivalForest:
        """Load the model from ``model_dir`` if given, or fit a forest on all training rows."""
        if model_dir is not None:
            return load_model(Folder(self.spark, model_dir))
        return SurvivalForest.fit(self.training_rows, settings=forest)

    def past_subjects(self, cutoff: datetime) -> DataFrame:
        """Build and checkpoint the labelled feature rows as of ``cutoff``."""
        features = build_feature_table(
            accounts_as_of(self.restaurants, cutoff),
            self.users,
            self.sessions.filter(col("created_at") <= moment(cutoff)),
            self.ignored,
            cutoff,
        )
        return materialize(
            to_labelled_subjects(features).select(KEY, "time_us", "event", *FEATURES)
        )
