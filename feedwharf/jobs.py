"""Job entry points for a deployment, bound to its storage paths. Called by schedulers and the CLI."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwharf.deployment import Deployment
from feedwharf.errors import ConfigurationError
from feedwharf.plans import (
    archive_checks,
    file_checks,
    listing_checks,
    recovery,
    run_checks,
    table_checks,
)
from feedwharf.plans.daily import (
    commit_run,
    run_load_step,
    run_daily,
    run_daily_skipping_bad_archives,
    run_unpack_step,
)
from feedwharf.plans.expectations import detect_delivery_anomalies
from feedwharf.plans.feeds import FEED_FOLDER_COLUMNS, resolve_feeds
from feedwharf.plans.listing import get_day_windows, run_listing
from feedwharf.plans.load import get_routed_files
from feedwharf.plans.marks import update_settings, rewind_watermarks, start_run
from feedwharf.plans.migration import migrate_tables
from feedwharf.plans.publishing import validate_and_publish
from feedwharf.plans.unpack import stored_archives
from feedwharf.run import Lake, Run
from feedwharf.scratch import materialize
from feedwharf.sources.archives import Archives
from feedwharf.sources.exclusions import get_all_exclusions
from feedwharf.sources.manifests import (
    MEMBERS_KIND,
    get_manifest_keys,
    read_manifest_files,
)
from feedwharf.sources.raw_store import RawFolder
from feedwharf.sources.reader_options import with_reader_options
from feedwharf.sources.staging import StagedFolder
from feedwharf.sources.state import StateStore
from feedwharf.sources.target_tables import TargetTables
from feedwharf.streaming.ingest import ArchiveStream
from feedwharf.streaming.runner import read_archive_stream


@dataclass
class Jobs:
    """Each method runs one job and returns its report as a DataFrame.

    ``daily`` runs the full pipeline. ``list``, ``unpack``, ``load``, ``register`` and ``commit`` are its steps, for
    schedulers that run them separately under one run id; they share state through manifests and reports. ``headers``
    and ``casts`` validate a run's files between ``unpack`` and ``load``.
    """

    spark: SparkSession
    deployment: Deployment
    run: Run
    test_mode: bool = False

    def daily(self, skip_gaps: bool = False, exclude: bool = False) -> DataFrame:
        """List, unpack and load new archives, register the tables and advance the watermarks."""
        deployment_args = (
            self._configs,
            self.deployment.specs,
            self._raw,
            self.lake,
            self.deployment.database,
        )
        return run_daily(
            *deployment_args,
            self.run,
            skip_gaps=skip_gaps,
            exclude=exclude,
            reader_options=self._options,
        )

    def unblock(self) -> DataFrame:
        """Run the daily pipeline, add failing archives to their feed's exclude list, and retry that feed."""
        self._require_live("change exclude lists")
        deployment_args = (
            self._configs,
            self.deployment.specs,
            self._raw,
            self.lake,
            self.deployment.database,
        )
        return run_daily_skipping_bad_archives(
            *deployment_args, self.run, reader_options=self._options
        )

    def list(self, skip_gaps: bool = False, exclude: bool = False) -> DataFrame:
        """Select each feed's new objects and write the listing manifests."""
        feeds = (
            self._feeds()
            if self.test_mode
            else start_run(self._configs, self._state, self.run)
        )
        exclusions = get_all_exclusions(feeds, self.lake) if exclude else None
        return run_listing(
            feeds, self._raw, self.lake, self.run, skip_gaps, exclusions
        ).summary

    def unpack(self) -> DataFrame:
        """Extract the members of this run's listed archives to staging."""
        specs = self.deployment.specs
        staged = run_unpack_step(
            self._feeds(),
            self._manifests(),
            specs,
            self._raw,
            self.lake,
            self.run,
            self._options,
        )
        return staged.select("source", "staged_key", "archive_key", "size_bytes")

    def headers(self) -> DataFrame:
        """Compare the headers of this run's staged files with their tables' source columns."""
        return file_checks.detect_header_drift(
            self._staged_blocks(), self.deployment.specs
        )

    def casts(self) -> DataFrame:
        """Count the values in this run's staged files that would fail to cast and be loaded as null."""
        return file_checks.count_cast_failures(
            self._staged_blocks(), self.deployment.specs
        )

    def load(self) -> DataFrame:
        """Overwrite table partitions with this run's staged files."""
        return run_load_step(self.tables, self.lake, self.run, self._options)

    def publish(self) -> DataFrame:
        """Load this run's staged files with write-audit-publish, overwriting only partitions that pass validation."""
        files = with_reader_options(self._staged_files(), self._options)
        return validate_and_publish(
            files, self._staging, self.tables, self.lake, self.run
        )

    def migrate(self) -> DataFrame:
        """Rewrite the stored tables whose target schema has changed, and register the new columns in the catalog."""
        self._require_live("migrate tables")
        return migrate_tables(
            self.tables, self.deployment.database, self.lake, self.run
        )

    def register(self) -> DataFrame:
        """Register the stored tables and their partitions in the catalog."""
        self._require_live("register tables")
        return table_checks.summarize_catalog_partitions(
            self.spark, self.tables.register(self.deployment.database)
        )

    def commit(self) -> DataFrame:
        """Advance the watermarks of the feeds that this run has fully unpacked and loaded."""
        self._require_live("move marks")
        return commit_run(self._feeds(), self._manifests(), self.lake, self.run)

    def set(self, source: str, changes: Mapping[str, str]) -> DataFrame:
        """Update a feed's stored settings or its watermark."""
        source_filter = F.col("source") == source
        feed = self._feeds().filter(source_filter)
        if feed.isEmpty():
            raise ConfigurationError(f"The deployment has no feed {source}")
        self._require_live("change settings")
        update_settings(feed, changes, self._state, self.run)
        output_columns = [
            "source",
            "active",
            "pattern",
            "mark_ds",
            "mark_ts",
            "max_days",
            "max_objects",
        ]
        return self._feeds().filter(source_filter).select(output_columns)

    def rewind(self) -> DataFrame:
        """Rewind each feed's watermark to before the first object that no run has listed."""
        self._require_live("move marks")
        feeds = self._feeds()
        date_range = (
            F.col("default_ds").alias("first_day"),
            F.col("mark_ds").alias("last_day"),
        )
        listing = materialize(
            self._raw.listing(feeds.select(*FEED_FOLDER_COLUMNS, *date_range))
        )
        missed = run_checks.never_listed(
            listing, feeds, read_manifest_files(self.spark, self.lake.manifests)
        )
        return rewind_watermarks(feeds, missed, self._state, self.run)

    def stream(self) -> DataFrame:
        """Load the archives that arrived since the stream last ran, as an alternative to the daily run."""
        job = ArchiveStream(
            self._feeds(), self.deployment.specs, self.lake, self.run, self._options
        )
        job.consume(read_archive_stream(self.spark, self.deployment.raw))
        if not self.test_mode:
            job.tables.register(self.deployment.database)
        return job.loaded.read()

    def backlog(self) -> DataFrame:
        """Report each feed's backlog and whether the feed is stalled."""
        feeds = self._feeds()
        listing = self._raw.listing(get_day_windows(feeds, self.run, until_today=True))
        return listing_checks.summarize_backlog(listing, feeds, self.run)

    def runs(self) -> DataFrame:
        """Report each feed's run history and whether each run's watermark was committed."""
        return run_checks.run_history(
            read_manifest_files(self.spark, self.lake.manifests), self._feeds()
        )

    def audit(self) -> DataFrame:
        """Check that every archive in the raw store can be unpacked, and count its members."""
        return archive_checks.audit_archives(self._archives(), self.deployment.specs)

    def unusual(self) -> DataFrame:
        """Flag archives that are anomalous compared with their feed's delivery history."""
        return detect_delivery_anomalies(
            self._archives(), self._configs, self.deployment.specs
        )

    def freshness(self) -> DataFrame:
        """Report the age of each stored partition."""
        return table_checks.compute_freshness(self.tables, self.run)

    def backfill(self) -> DataFrame:
        """Rebuild dated history tables from every archive in the raw store."""
        specs = self.deployment.specs
        history = recovery.backfill(
            self._archives(), self._configs, specs, self.lake, self.run, self._options
        )
        return history.totals("source", "business_date", "archive_key")

    def restore(self, table: str, as_of: datetime) -> DataFrame:
        """Rebuild a point-in-time copy of a table from its deliveries, alongside the live table."""
        if table.lower() not in self.deployment.specs:
            raise ConfigurationError(f"The deployment has no table {table}")
        spec = self.deployment.specs[table.lower()]
        return recovery.restore(
            self._archives(),
            self._configs,
            spec,
            as_of,
            self.lake,
            self.run,
            self._options,
        )

    @property
    def lake(self) -> Lake:
        return Lake(self.deployment.lake, self.test_mode)

    @property
    def tables(self) -> TargetTables:
        return TargetTables(self.spark, self.lake.tables, self.deployment.specs)

    @cached_property
    def _configs(self) -> DataFrame:
        return self.deployment.feed_configs(self.spark)

    @cached_property
    def _options(self) -> DataFrame | None:
        return self.deployment.options_by_source(self.spark)

    @property
    def _raw(self) -> RawFolder:
        return RawFolder(self.deployment.raw)

    @property
    def _staging(self) -> StagedFolder:
        return StagedFolder(self.lake.staging_root)

    @property
    def _state(self) -> StateStore:
        return StateStore(self.spark, self.lake.state)

    def _feeds(self) -> DataFrame:
        return resolve_feeds(self._configs, self._state.records())

    def _manifests(self) -> DataFrame:
        return read_manifest_files(self.spark, self.lake.manifests, self.run.run_id)

    def _staged_files(self) -> DataFrame:
        files = get_manifest_keys(self._manifests(), MEMBERS_KIND).select("object_key")
        return get_routed_files(files, self._configs, self.deployment.specs)

    def _staged_blocks(self) -> DataFrame:
        return self._staging.blocks(
            with_reader_options(self._staged_files(), self._options)
        )

    def _archives(self) -> Archives:
        return stored_archives(self._raw, self._configs)

    def _require_live(self, action: str) -> None:
        if self.test_mode:
            raise ConfigurationError(f"A test run does not {action}")
