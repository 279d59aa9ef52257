"""Volume forecasting and anomaly detection for feed deliveries. Both models use medians to be robust to outliers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.functions import keys
from feedwharf.functions.columns import typed_lit
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.plans.archive_checks import count_records_by_archive
from feedwharf.plans.feeds import join_objects_to_feeds
from feedwharf.plans.unpack import feed_archives
from feedwharf.scratch import materialize
from feedwharf.sources.archives import Archives
from feedwharf.sources.specs import Specs

MINUTES_PER_DAY = 1440

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Lower bounds on the standard deviation, so that a very regular feed is not held for a minor deviation.
MIN_RELATIVE_STDDEV = 0.1
MIN_ARRIVAL_STDDEV_MINUTES = 30

# A table is expected if it appears in at least USUAL_SHARE of a feed's archives, and rare if in at most RARE_SHARE.
USUAL_SHARE, RARE_SHARE = 0.6, 0.2


def compute_daily_volumes(
    listing: DataFrame, configs: DataFrame, start: date, end: date
) -> DataFrame:
    """Count distinct objects as ``volume`` for every ``source`` and ``day`` from ``start`` to ``end``, inclusive."""
    counts = (
        join_objects_to_feeds(listing.select("object_key").distinct(), configs)
        .filter(F.col("ingest_ds").between(f"{start:%Y%m%d}", f"{end:%Y%m%d}"))
        .groupBy("source", "ingest_ds")
        .agg(F.count("*").alias("volume"))
    )
    date_spine = configs.select(
        "source", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    date_spine = date_spine.withColumn("ingest_ds", keys.format_compact_date("day"))
    return join_sort_merge(date_spine, counts, ["source", "ingest_ds"], "left").fillna(
        0, "volume"
    )


def forecast_volumes(
    listing: DataFrame, configs: DataFrame, start: date, end: date, horizon_days: int
) -> DataFrame:
    """Fit on ``start`` to ``end`` and return each feed's predicted and actual volume for the next ``horizon_days``.

    A prediction is the feed's baseline level times a weekday seasonality factor. A short history has only one or two
    samples per feed and weekday, so the factors are estimated across all feeds, weighted by volume.
    """
    volumes = compute_daily_volumes(
        listing, configs, start, end + timedelta(days=horizon_days)
    )
    volumes = materialize(volumes.withColumn("weekday", F.weekday("day")))
    history = volumes.filter(F.col("day") <= end)

    factor = F.get(
        typed_lit(_compute_weekday_factors(history), "array<double>"), "weekday"
    )
    levels = history.groupBy("source").agg(
        F.median(F.try_divide("volume", factor)).alias("level")
    )
    predicted = F.coalesce(F.col("level") * factor, F.lit(0.0))
    return join_sort_merge(
        volumes.filter(F.col("day") > end), levels, ["source"]
    ).select(
        "source",
        "ingest_ds",
        F.col("volume").alias("actual_count"),
        predicted.alias("predicted_count"),
    )


def detect_delivery_anomalies(
    archives: Archives,
    configs: DataFrame,
    specs: Specs,
    threshold: float = 3.5,
    min_history: int = 4,
) -> DataFrame:
    """Compare each archive with its feed's baseline, and flag anomalies with ``hold`` and ``reasons``.

    The archives must have ``last_modified`` and ``archive_bytes``. ``score`` is the largest absolute robust z-score of
    size, arrival time or a table's record count, relative to the feed's median. Missing and unexpected tables are also
    flagged. A feed with fewer than ``min_history`` readable archives has no baseline yet. Its unreadable archives are
    held, and the rest are neither held nor passed: their ``hold`` is null, and the reason is ``not judged``.
    """
    metadata_columns = ["last_modified", "archive_bytes"]
    members = feed_archives(archives, configs).members(
        ["source", "delimiter", *metadata_columns]
    )
    deliveries = materialize(
        count_records_by_archive(members, specs, *metadata_columns)
    )
    metrics = _build_delivery_metrics(
        deliveries.filter(F.col("problem").isNull()), specs
    )
    baselines = materialize(
        _compute_baselines(metrics).filter(F.col("history") >= min_history)
    )

    is_missing = F.col("value").isNull()
    share = F.col("share_present")
    # A feed may rotate the tables it sends, so a rare table is unexpected only if there are more tables than usual.
    has_extra_tables = F.col("table_count") > F.col("usual_table_count")
    reason = (
        F.when(
            is_missing & (share >= USUAL_SHARE), F.concat(F.lit("missing "), "measure")
        )
        .when(
            ~is_missing & (share <= RARE_SHARE) & has_extra_tables,
            F.concat(F.lit("unexpected "), "measure"),
        )
        .when(F.col("departure") > threshold, F.concat(F.lit("unusual "), "measure"))
    )
    # The collected list of reasons is bounded: an archive has one metric per known table, plus size and arrival time.
    scores = (
        join_lookup(metrics, baselines, ["source", "measure"])
        .withColumn("departure", _robust_z_score())
        .groupBy("source", "archive_key")
        .agg(
            F.max("departure").alias("score"),
            F.array_join(F.sort_array(F.collect_list(reason)), ", ").alias("found"),
        )
    )
    reasons = F.when(F.col("problem").isNotNull(), "unreadable").otherwise(
        F.nullif("found", F.lit(""))
    )
    is_evaluated = F.coalesce("problem", "found").isNotNull()
    return join_sort_merge(
        deliveries, scores, ["source", "archive_key"], "left"
    ).select(
        "source",
        "archive_key",
        keys.ingest_ds("archive_key").alias("ingest_ds"),
        keys.ingest_ts("archive_key").alias("ingest_ts"),
        F.when(is_evaluated, reasons.isNotNull()).alias("hold"),
        "score",
        F.when(is_evaluated, reasons).otherwise("not judged").alias("reasons"),
    )


def _compute_weekday_factors(volumes: DataFrame) -> list[float]:
    """Return each weekday's ratio of volume to feed mean, Monday first. Zero-volume days are excluded as outages."""
    mean = F.avg("volume").over(Window.partitionBy("source"))
    # Decimal sums do not depend on row order, which keeps the factors deterministic.
    delivered = volumes.filter(F.col("volume") > 0).withColumn(
        "mean", mean.cast("decimal(24, 6)")
    )
    factors = dict(
        delivered.groupBy("weekday")
        .agg((F.sum("volume") / F.sum("mean")).cast("double"))
        .collect()
    )
    return [factors.get(weekday, 0.0) for weekday in range(7)]


def _build_delivery_metrics(deliveries: DataFrame, specs: Specs) -> DataFrame:
    """Unpivot archive size, arrival minute and record counts to ``measure`` and ``value`` (null for a missing table)."""

    def build_metric(name: Column, value: Column) -> Column:
        return F.struct(name.alias("measure"), value.cast("double").alias("value"))

    archive_metrics = F.array(
        build_metric(F.lit("size"), F.col("archive_bytes")),
        build_metric(
            F.lit("arrival"), F.hour("last_modified") * 60 + F.minute("last_modified")
        ),
    )
    table_metrics = F.transform(
        typed_lit(list(specs), "array<string>"),
        lambda table: build_metric(
            F.concat(F.lit("records of "), table), F.try_element_at("counts", table)
        ),
    )
    by_table = deliveries.withColumns(
        {"table_count": F.size("counts"), "counts": F.map_from_entries("counts")}
    )
    return by_table.select(
        "source",
        "archive_key",
        "table_count",
        F.inline(F.concat(archive_metrics, table_metrics)),
    )


def _compute_baselines(metrics: DataFrame) -> DataFrame:
    """Compute baseline statistics per feed and metric. The quartiles are approximated with mergeable sketches."""
    value, noon = F.col("value"), MINUTES_PER_DAY // 2
    # Arrival times wrap at midnight, so a feed that delivers around then looks regular only if the day starts at noon.
    from_noon = F.when(
        _is_arrival_metric(), F.pmod(value - noon, F.lit(MINUTES_PER_DAY)) + noon
    )
    unshifted, shifted = (
        F.percentile_approx(column, [0.25, 0.5, 0.75]) for column in (value, from_noon)
    )
    return metrics.groupBy("source", "measure").agg(
        F.count("*").alias("history"),
        (F.count(value) / F.count("*")).alias("share_present"),
        F.when(shifted[2] - shifted[0] < unshifted[2] - unshifted[0], shifted)
        .otherwise(unshifted)
        .alias("quartiles"),
        F.percentile_approx("table_count", 0.75).alias("usual_table_count"),
    )


def _robust_z_score() -> Column:
    """Return a value's absolute deviation from the median, in standard deviations estimated from the IQR."""
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    distance = F.abs(F.col("value") - median)
    circular_distance = F.least(
        distance % MINUTES_PER_DAY, MINUTES_PER_DAY - distance % MINUTES_PER_DAY
    )
    min_stddev = F.when(_is_arrival_metric(), MIN_ARRIVAL_STDDEV_MINUTES).otherwise(
        MIN_RELATIVE_STDDEV * median
    )
    stddev = F.greatest((q3 - q1) / IQR_PER_STDDEV, min_stddev, F.lit(1))
    return F.when(_is_arrival_metric(), circular_distance).otherwise(distance) / stddev


def _is_arrival_metric() -> Column:
    return F.col("measure") == "arrival"
