"""Jobs that run the application's feeds concurrently on a data folder and return their output."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import MILLISECOND
from kerbflow.sources.tables import LANES, lane_table
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.streaming.feeds import views
from kerbflow.streaming.feeds.app import OccupancyApp
from kerbflow.streaming.feeds.config import CLUSTERS, FEED_ROUTES, parse_arguments

# Lanes with five and ten times the live lane's message rate, and their trigger intervals.
FAST_LANES = (2, 3)
FAST_TRIGGERS = ("12 seconds", "6 seconds")


def event_time_total_feeds(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    fast_triggers: tuple[str, str] = FAST_TRIGGERS,
) -> DataFrame:
    """Publish the final totals per event time for lanes 2 and 3, as two independent feeds."""
    run = StreamRun(spark, data_dir, "event_time_total_feeds", deployment)
    app = build_app(run, fast_triggers)
    fast_feeds = app.feeds(FAST_LANES)
    app.run(fast_feeds)
    published_dfs = [
        app.published(feed).select(F.lit(feed.lane).alias("lane"), "key", "value")
        for feed in fast_feeds
    ]
    return reduce(DataFrame.unionByName, published_dfs)


def occupancy_app(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    fast_triggers: tuple[str, str] = FAST_TRIGGERS,
) -> DataFrame:
    """Run the full application and return the total from each record of its five feeds."""
    run = StreamRun(spark, data_dir, "occupancy_app", deployment)
    app = build_app(run, fast_triggers, run.zone_file())
    app.run()
    published_dfs = [
        app.published(feed).withColumn("feed", F.lit(feed.name)) for feed in app.feeds()
    ]
    return reduce(DataFrame.unionByName, published_dfs).select(
        "feed", "key", "total_time", views.parse_published_total().alias("total")
    )


def broker_topic_delivery(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment = TRIAL_DEPLOYMENT,
    clusters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the full application and return the records published to each topic on both clusters.

    ``clusters`` maps "local" and "analytics" to ``kafka://host:port`` addresses. An omitted
    cluster falls back to a folder with one subfolder per topic, so routing can be tested
    without a broker.
    """
    run = StreamRun(spark, data_dir, "broker_topic_delivery", deployment)
    app = build_app(run, FAST_TRIGGERS, run.zone_file(), clusters)
    app.run()
    published_dfs = [
        app.published(feed).select(*map(F.lit, FEED_ROUTES[feed.name]), "key", "value")
        for feed in app.feeds()
    ]
    return reduce(DataFrame.union, published_dfs).toDF(
        "cluster", "topic", "key", "value"
    )


def build_app(
    run: StreamRun,
    fast_triggers: tuple[str, str] = FAST_TRIGGERS,
    zone_file: str | None = None,
    clusters: Mapping[str, str] | None = None,
) -> OccupancyApp:
    """Build the application from command-line arguments derived from the run's deployment.

    Without a ``zone_file``, it is configured for the fast lanes only and does not read lane 1.
    """
    deployment = run.deployment
    clusters = {
        **{name: f"{run.folder}/{name}" for name in CLUSTERS},
        **(clusters or {}),
    }
    options = {
        **{f"lane{lane}": run.address(lane_table(lane)) for lane in LANES},
        **{f"{name}-cluster": address for name, address in clusters.items()},
        "zone-file": zone_file,
        "checkpoint-root": run.checkpoint,
        "start": deployment.start,
        "batch-cap": deployment.batch_cap,
        "clock": zone_file and run.clock(),
        "lateness-ms": deployment.lateness // MILLISECOND,
    }
    option_args = [
        f"--{name}={value}" for name, value in options.items() if value is not None
    ]
    trigger_arg = (
        f"--lane1-trigger={deployment.trigger}" if deployment.trigger else "--catch-up"
    )
    return OccupancyApp(
        run.spark, parse_arguments([*fast_triggers, trigger_arg, *option_args])
    )
