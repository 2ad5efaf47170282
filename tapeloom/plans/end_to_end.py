"""The end-to-end pipeline, from polled quotes to the gold summary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeloom.plans.gold import publish_gold
from tapeloom.plans.quotes import publish_quotes
from tapeloom.plans.silver import build_silver
from tapeloom.sources.bronze import BronzeTable
from tapeloom.sources.inputs import read_input
from tapeloom.sources.scratch import create_scratch_folder
from tapeloom.sources.serving import FolderTarget, ServingTarget
from tapeloom.sources.topics import FolderTopic
from tapeloom.streaming.ingest import BronzeSink
from tapeloom.streaming.runner import catch_up


def quotes_to_summary(
    polls: DataFrame, lake: str, target: ServingTarget | None = None
) -> DataFrame:
    """Publish ``polls``, stream them into bronze, build silver and publish gold, all under ``lake``.

    Every stage either skips completed work or overwrites its output, so an interrupted run is safe to retry.
    Polls are unordered, so deduplication ignores which micro-batch ingested a tick.
    """
    spark = polls.sparkSession
    topic = FolderTopic(f"{lake}/topic")
    bronze = BronzeTable(spark, f"{lake}/bronze")
    publish_quotes(polls, topic)
    catch_up(topic.stream(spark), BronzeSink(bronze), f"{lake}/bronze_progress")
    build_silver(bronze.read().withColumn("batch_id", lit(0)), f"{lake}/silver")
    return publish_gold(spark, f"{lake}/silver", target or FolderTarget(f"{lake}/gold"))


def quotes_to_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the polls in ``data_dir``, starting from empty scratch tables."""
    return quotes_to_summary(
        read_input(spark, data_dir, "quote_polls"), create_scratch_folder(spark, "lake")
    )
