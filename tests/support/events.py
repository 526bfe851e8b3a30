"""Capture a Spark event log during a test to inspect the executed plans and task metrics."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    """Reader for the Spark events logged so far."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self._spark, self._folder = spark, folder

    def plans(self, description: str) -> list[str]:
        """Return the physical plan of each execution with this job description, writes included."""
        start_events = self._events("SQLExecutionStart", json.dumps(description))
        return [event["physicalPlanDescription"] for event in start_events]

    def task_metrics(self) -> list[dict]:
        """Return the metrics of each finished task, with its `Stage ID`."""
        events = [
            event
            for event in self._events("SparkListenerTaskEnd")
            if "Task Metrics" in event
        ]
        return [
            {**event["Task Metrics"], "Stage ID": event["Stage ID"]} for event in events
        ]

    def rows_moved(self) -> int:
        """Return the total number of rows read from and written to files."""
        return sum(
            task["Input Metrics"]["Records Read"]
            + task["Output Metrics"]["Records Written"]
            for task in self.task_metrics()
        )

    def rows_shuffled(self) -> int:
        """Return the total number of shuffle records written."""
        shuffle_metrics = (
            task["Shuffle Write Metrics"] for task in self.task_metrics()
        )
        return sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)

    def most_rows_joined(self) -> int:
        """Return the largest output row count of any single join."""
        nodes = [
            event["sparkPlanInfo"]
            for event in self._events("SQL")
            if "sparkPlanInfo" in event
        ]
        join_row_counts = {}
        while nodes:
            node = nodes.pop()
            nodes += node["children"]
            if "Join" in node["nodeName"]:
                row_metrics = (
                    m for m in node["metrics"] if m["name"] == "number of output rows"
                )
                join_row_counts.update(
                    {metric["accumulatorId"]: 0 for metric in row_metrics}
                )
        for event in self._events("SparkListenerTaskEnd"):
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in join_row_counts:
                    join_row_counts[accumulator["ID"]] += int(accumulator["Update"])
        return max(join_row_counts.values())

    def _events(self, *substrings: str) -> list[dict]:
        self._spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with next(self._folder.glob("events*")).open() as log:
            lines = (line for line in log if line.endswith("\n"))
            return [
                json.loads(line)
                for line in lines
                if all(s in line[:400] for s in substrings)
            ]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Log the application's events to a new directory while the context is active."""
    folder.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(120_000)
    spark_context.addSparkListener(listener)
    try:
        yield EventLog(spark, folder)
    finally:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
