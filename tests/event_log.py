"""Helpers for reading task metrics from the Spark event log."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import takewhile
from pathlib import Path

from pyspark.sql import SparkSession

_LABEL_PROPERTY = "test_label"
_TASK_END_PATTERN = re.compile(rb'{"Event":"SparkListenerTaskEnd","Stage ID":(\d+)')


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Label the Spark jobs that this thread and its child threads run inside the block."""
    spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, label)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, None)


def get_task_metrics(spark: SparkSession) -> dict[str, list[dict]]:
    """Return the metrics of all finished tasks, grouped by job label."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    log_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))
    return next(_poll_task_metrics(next(log_dir.glob("local-*"))))


@cache
def _poll_task_metrics(file: Path) -> Iterator[dict[str, list[dict]]]:
    """Yield the accumulated metrics on each poll, reading only newly appended log lines."""
    labels_by_stage = {}
    metrics_by_label = defaultdict(list)
    offset = 0
    while True:
        with file.open("rb") as log:
            log.seek(offset)
            for line in takewhile(lambda line: line.endswith(b"\n"), log):
                offset += len(line)
                if (
                    line.startswith(b'{"Event":"SparkListenerJobStart"')
                    and _LABEL_PROPERTY.encode() in line
                ):
                    job = json.loads(line)
                    labels_by_stage |= dict.fromkeys(
                        job["Stage IDs"], job["Properties"].get(_LABEL_PROPERTY)
                    )
                elif (task_end := _TASK_END_PATTERN.match(line)) and int(
                    task_end[1]
                ) in labels_by_stage:
                    if task_metrics := json.loads(line).get("Task Metrics"):
                        metrics_by_label[labels_by_stage[int(task_end[1])]].append(
                            task_metrics
                        )
        yield metrics_by_label
