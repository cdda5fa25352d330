"""Reader for the request files landed by the web tier: JSON Lines with base64-encoded payloads.

POS terminals send their data in headers, and those requests land in ``header/``. Portal requests
are form posts, which have a void reason but no payload overflow, and land in ``form/``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from voucherflow.functions.common import first_matching_label, strip
from voucherflow.sources.files import Location
from voucherflow.sources.schemas import SCHEMAS, TEXT

REQUEST_STYLES = ("header", "form")

_REQUIRED_FIELDS = ("request_id", "received_at", "channel", "endpoint", "method")
_LINE_SCHEMA = StructType([*SCHEMAS["requests"], StructField("unparsed", TEXT)])


def stream_request_lines(
    spark: SparkSession,
    landing_dir: str,
    reader_factory: Callable[[], DataStreamReader],
) -> DataFrame:
    """Stream parsed requests of both styles, adding style, file, line and problem columns.

    ``problem`` is null for valid lines. Malformed lines never fail the read.
    """
    if not any(
        Location(spark, f"{landing_dir}/{style}").exists() for style in REQUEST_STYLES
    ):
        raise FileNotFoundError(
            f"{landing_dir} has none of the folders {', '.join(REQUEST_STYLES)}"
        )
    # Use a glob pattern so that a style's directory need not exist until its first file lands.
    streams = [
        reader_factory()
        .text(f"{landing_dir}/{{{style}}}", recursiveFileLookup=True)
        .selectExpr(
            f"'{style}' AS style", "_metadata.file_path AS file", "value AS line"
        )
        for style in REQUEST_STYLES
    ]
    request = F.from_json(
        "line", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    validation_error = first_matching_label(
        {
            "unparsable": "unparsed IS NOT NULL",
            "incomplete": " OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS),
        }
    )
    return (
        reduce(DataFrame.unionByName, streams)
        .filter(strip("line") != "")
        .withColumn("request", request)
        .select("request.*", "style", "file", "line")
        .withColumn("problem", validation_error)
        .drop("unparsed")
    )
