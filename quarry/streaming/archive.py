"""An archive of all messages of the scoring topic, by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.streaming.sources import apply_trigger, drop_redeliveries


def start_topic_archive(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        redelivery_horizon: str | None = None):
    """Append each message once to a Parquet table with a folder for each day of ``msg_ts``.

    Key and value stay text as they were sent, whatever they hold; NULL and empty text stay apart.  ``msg_id``
    tells redeliveries (see :func:`drop_redeliveries`).  The file sink's log makes a restart on the same
    checkpoint neither repeat nor lose a message.
    """
    once = drop_redeliveries(messages, "msg_id", redelivery_horizon).withColumn("msg_date", F.to_date("msg_ts"))
    writer = (once.writeStream.outputMode("append").format("parquet").partitionBy("msg_date")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()
