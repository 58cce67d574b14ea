import datetime as dt

from pyspark.sql import functions as F

from skyfold.operators.records import accepted_readings
from skyfold.operators.stats import latest_and_average
from skyfold.sources.kafka import KAFKA_SOURCE_SCHEMA, from_kafka, to_kafka
from skyfold.spec import MetricSpec


def test_kafka_rows_feed_the_fold(spark):
    # Made-up Kafka rows: two partitions of topic temperature, one copy, one rejected payload.
    t = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [
        (b"st-1", b'{"temperature": 10}', "temperature", 0, 0, t, 1),
        (b"st-1", b'{"temperature": 20}', "temperature", 0, 1, t + dt.timedelta(seconds=1), 1),
        (b"st-1", b'{"temperature": 20}', "temperature", 0, 1, t + dt.timedelta(seconds=1), 1),
        (b"st-2", b'{"temperature": "x"}', "temperature", 1, 0, t + dt.timedelta(seconds=2), 1),
        (None, b'{"humidity": 5}', "humidity", 0, 0, t, 1),
    ]
    raw = spark.createDataFrame(rows, KAFKA_SOURCE_SCHEMA)
    records = from_kafka(raw)
    assert records.where("log_partition = 0 AND log_offset = 1").first().appended_at == dt.datetime(2026, 3, 1, 12, 0, 1)
    specs = [MetricSpec("temperature", "temperature", "temperature", "walking-average-temp", "temperature")]
    stats = latest_and_average(accepted_readings(records, specs)).collect()
    assert [(r.metric, r["count"], r["sum"], r.latest_value) for r in stats] == [("temperature", 2, 30.0, 20.0)]
    out = to_kafka(spark.createDataFrame([("walking-average-temp", "count_and_sum", bytearray(b"{}"))],
                                         "topic string, key string, payload binary"))
    assert out.columns == ["topic", "key", "value"] and out.schema["key"].dataType.simpleString() == "binary"
    assert out.select(F.col("key").cast("string")).first()[0] == "count_and_sum"
