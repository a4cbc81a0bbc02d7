import json
import os
from collections import Counter

import pytest
from snapfeed.sinks.bus import FolderProducer
from snapfeed.streaming import feed as SF
from snapfeed.streaming import publish as SP
from snapfeed.streaming import send as SS
from tests.feed_samples import SCHEMA, messages


def _drop_files(spark, src, rows, n_files):
    """Write the rows as n_files separate parquet folders under src, in an odd order."""
    chunks = [rows[i::n_files] for i in range(n_files)]
    for i, chunk in enumerate(reversed(chunks)):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{src}/drop-{i}")


def _stream(spark, src):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")


def test_dedupe_stream_survives_restart(spark, tmp_dir):
    src, rows = f"{tmp_dir}/src", messages()
    _drop_files(spark, src, rows[:9], 2)
    SF.start_dedupe(_stream(spark, src), f"{tmp_dir}/sink", f"{tmp_dir}/ck").awaitTermination()
    _drop_files(spark, f"{src}/later", rows[9:] + rows[:3], 2)  # repeats arrive after a restart
    SF.start_dedupe(spark.readStream.schema(SCHEMA).parquet(f"{src}/*/*"), f"{tmp_dir}/sink2",
                    f"{tmp_dir}/ck2").awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/sink2")
    assert got.count() == 14
    first = spark.read.parquet(f"{tmp_dir}/sink").count()
    assert first == len({(r[1], r[0]) for r in rows[:9]})


def test_window_counts_count_late_events(spark, tmp_dir):
    src, rows = f"{tmp_dir}/src", messages()
    _drop_files(spark, src, rows, 3)
    SF.start_window_counts(_stream(spark, src), f"{tmp_dir}/w", f"{tmp_dir}/ck-w").awaitTermination()
    got = Counter({r["op"]: r["events"] for r in SF.read_window_counts(spark, f"{tmp_dir}/w").collect()})
    assert got == Counter({"c": 2, "u": 4, "d": 1})


def test_publish_stream_exactly_once(spark, tmp_dir):
    events = f"{tmp_dir}/events"
    for t in range(3):
        spark.createDataFrame([(json.dumps({"t": t, "i": i}),) for i in range(4)], "value string") \
            .coalesce(1).write.text(f"{events}/table{t}")
    q = SP.start_publish(spark, events, f"{tmp_dir}/sink", f"{tmp_dir}/ck", max_files_per_trigger=1,
                         available_now=False)
    q.processAllAvailable()
    q.stop()
    SP.start_publish(spark, events, f"{tmp_dir}/sink", f"{tmp_dir}/ck").awaitTermination()
    lines = [json.loads(r["value"]) for r in SP.read_published(spark, f"{tmp_dir}/sink").collect()]
    assert sorted((d["t"], d["i"]) for d in lines) == [(t, i) for t in range(3) for i in range(4)]


class Refusing(FolderProducer):
    """A made-up bus that refuses batches with a certain text until a file appears."""

    def send(self, batch):
        if any(b"refuse-me" in body for body in batch) and not os.path.exists(f"{self.folder}.open"):
            raise OSError("refused")
        super().send(batch)


def test_sending_resumes_with_unconfirmed_messages(spark, tmp_dir):
    def event(table, note):  # made up for the test
        return json.dumps({"payload": {"before": None, "after": {"note": note}, "op": "c",
                                       "source": {"schema": "s", "table": table}}})

    def send():
        SS.start_sending(spark, f"{tmp_dir}/events", f"{tmp_dir}/report", f"{tmp_dir}/checkpoint",
                         lambda: Refusing(f"{tmp_dir}/bus"), max_batch_bytes=400, max_batch_messages=2, retries=1,
                         backoff_seconds=0.0).awaitTermination()

    def sent():
        return Counter(r["value"] for r in spark.read.text(f"{tmp_dir}/bus").collect())

    def report():
        return {r["table_name"]: (r["events"], r["delivered"]) for r in SS.delivery_report(spark, f"{tmp_dir}/report").collect()}

    good = [event("good", "same")] * 6 + [event("good", str(i)) for i in range(4)]
    refused = [event("poor", "refuse-me")] * 2
    for table, lines in (("good", good), ("poor", refused), ("large", [event("large", "x" * 500), event("large", "small")])):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{tmp_dir}/events/s.{table}")
    with pytest.raises(Exception, match="refused"):
        send()
    first = report()
    assert first["poor"] == (2, 0) and sum(sent().values()) == first["good"][1] + first["large"][1]
    open(f"{tmp_dir}/bus.open", "w").close()
    send()
    assert report() == {"good": (10, 10), "poor": (2, 2), "large": (2, 1)}
    expected = Counter(good + refused + [event("large", "small")])
    assert sent() == expected  # nothing confirmed was sent twice
    send()
    report()
    assert sent() == expected
