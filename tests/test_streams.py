"""Streaming jobs: final state against reference SQL, and restarts against the same checkpoint."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from donorlens.plans import streams
from donorlens.streaming import feed as S
from tests.helpers import assert_same_rows, duck

CASES = [
    (streams.stream_dedup_deliveries, streams.STREAM_DEDUP_DELIVERIES_SQL),
    (streams.stream_large_donation_alerts, streams.STREAM_LARGE_DONATION_ALERTS_SQL),
    (streams.stream_feed_to_master, streams.STREAM_FEED_TO_MASTER_SQL),
    (streams.stream_daily_receipts, streams.STREAM_DAILY_RECEIPTS_SQL),
    (streams.stream_upsert_master, streams.STREAM_UPSERT_MASTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_final_state_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_restart_neither_loses_nor_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="donorlens-stream-")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    first = S.dedup_deliveries(spark, S.read_feed(spark, sf001), sink, ckpt).count()
    again = S.dedup_deliveries(spark, S.read_feed(spark, sf001), sink, ckpt).count()
    assert first == again
    assert first == spark.read.parquet(os.path.join(sf001, "filing_feed.parquet")).select("delivery_id").distinct().count()


def test_hourly_totals_cover_each_hour_once(spark, sf001):
    df = streams.stream_hourly_totals_watermark(spark, sf001)
    assert df.count() == df.select("hour_start").distinct().count() > 0


@pytest.fixture(scope="module")
def feed_in_batches(sf001, tmp_path_factory):
    """The feed split, in table order, into four files that arrive one per micro-batch."""
    import pyarrow.parquet as pq

    folder = tmp_path_factory.mktemp("feed")
    table = pq.read_table(os.path.join(sf001, "filing_feed.parquet"))
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"filing_feed_{i}.parquet")
        os.utime(folder / f"filing_feed_{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    return str(folder)


@pytest.mark.parametrize(
    "run,sql",
    [
        (lambda spark, feed, d, sink, ck: S.dedup_deliveries(spark, feed, sink, ck), streams.STREAM_DEDUP_DELIVERIES_SQL),
        (lambda spark, feed, d, sink, ck: S.daily_receipts(spark, feed, sink, ck), streams.STREAM_DAILY_RECEIPTS_SQL),
        (
            lambda spark, feed, d, sink, ck: S.upsert_contributions(
                spark, spark.read.parquet(os.path.join(d, "contributions.parquet")), feed, sink, ck
            ),
            streams.STREAM_UPSERT_MASTER_SQL,
        ),
        (
            lambda spark, feed, d, sink, ck: S.large_donation_alerts(spark, feed, sink, ck),
            streams.STREAM_LARGE_DONATION_ALERTS_SQL,
        ),
        (
            lambda spark, feed, d, sink, ck: S.feed_to_master(
                spark,
                feed,
                spark.read.parquet(os.path.join(d, "committee_master.parquet")),
                spark.read.parquet(os.path.join(d, "candidate_master.parquet")),
                sink,
                ck,
            ),
            streams.STREAM_FEED_TO_MASTER_SQL,
        ),
    ],
    ids=["dedup", "daily_receipts", "upsert", "alerts", "feed_to_master"],
)
def test_streams_over_several_batches(spark, sf001, feed_in_batches, run, sql):
    root = tempfile.mkdtemp(prefix="donorlens-batches-")
    feed = S.read_feed(spark, feed_in_batches, max_files_per_trigger=1)
    out = run(spark, feed, sf001, os.path.join(root, "sink"), os.path.join(root, "ckpt"))
    assert_same_rows(out, duck(sf001), sql)


def test_hourly_totals_over_batches_drop_only_late_rows(spark, sf001, feed_in_batches):
    root = tempfile.mkdtemp(prefix="donorlens-hourly-")
    feed = S.read_feed(spark, feed_in_batches, max_files_per_trigger=1)
    got = {r.hour_start: r.donations for r in S.hourly_totals(spark, feed, f"{root}/sink", f"{root}/ckpt").collect()}
    con = duck(sf001)
    full = dict(
        con.execute(
            "SELECT CAST(timezone('UTC', time_bucket(INTERVAL 1 HOUR, received_at)) AS TIMESTAMP), COUNT(*) "
            "FROM (SELECT DISTINCT ON (delivery_id) * FROM filing_feed) "
            "WHERE transaction_amt > 0 AND NOT isnan(transaction_amt) GROUP BY 1"
        ).fetchall()
    )
    assert got and set(got) <= set(full)
    assert all(got[h] <= full[h] for h in got)
    # Only rows arriving out of order can be dropped; about 2% of the feed is.
    assert sum(got.values()) >= 0.9 * sum(full.values())


def test_upsert_restart_keeps_merged_updates(spark, sf001, feed_in_batches):
    import shutil

    root = tempfile.mkdtemp(prefix="donorlens-restart-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    names = sorted(os.listdir(feed_in_batches))
    contributions = spark.read.parquet(os.path.join(sf001, "contributions.parquet"))
    args = (os.path.join(root, "sink"), os.path.join(root, "ckpt"))
    for phase in (names[:2], names[2:]):
        for n in phase:
            shutil.copy2(os.path.join(feed_in_batches, n), landing)
        feed = S.read_feed(spark, landing, max_files_per_trigger=1)
        out = S.upsert_contributions(spark, contributions, feed, *args)
    assert_same_rows(out, duck(sf001), streams.STREAM_UPSERT_MASTER_SQL)


def test_upsert_picks_the_latest_version_only_when_read(spark, tmp_path):
    from donorlens import schemas
    from donorlens.streaming.merge import versions

    def rows(schema, *given):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)

    at = [datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc) for day in (1, 2, 3)]
    known = [{"sub_id": 1, "name": "A"}, {"sub_id": 1, "name": "A"}, {"sub_id": 2}, {"sub_id": 3, "name": "C"}]
    feed = [
        {"delivery_id": 5, "received_at": at[1], "sub_id": 2, "name": "B5"}, {"delivery_id": 7, "received_at": at[1], "sub_id": 2},
        {"delivery_id": 8, "received_at": at[0], "sub_id": 2, "name": "B8"}, {"delivery_id": 9, "received_at": at[2], "sub_id": 4, "name": "D"},
        {"delivery_id": 9, "received_at": at[2], "sub_id": 4, "name": "D"},
    ]
    rows(schemas.FEED_SCHEMA, *feed).write.parquet(f"{tmp_path}/filing_feed.parquet")
    for _ in range(2):  # the second call finds nothing new
        found = S.upsert_contributions(
            spark, rows(schemas.CONTRIBUTION_SCHEMA, *known), S.read_feed(spark, str(tmp_path)), f"{tmp_path}/sink", f"{tmp_path}/ckpt"
        )
        got = sorted((r.sub_id, r.name, r.received_at is not None) for r in found.collect())
        assert got == [(1, "A", False), (2, None, True), (3, "C", False), (4, "D", True)]
    stored = [spark.read.parquet(f"{tmp_path}/sink/{v.folder}").count() for v in versions(spark, f"{tmp_path}/sink")]
    assert stored == [len(known), len(feed)]  # written without a shuffle


def _merged(spark, root):
    from donorlens.streaming.merge import read_merged

    return sorted(tuple(r) for r in read_merged(spark, root, ["k"], F.col("at")).select("k", "v", "at").collect())


@pytest.fixture
def small_table(spark):
    """A table of three rows, and a batch with one newer, one new and one outdated row."""
    from donorlens.streaming.merge import START, add_version

    root = tempfile.mkdtemp(prefix="donorlens-merge-")
    base = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 0)], "k long, v string, at int")
    add_version(spark, base, root, START, whole=True)
    return root, spark.createDataFrame([(2, "B", 5), (4, "D", 1), (3, "old", -1)], "k long, v string, at int")


def test_replaying_a_merge_batch_changes_nothing(spark, small_table):
    from donorlens.streaming.merge import merge_into

    root, batch = small_table
    for _ in range(2):
        merge_into(spark, batch, root, ["k"], F.col("at"), 0)
        assert _merged(spark, root) == [(1, "a", 0), (2, "B", 5), (3, "c", 0), (4, "D", 1)]


def test_a_merge_stopped_half_way_loses_nothing(spark, small_table, monkeypatch):
    from donorlens.streaming import merge

    root, batch = small_table
    before = _merged(spark, root)

    def stop(*_):
        raise KeyboardInterrupt

    # The rows are on disk when the stop comes; the entry in the list of versions is not.
    with monkeypatch.context() as patch:
        patch.setattr(merge.F, "lit", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.merge_into(spark, batch, root, ["k"], F.col("at"), 0)
    assert len(os.listdir(os.path.join(root, "rows"))) == 2
    assert _merged(spark, root) == before
    merge.merge_into(spark, batch, root, ["k"], F.col("at"), 0)
    assert _merged(spark, root) == [(1, "a", 0), (2, "B", 5), (3, "c", 0), (4, "D", 1)]


def test_rewriting_the_whole_table_keeps_its_rows(spark, small_table):
    from donorlens.streaming.merge import merge_into, versions

    root, batch = small_table
    for number in range(5):
        own = batch.withColumn("at", F.col("at") + number)
        merge_into(spark, own, root, ["k"], F.col("at"), number, rewrite_every=3)
    assert [v.whole for v in versions(spark, root)] == [True, False, False, True, False, False]
    assert _merged(spark, root) == [(1, "a", 0), (2, "B", 9), (3, "old", 3), (4, "D", 5)]


def test_watermark_drops_the_late_row_only(spark, tmp_path):
    """Files arrive one after the other; a job resumed in its folder takes in the new one only."""
    from donorlens import schemas

    def deliver(name, *rows):
        blank = [None] * 21
        df = spark.createDataFrame([(i, None, *blank) for i, _ in rows], schemas.FEED_SCHEMA)
        times = F.create_map(*[F.lit(v) for i, at in rows for v in (i, at)])
        df = df.withColumn("received_at", times[F.col("delivery_id")].cast("timestamp"))
        df = df.withColumn("sub_id", F.col("delivery_id")).withColumn("transaction_amt", F.lit(10.0))
        df.write.parquet(f"{tmp_path}/feed/filing_feed_{name}.parquet")

    def totals():
        rows = streams.stream_hourly_totals_watermark(spark, f"{tmp_path}/feed", f"{tmp_path}/run").collect()
        return {r.hour_start.strftime("%d %H"): r.donations for r in rows}

    deliver("1", (1, "2024-03-01 10:15:00"), (2, "2024-03-02 12:00:00"))
    assert totals() == {"01 10": 1, "02 12": 1}
    # The latest time seen is noon, so rows from before 06:00 come too late and 07:30 does not.
    deliver("2", (3, "2024-03-02 05:10:00"), (4, "2024-03-02 07:30:00"), (2, "2024-03-02 12:00:00"))
    assert totals() == {"01 10": 1, "02 12": 1, "02 07": 1}


def test_a_stream_without_its_checkpoint_starts_anew_and_loses_nothing(spark, tmp_path):
    from donorlens import schemas
    from donorlens.streaming import feed

    def deliver(number, cmte_id):
        row = {"delivery_id": number, "sub_id": number, "cmte_id": cmte_id, "transaction_amt": 10.0}
        rows = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.FEED_SCHEMA.fields)], schemas.FEED_SCHEMA)
        rows.write.parquet(f"{tmp_path}/feed/filing_feed_{number}.parquet")

    def totals(checkpoint):
        found = feed.daily_receipts(spark, feed.read_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/sink", f"{tmp_path}/{checkpoint}")
        return {r.cmte_id: r.deliveries for r in found.collect()}

    deliver(1, "A")
    assert totals("first") == {"A": 1}
    deliver(2, "B")
    deliver(3, "A")
    assert totals("second") == {"A": 2, "B": 1}
