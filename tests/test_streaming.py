"""Streaming jobs: many micro-batches, restarts and replays end in the batch result."""

import pyarrow.parquet as pq

from amity import streaming
from amity.plans import graph
from amity.sources.tables import REVIEWS_SCHEMA, load_table, table_path


def _split_table(src, out_dir, parts):
    """Write the rows of one parquet file, in order, as ``parts`` files (made up for the test)."""
    import os
    os.makedirs(out_dir, exist_ok=True)
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _stage(paths, folder, upto):
    import os
    import shutil
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        dst = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(dst):
            shutil.copy(p, dst)
            # Files arrive in table order: strictly increasing modification times.
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_replayed_batch_is_not_counted_twice(spark, data_dir, scratch):
    from amity.sinks.tables import UpsertLog
    log = UpsertLog(f"{scratch}/log", ["k"])
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    log.write_batch(df, 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)  # replay
    assert _rows(log.current(spark)) == [("a", 5), ("b", 2)]


def test_mutual_friend_counts_stream(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    parts = _split_table(table_path(base, "friend_lists"), f"{scratch}/parts", 4)
    incoming = f"{scratch}/incoming"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for upto in (1, 4):
        _stage(parts, incoming, upto)
        _run(streaming.start_mutual_friend_counts(
            streaming.friend_list_stream(spark, incoming, max_files_per_trigger=1), out, ck))
    got = streaming.mutual_friend_counts_table(spark, out)
    want = graph.mutual_friend_counts(load_table(spark, base, "friend_lists"))
    assert _rows(got) == _rows(want)


def test_compacted_log_reads_the_same(spark, scratch):
    from amity.sinks.tables import UpsertLog
    log = UpsertLog(f"{scratch}/log", ["k"], version=["t"])
    batches = [[("a", 1, "x"), ("b", 1, "y")], [("a", 3, "z")], [("b", 0, "w"), ("c", 2, "v")], [("a", 2, "u")]]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k string, t int, s string"), i)
        if i == 1:
            log.compact(spark, 1)
    want = [("a", 3, "z"), ("b", 1, "y"), ("c", 2, "v")]
    assert _rows(log.current(spark).select("k", "t", "s")) == want
    log.compact(spark, 3)
    assert _rows(log.current(spark).select("k", "t", "s")) == want


def test_unfinished_attempt_is_ignored(spark, scratch):
    import os
    from amity.sinks.tables import read_committed, write_attempt
    root = f"{scratch}/log"
    write_attempt(spark.createDataFrame([("a", 1)], "k string, v int"), root, 0)
    # A second attempt of batch 1 that died before committing: drop its marker.
    dead = write_attempt(spark.createDataFrame([("b", 9)], "k string, v int"), root, 1)
    os.remove(dead.replace("file:", "") + "/_SUCCESS")
    write_attempt(spark.createDataFrame([("b", 2)], "k string, v int"), root, 1)
    assert _rows(read_committed(spark, root).select("k", "v", "batch_id")) == [("a", 1, 0), ("b", 2, 1)]


def test_batches_across_buckets(spark, scratch):
    from amity.sinks import tables
    from amity.sinks.tables import UpsertLog
    log = UpsertLog(f"{scratch}/log", ["k"])
    for b in (0, 999, 1000, 2500):
        log.write_batch(spark.createDataFrame([("a", b)], "k string, v int"), b)
    assert log.last_batch(spark) == 2500
    assert sorted(tables.committed_attempts(spark, f"{scratch}/log", after=999)) == [1000, 2500]
    log.compact(spark, 1000)
    assert _rows(log.current(spark)) == [("a", 2500)]


def test_daily_counts_ignore_session_time_zone(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    base = f"{data_dir}/sf0.001"
    reviews = load_table(spark, base, "reviews")
    want = {r.d: r.n for r in reviews.where("review_time is not null")
            .groupBy(F.to_date("review_time").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out, ck = f"{scratch}/out", f"{scratch}/ck"
        _run(streaming.start_daily_review_counts(
            streaming.review_stream(spark, table_path(base, "reviews")), out, ck))
        got = {r.review_day: r.review_rows for r in streaming.daily_review_counts_table(spark, out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_late_reviews_withdraw_a_flagged_day(spark, scratch):
    import datetime

    day = lambda n, hour=12: datetime.datetime(2024, 5, 1, hour) + datetime.timedelta(days=n)
    row = lambda i, when: (f"r{i}", "u", "b", "5.0", when)
    incoming, out = f"{scratch}/incoming", (f"{scratch}/out", f"{scratch}/ck")

    def arrive(rows):
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        _run(streaming.start_review_spikes(streaming.review_stream(spark, incoming, max_files_per_trigger=1), *out))
        return _rows(streaming.review_spikes_table(spark, out[0]))

    burst = [row(i, day(0)) for i in range(4)]
    assert arrive(burst + burst[:2] + [row(9, None)]) == [("b", day(0).date(), 4, 0.0)]
    assert arrive([row(50, day(89)), burst[3]]) == [("b", day(0).date(), 4, 0.0)]
    # 90 days late: 23 reviews in the weeks before make four a day usual enough (4 * 28 < 5 * 23).
    assert arrive([row(100 + i, day(-1, 13)) for i in range(23)])[-1][1] != day(0).date()
