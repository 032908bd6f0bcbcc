"""Text readers, report writer and keyed tables: exact round trips and malformed lines."""

from amity.plans.ratings import top_rated_businesses
from amity.sinks.tables import write_keyed_table
from amity.sources import text as text_sources
from amity.sources.friend_lists import read_friend_lists
from amity.sources.reviews import read_reviews


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_empty_files(spark, scratch):
    for name, reader in [("a", text_sources.read_adjacency_text), ("b", text_sources.read_businesses_text),
                         ("r", text_sources.read_reviews_text)]:
        p = f"{scratch}/{name}.txt"
        open(p, "w").close()
        assert reader(spark, p).count() == 0
    p = f"{scratch}/m.txt"
    open(p, "w").close()
    assert text_sources.read_members_text(spark, p).count() == 0


def test_reviews_text_strict_and_lenient(spark, scratch):
    # Invented review lines: three fields, five fields, bad ratings.
    p = f"{scratch}/reviews.txt"
    _write(p, ["r1::u1::b1::4.0", "r2::u1::b1", "r3::u2::b1::5.0::extra", "r4::u3::b2::x",
               "r5::u3::b2::NaN", "r6::u3::b2::inf", "r7::u4::b3:: 3.0"])
    raw = text_sources.read_reviews_text(spark, p)
    strict = {r.review_id: (r.rating_text, r.rating) for r in read_reviews(raw, strict=True).collect()}
    lenient = {r.review_id: (r.rating_text, r.rating) for r in read_reviews(raw, strict=False).collect()}
    assert strict == {"r1": ("4.0", 4.0), "r4": ("x", None), "r5": ("NaN", None), "r6": ("inf", None),
                      "r7": (" 3.0", 3.0)}
    assert lenient["r3"] == ("5.0", 5.0) and "r2" not in lenient


def test_members_text_quotes_and_non_ascii(spark, scratch):
    # Invented profiles with a quote, non-ASCII text and a short line.
    p = f"{scratch}/members.txt"
    _write(p, ['1,Zoë,O"Neil,1 Elm St,Reno,NV,01234,US,zo,1/1/1990', "2,short,line", "x,bad,id,a,b,c,d,e,f,g"])
    rows = text_sources.read_members_text(spark, p).collect()
    assert [(r.user_id, r.first_name, r.last_name, r.full_address) for r in rows] == \
        [(1, "Zoë", 'O"Neil', "1 Elm St,Reno,NV,01234,US")]


def test_adjacency_text(spark, scratch):
    p = f"{scratch}/adj.txt"
    _write(p, ["1\t2,3,", "2\t1", "3", "x\t1", "4\t"])
    fl = read_friend_lists(text_sources.read_adjacency_text(spark, p))
    assert sorted((r.user_id, r.friends) for r in fl.collect()) == [(1, [2, 3]), (2, [1]), (4, [])]


def test_businesses_text_keeps_colons(spark, scratch):
    p = f"{scratch}/biz.txt"
    _write(p, ["b6::Suite 6: Main St Reno, NV 89501::Delis", "b7::only two"])
    rows = text_sources.read_businesses_text(spark, p).collect()
    assert [tuple(r) for r in rows] == [("b6", "Suite 6: Main St Reno, NV 89501", "Delis")]


def test_keyed_table_round_trip(spark, data_dir, scratch):
    from amity.sources.tables import load_table
    df = load_table(spark, f"{data_dir}/sf0.001", "businesses")
    write_keyed_table(df, f"{scratch}/t", ["business_id"])
    back = spark.read.parquet(f"{scratch}/t")
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)


def test_keyed_table_puts_each_key_in_one_file(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    from amity.sources.tables import load_table
    df = load_table(spark, f"{data_dir}/sf0.01", "reviews")
    write_keyed_table(df, f"{scratch}/k", ["business_id"], partitions=4)
    files_per_key = (spark.read.parquet(f"{scratch}/k").select("business_id", F.input_file_name().alias("f"))
                     .groupBy("business_id").agg(F.count_distinct("f").alias("n")))
    assert files_per_key.where("n > 1").count() == 0


def test_import_loads_or_sets_aside_every_line(spark, scratch):
    from amity.sources.imports import import_text_files
    # Made-up lines, some of them deliberately broken.
    files = {
        "friend_lists": ["1\t2,x", "2", "3\t", "z\t1\t2"],
        "members": ["1,A,B,1 St,Reno,NV,89501,US,a,b", "2,C,D,2 St,Apt 1,Waco,TX,76701,US,c,d", ""],
        "businesses": ["b1::1 Main St::Delis::more", "b2::only two"],
        "reviews": ["r1::u1::b1::4.0", "r2::u1::b1::4.0::useful", "r3::u1::b1::x"],
    }
    for name, lines in files.items():
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write("".join(x + "\n" for x in lines))
    out = f"{scratch}/imported"
    got = {(r.file, r.outcome): r.lines for r in import_text_files(spark, {n: f"{scratch}/{n}.txt" for n in files}, out).collect()}
    assert got == {("friend_lists", "loaded"): 3, ("friend_lists", "no_list"): 1, ("members", "loaded"): 1,
                   ("members", "wrong_field_count"): 2, ("businesses", "loaded"): 1, ("businesses", "wrong_field_count"): 1,
                   ("reviews", "loaded"): 2, ("reviews", "wrong_field_count"): 1}
    rows = lambda table: sorted(map(tuple, spark.read.parquet(f"{out}/{table}").collect()), key=str)
    assert rows("friend_lists") == [(1, "2,x"), (3, ""), (None, "1\t2")]
    assert rows("members") == [(1, "A", "B", "1 St", "Reno", "NV", "89501", "US", "a", "b")]
    assert rows("businesses") == [("b1", "1 Main St", "Delis")]
    assert ("friend_lists", "no_list", "2") in rows("quarantine") and ("businesses", "wrong_field_count", "b2::only two") in rows("quarantine")


def test_import_counts_loaded_lines_while_writing(spark, scratch):
    from amity.sources.imports import import_text_files
    # Made-up lines: a clean file, one with a broken line, an empty one and one without any good line.
    files = {"friend_lists": ["1\t2", "1\t2"], "reviews": ["r1::u1::b1::4.0", "r2"], "members": [], "businesses": ["b1"]}
    for name, lines in files.items():
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write("".join(x + "\n" for x in lines))
    counts = import_text_files(spark, {n: f"{scratch}/{n}.txt" for n in files}, f"{scratch}/all")
    assert sorted(map(tuple, counts.collect())) == [("businesses", "wrong_field_count", 1), ("friend_lists", "loaded", 2),
                                                    ("reviews", "loaded", 1), ("reviews", "wrong_field_count", 1)]
    assert [spark.read.parquet(f"{scratch}/all/{n}").count() for n in files] == [2, 1, 0, 0]
    # The tables with the loaded lines aren't read again.
    assert all("/quarantine/" in f for f in counts.inputFiles())
    clean = import_text_files(spark, {"friend_lists": f"{scratch}/friend_lists.txt"}, f"{scratch}/clean")
    assert [tuple(r) for r in clean.collect()] == [("friend_lists", "loaded", 2)]
    quarantine = spark.read.parquet(f"{scratch}/clean/quarantine")
    assert quarantine.columns == ["file", "reason", "line"] and quarantine.count() == 0
