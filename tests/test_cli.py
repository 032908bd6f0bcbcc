"""The command line writes reports, keyed tables and quarantines."""

from amity import cli
from amity.sources.tables import load_table


def test_report_from_text_files(spark, scratch):
    adj = f"{scratch}/adj.txt"
    with open(adj, "w") as f:
        f.write("1\t2,3,4\n2\t1,3,4\n3\t1,2\n4\t1,2,5\n5\t4\n6\t\n")
    assert cli.main(["mutual-friend-counts", "--adjacency", adj, "--out", f"{scratch}/out"]) == 0
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert lines == ["1,2\t2", "1,3\t1", "1,4\t1", "2,3\t1", "2,4\t1", "4,5\t0"]


def test_ratings_by_location_from_text(spark, scratch):
    # Invented directory and review lines.
    biz, rev = f"{scratch}/b.txt", f"{scratch}/r.txt"
    with open(biz, "w") as f:
        f.write("b1::1 Palm Dr Stanford, CA 94305::Cafes\nb1::1 Palm Dr Stanford, CA 94305::Cafes\n"
                "b2::2 Quad Way Stanford, CA 94305::Books\nb2::2 Quad Way Stanford, CA 94305::Gifts\n"
                "b3::3 Stanford Ave Palo Alto, CA 94306::Bars\nb4::4 Lake Rd stanford, ca 94305::Parks\n")
    with open(rev, "w") as f:
        f.write("r1::u1::b1::4.0\nr2::u1::b1::4.0\nr3::u2::b1::4.0\nr4::u3::b1::5.0\nr5::u1::b2::3.0\n"
                "r6::u2::b3::4.0\nr11::u5::b4::1.0\n")
    assert cli.main(["ratings-by-location", "--businesses", biz, "--reviews", rev,
                     "--needle", "Stanford, CA", "--out", f"{scratch}/o1"]) == 0
    got = sorted(r.value for r in spark.read.text(f"{scratch}/o1").collect())
    assert got == ["u1\t3.0", "u1\t4.0", "u1\t4.0", "u2\t4.0", "u3\t5.0"]
    assert cli.main(["ratings-by-location-full-row", "--businesses", biz, "--reviews", rev,
                     "--needle", "Stanford, CA", "--out", f"{scratch}/o2"]) == 0
    got = sorted(r.value for r in spark.read.text(f"{scratch}/o2").collect())
    assert got == ["u1\t3.0", "u1\t3.0", "u1\t4.0", "u1\t4.0", "u2\t4.0", "u3\t5.0"]


def test_keyed_table_and_quarantine(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    assert cli.main(["business-directory", "--tables", base, "--out", f"{scratch}/dir"]) == 0
    assert spark.read.parquet(f"{scratch}/dir").count() == \
        load_table(spark, base, "businesses").select("business_id").distinct().count()
    assert cli.main(["clean-reviews", "--tables", base, "--out", f"{scratch}/rev"]) == 0
    clean = spark.read.parquet(f"{scratch}/rev/clean").count()
    bad = spark.read.parquet(f"{scratch}/rev/quarantine").select("review_id").count()
    assert clean > 0 and bad > 0


def test_job_parameters(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    assert cli.main(["mutual-friends-of-pair", "--tables", base, "--param", "a=1", "--param", "b=2",
                     "--out", f"{scratch}/pair"]) == 0
    assert cli.main(["co-reviewed-businesses", "--tables", base, "--param", "m=3",
                     "--param", "heavy_degree=2", "--out", f"{scratch}/co"]) == 0
    assert spark.read.parquet(f"{scratch}/co").where("shared_reviewers < 3").count() == 0


def test_top_pairs_from_text_profiles(spark, scratch):
    adj, users = f"{scratch}/adj.txt", f"{scratch}/users.txt"
    with open(adj, "w") as f:
        f.write("1\t2,3,4\n2\t1,3,4\n3\t1,2\n4\t1,2,5\n5\t4\n6\t\n")
    # Made-up profiles; user 3's street holds a comma, so its line has 11 fields.
    with open(users, "w") as f:
        f.write("1,Ada,Ames,1 Oak St,Reno,Nevada,89501,US,x,y\n2,Bo,Baker,2 Elm St,Salem,Massachusetts,01970,US,x,y\n"
                "3,Cy,Cole,3 Ash St,Apt 9,Waco,Texas,76701,US,x,y\n4,Di,Dunn,4 Fir St,Boise,Idaho,83702,US,x,y\n")
    assert cli.main(["top-pairs-with-profiles-left", "--adjacency", adj, "--members", users, "--k", "3",
                     "--out", f"{scratch}/left"]) == 0
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/left").collect())
    assert lines == sorted([
        "2\tAda\tAmes\t1 Oak St,Reno,Nevada,89501,US\tBo\tBaker\t2 Elm St,Salem,Massachusetts,01970,US",
        "1\tAda\tAmes\t1 Oak St,Reno,Nevada,89501,US\t\t\t",
        "1\tAda\tAmes\t1 Oak St,Reno,Nevada,89501,US\tDi\tDunn\t4 Fir St,Boise,Idaho,83702,US"])
    assert cli.main(["top-pairs-with-profiles", "--adjacency", adj, "--members", users, "--k", "3",
                     "--out", f"{scratch}/inner"]) == 0
    assert spark.read.text(f"{scratch}/inner").count() == 2


def test_help_lists_every_job():
    names = cli.job_names()
    assert "mutual-friend-counts" in names and "stream-latest-reviews" in names
    assert all(not n.startswith("-") for n in names)


def test_friendships_by_state_from_text(spark, scratch):
    adj, users = f"{scratch}/adj.txt", f"{scratch}/users.txt"
    with open(adj, "w") as f:
        f.write("1\t2,3\n2\t1,3\n3\t1,2\n")
    # Made-up profiles; user 3's line has an extra comma, so its state is not read.
    with open(users, "w") as f:
        f.write("1,A,B,1 St,Reno,NV,89501,US,a,b\n2,C,D,2 St,Waco,TX,76701,US,c,d\n"
                "3,E,F,3 St,Apt 1,Boise,ID,83702,US,e,f\n")
    assert cli.main(["friendships-by-state", "--adjacency", adj, "--members", users, "--out", f"{scratch}/s"]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/s").collect())
    assert got == [("NV", "TX", 1)]


def test_explain_prints_the_plan(data_dir, capsys):
    assert cli.main(["location-businesses", "--tables", f"{data_dir}/sf0.001", "--explain"]) == 0
    assert "StringContains(full_address,Quillfield, CA)" in capsys.readouterr().out


def test_import_from_the_command_line(spark, scratch, capsys):
    with open(f"{scratch}/r.txt", "w") as f:
        f.write("r1::u1::b1::4.0\nbroken\n")
    assert cli.main(["import-text-files", "--reviews", f"{scratch}/r.txt", "--out", f"{scratch}/o"]) == 0
    assert "wrong_field_count|1" in capsys.readouterr().out.replace(" ", "")
    assert spark.read.parquet(f"{scratch}/o/reviews").count() == 1
