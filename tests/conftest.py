import os
import tempfile

import pytest

from amity.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", "amity-tests", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster setting; give checkpoints a fresh folder of their own.
    ensure_checkpoint_dir(s, default=tempfile.mkdtemp(prefix="amity-tests-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="amity-test-")


def friend_lists_df(spark, rows):
    """A friend_lists table from (user_id, friends) tuples."""
    return spark.createDataFrame(rows, "user_id bigint, friends string")


def adjacency_lines(spark, text):
    """friend_lists from adjacency text lines separated by ';' (a line without a tab has no list)."""
    rows = []
    for line in text.split(";"):
        if "\t" in line:
            u, f = line.split("\t", 1)
        else:
            u, f = line, None
        try:
            rows.append((int(u), f))
        except ValueError:
            continue
    return friend_lists_df(spark, rows)
