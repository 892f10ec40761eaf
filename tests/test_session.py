from changestream import session


def test_checkpoint_root_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint_root(spark) == root.rstrip("/")


def test_fresh_dirs_are_new_and_under_the_root(spark):
    a = session.fresh_dir(spark, "job")
    b = session.fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(session.checkpoint_root(spark))


def test_prepare_keeps_the_last_repeated_field(spark):
    session.prepare(spark)
    row = spark.sql("""SELECT variant_get(try_parse_json('{"a":1,"a":2}'), '$.a', 'int') AS a""").first()
    assert row.a == 2


def test_state_partitions_follow_the_session(spark):
    from changestream.streaming import stats as sstats
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        assert sstats.state_partitions(spark) == 200
        assert sstats.state_partitions(spark, 3) == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
