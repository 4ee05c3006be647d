"""Physical plan shapes the jobs rely on at scale."""


from trafficprep import jobs


def _executed(df):
    """The final adaptive plan after running ``df``."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def _planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_features_plan(spark, sf001):
    plan = _executed(jobs.flow_features(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "ReusedExchange" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert plan.count("FileScan parquet") - plan.count("traffic_classes") == 1


def test_decode_and_filters_stay_in_the_jvm(spark, sf001):
    for name in ("relevant_packets", "packet_vectors", "alpn_protocols", "decode_coverage", "packet_size_histogram"):
        plan = _planned(getattr(jobs, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
            assert bad not in plan, name


def test_packet_scans_read_only_needed_columns(spark, sf001):
    plan = _planned(jobs.flow_totals(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "wire_len" not in scan


def test_no_pair_joins_anywhere(spark, sf001):
    for name in ("class_name_join", "label_from_path", "unknown_label_paths", "csv_scan", "validate_flows"):
        plan = _planned(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_totals_rank_no_packets(spark, sf001):
    for name in ("class_totals", "tls_volume", "tls_flow_counts", "flow_totals", "drop_tiny_flows"):
        plan = _planned(getattr(jobs, name)(spark, sf001))
        assert "Window" not in plan and "Join" not in plan, name


def test_counting_packets_reads_no_frames(spark, sf001):
    plan = _planned(jobs.drop_tiny_flows(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "frame" not in scan


def test_connections_share_one_scan(spark, sf001):
    plan = _executed(jobs.flow_split_by_five_tuple(spark, sf001))
    assert "WindowGroupLimit" in plan and "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1
