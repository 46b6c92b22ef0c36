"""Physical plan shapes that matter at scale."""

from starmart import jobs
from starmart.plans import star
from starmart.sources import dump
from starmart.sources.tables import Sources
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_or_python(spark):
    root = data_dir("sf0.001")
    src = Sources(spark, root)
    built = [job(spark, root) for job in (jobs.revenue_by_genre, jobs.genre_revenue_by_country, jobs.track_co_purchase,
                                          jobs.report_leaders, jobs.check_links, jobs.invoice_total_mismatch)]
    built.append(star.fact_sales(src))
    for df in built:
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_without_global_sort(spark):
    p = plan(jobs.top_tracks(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_lines_aggregated_before_dimension_join(spark):
    df = jobs.revenue_by_genre(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The line scan feeds an aggregate keyed by TrackId before any join.
    assert text.index("Aggregate [TrackId") > text.index("Join")


def test_column_pruning(spark):
    p = plan(jobs.revenue_by_country(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<CustomerId:bigint,Country:string>" in p
    assert "ReadSchema: struct<CustomerId:bigint,Total:decimal(10,2)>" in p


def test_rank_filter_limited_per_partition(spark):
    p = plan(jobs.top_tracks_per_genre(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_leaders_limit_each_partition_before_gathering(spark):
    p = plan(jobs.report_leaders(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p
    # Reports are never gathered in one task: every window is dealt by report.
    assert "SinglePartition" not in p and "windowspecdefinition(value" not in p


def test_sales_fact_shuffles_lines_by_invoice_and_track_only(spark):
    """Without broadcasts, no join on customers moves rows of line grain."""
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = data_dir("sf0.001")
        for df, keys in ((star.fact_sales(Sources(spark, root)), {"InvoiceId", "TrackId"}), (jobs.genre_revenue_by_country(spark, root), {"InvoiceId"})):
            moved = [x for x in plan(df).splitlines() if "Exchange hashpartitioning" in x]
            lines = plan(df).splitlines()
            found = set()
            for at, line in enumerate(lines):
                if "Exchange hashpartitioning" in line:
                    depth = len(line) - len(line.lstrip(" :+-"))
                    below = []
                    for x in lines[at + 1 :]:
                        if len(x) - len(x.lstrip(" :+-")) <= depth:
                            break
                        below.append(x)
                    if any("InvoiceLineId" in x or "Quantity" in x for x in below) and not any("Aggregate" in x for x in below):
                        found.add(line.split("hashpartitioning(")[1].split("#")[0])
            assert moved and found == keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_dump_lines_are_walked_without_python(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/landing_line.parquet")
    p = plan(dump.line_states(dump.dump_lines(lines)))
    assert "Window" in p and "Pandas" not in p and "Python" not in p and "Arrow" not in p
