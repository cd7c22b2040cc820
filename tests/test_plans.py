"""Physical plans: joins stay equi joins, searches reach the scan, stored indexes are pruned."""

import pytest

from tessera.plans import layouts, searches


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_box_search_pushes_bounds_into_scan(spark, root):
    plan = _plan(searches.box_search(spark, root))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for part in ("GreaterThanOrEqual(x,400.0)", "LessThanOrEqual(x,425.0)",
                 "GreaterThanOrEqual(y,580.0)", "LessThanOrEqual(y,595.0)"):
        assert part in pushed


def test_circle_search_adds_a_box_for_the_scan(spark, root):
    plan = _plan(searches.circle_search(spark, root))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(x," in pushed and "LessThanOrEqual(y," in pushed


def test_tiled_knn_reads_only_near_tiles(spark, root):
    plan = _plan(layouts.tiled_knn(spark, root, n=16))
    parts = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "tile" in parts


@pytest.mark.parametrize("job", [searches.circle_search, searches.circles_all_search, searches.near_box_search,
                                 searches.near_circle_search, searches.polygon_search,
                                 searches.near_polygon_search, searches.kind_counts_in_box],
                         ids=lambda f: f.__name__)
def test_searches_filter_before_removing_copies(spark, root, job):
    """The search box reaches the scan, so only the rows it keeps are shuffled for the dedupe."""
    plan = _plan(job(spark, root))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(x," in pushed and "LessThanOrEqual(y," in pushed
