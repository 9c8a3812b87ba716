"""Tests that large graphs are contracted without loading all nodes into a single task."""

from skyledger.operators import components
from skyledger.sources.scratch import stored
from tests.comparing import collect_by_key, get_physical_plan


def test_large_node_set_is_not_broadcast_regardless_of_file_size(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df, label):
        plans.append(get_physical_plan(df))
        return stored(df, label)

    monkeypatch.setattr(components, "stored", capture_plan_and_store)
    monkeypatch.setattr(components, "_MOST_BROADCAST_ROWS", 100, raising=False)
    edges = spark.range(2000).selectExpr("2 * id", "2 * id + 1")
    result = components.connected_components(edges, edges_per_task=1000)
    assert collect_by_key(result, "node", "component") == {
        n: n - n % 2 for n in range(4000)
    }
    # Only the final join may broadcast: its input is the contracted graph, which is empty here.
    assert not any("BroadcastExchange" in plan for plan in plans[:-1])
