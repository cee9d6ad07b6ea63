from sheetlake.operators.graph import connected_components


def test_components_are_transitive(spark):
    # Edges: a chain 5-3-9-1 given out of order, a separate pair 20-21, a triangle 7-8-6 and a self loop.
    edges = spark.createDataFrame(
        [(5, 3), (9, 1), (3, 9), (21, 20), (7, 8), (8, 6), (6, 7), (40, 40)], "src long, dst long"
    )
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 3: 1, 5: 1, 9: 1, 20: 20, 21: 20, 6: 6, 7: 6, 8: 6}


def test_long_chain_needs_several_rounds(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)], "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges, checkpoint_every=2).collect()}
    assert set(got) == set(range(1, 31)) and set(got.values()) == {1}
