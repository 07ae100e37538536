from quayside.operators import graph
from quayside.operators.graph import components_by_key, connected_components
from quayside.plans import identity
from tests.compare import assert_same_rows


def test_matches_sql(spark, sf_dir, duck):
    assert_same_rows(identity.customer_identity_components(spark, sf_dir), duck,
                     identity.CUSTOMER_IDENTITY_COMPONENTS_SQL)


def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(identity.customer_identity_components(spark, odd_dir), duck_odd,
                     identity.CUSTOMER_IDENTITY_COMPONENTS_SQL)


def test_long_chain_and_hub(spark):
    # A chain n000 - n001 - ... - n199 linked through consecutive keys, plus a hub key shared by 300 nodes.
    chain = [(f"n{i:03d}", f"k{i}") for i in range(200)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(199)]
    hub = [(f"h{i:03d}", "hub") for i in range(300)] + [("h299", "solo"), ("z", None)]
    got = {r.node: r.component for r in components_by_key(
        spark.createDataFrame(chain + hub, "node string, key string")).collect()}
    assert {got[f"n{i:03d}"] for i in range(200)} == {"n000"}
    assert {got[f"h{i:03d}"] for i in range(300)} == {"h000"}
    assert "z" not in got


def test_chain_whose_labels_fall_away_from_the_smallest(spark):
    order = [0, *range(199, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 500), (501, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 501}


def test_few_edges_take_no_rounds_and_more_give_the_same(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(0, 150) if i % 50 != 49] + [(i, 200) for i in range(201, 260)]
    saved, save = [], graph._saved
    monkeypatch.setattr(graph, "_saved", lambda df, rows: saved.append(rows) or save(df, rows))
    for most, steps in ((1000, 1), (100, 4)):
        monkeypatch.setattr(graph, "ROWS_PER_FILE", most)
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
        assert got == {n: 200 if n >= 200 else n // 50 * 50 for e in edges for n in e}
        assert len(saved) == steps if steps == 1 else len(saved) >= steps
        saved.clear()


def test_contact_keys(spark):
    # Made-up contact details in different spellings of the same address and number.
    dim = spark.createDataFrame([(1, "\t A@X.test \n", "+1 (555) 010-2000"), (2, "", "555.010.2000"), (3, None, "12-34")],
                                "customer_id long, email string, phone string")
    shop = spark.createDataFrame([(1, "a@x.test", None)], "customer_id long, email string, phone string")
    got = {(r.source, r.customer_id): (r.component, r.size) for r in identity.identity_components(dim, shop).collect()}
    assert got == {("dim", 1): ("dim:1", 3), ("dim", 2): ("dim:1", 3), ("shop", 1): ("dim:1", 3),
                   ("dim", 3): ("dim:3", 1)}
