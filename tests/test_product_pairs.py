"""Pairs of products ordered together, with orders far larger than a block."""

from itertools import combinations

from orderlake.plans import sales


def test_large_orders_are_paired_in_blocks(spark, monkeypatch):
    held = {1: range(20), 2: range(5, 25), 3: [1, 6, 7], 4: [30], 5: range(0, 20, 3)}
    rows = [(o, p) for o, products in held.items() for p in products for _ in range(1 + p % 2)] + [(3, None)]
    monkeypatch.setattr(sales, "PAIR_BLOCK", 3)
    found = sales.products_bought_together(spark.createDataFrame(rows, "OrderID long, ProductID long"), least=2).collect()
    counts: dict[tuple[int, int], int] = {}
    for products in held.values():
        for pair in combinations(sorted(products), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert {(r.ProductID, r.OtherProductID): r.orders_together for r in found} == {p: n for p, n in counts.items() if n >= 2}
    assert len(found) == len({(r.ProductID, r.OtherProductID) for r in found})
