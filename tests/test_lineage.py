"""Following return references and split roots through made-up chains with cycles and gaps."""

from cargostat.operators.lineage import follow_links, return_chain_root, split_line_root
from tests.rows import table


def _lines(spark, rows):
    # Made-up lines: (id, category, reference_line_id, root_line_id).
    return table(spark, "order_lines", [
        {"fulfilment_line_id": i, "line_category": c, "reference_line_id": ref, "root_line_id": root,
         "line_key": f"k{i}", "header_id": 1, "order_number": "A", "line_number": str(i), "source_id": 310}
        for i, c, ref, root in rows])


def test_return_chains(spark):
    lines = _lines(spark, [(1, "RETURN", 2, None), (2, "RETURN", 10, None), (10, "ORDER", None, None),
                           (3, "RETURN", 4, None), (4, "RETURN", 3, None), (5, "RETURN", None, None),
                           (6, "RETURN", 999, None), (7, "RETURN", 10, None)])
    got = {r[0]: (r[1], r[2]) for r in return_chain_root(lines).collect()}
    assert got == {1: (10, 2), 2: (10, 1), 7: (10, 1), 3: (None, 2), 4: (None, 2), 5: (None, 0), 6: (None, 0)}


def test_split_roots(spark):
    lines = _lines(spark, [(1, "ORDER", None, None), (2, "ORDER", None, 1), (3, "ORDER", None, 2),
                           (4, "ORDER", None, 5), (5, "ORDER", None, 4), (6, "ORDER", None, 999),
                           (7, "ORDER", None, 7)])
    got = {r[0]: (r[1], r[2], r[3]) for r in split_line_root(lines).collect()}
    assert got == {1: (1, 0, "N"), 2: (1, 1, "N"), 3: (1, 2, "N"), 4: (5, 1, "Y"), 5: (4, 1, "Y"),
                   6: (6, 0, "Y"), 7: (7, 0, "Y")}


def test_long_chains_take_few_rounds(spark):
    links = spark.range(1, 1001).selectExpr("id", "id - 1 as to")
    got = follow_links(links)
    assert got.where("last = 0 and steps = id and not cycle").count() == got.count() == 1000
