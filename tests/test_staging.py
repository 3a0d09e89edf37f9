"""The staged order-line table agrees with the single rules over the same lines."""

from pyspark.sql import functions as F

from cargostat.operators import orders as O
from cargostat.operators.lookups import resolve_destination_key
from cargostat.plans.order_staging import stage_order_lines, staged_lines
from cargostat.sources.tables import Tables


def test_one_row_per_line_of_a_submitted_order(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    staged = stage_order_lines(spark, sf001, str(tmp_path / "staged"))
    submitted = t.order_headers.where("submitted_flag = 'Y'").select("header_id")
    expected = t.source_fulfilments.join(t.source_lines, "line_id").join(submitted, "header_id")
    assert staged.count() == staged.select("fulfilment_line_id").distinct().count() == expected.count() > 0
    assert not [c for c in staged.columns if c.startswith("__")]

    # Every rule, applied by itself to the staged lines, gives the columns that staging gave them.
    for single in (O.line_flags(staged, t.order_headers), O.line_amounts(staged), O.convert_units(staged, t.products),
                   O.sales_territory(staged, t.customer_sites, t.plants), O.end_customer_key(staged, t.products),
                   O.line_lifecycle(staged, t.order_headers, t.order_holds), O.line_quantities(staged), O.root_line_amounts(staged),
                   O.date_time_keys(staged), resolve_destination_key(staged, t.order_headers, t.customer_sites), O.classify_transaction(staged, t.order_headers)):
        assert staged.select(single.columns).exceptAll(single).isEmpty(), single.columns


def test_freight_terms_come_from_the_order_first(spark, sf001):
    t = Tables(spark, sf001)
    staged = stage_order_lines(spark, sf001).select("header_id", "freight_terms")
    orders = t.order_headers.where("freight_terms is not null").select("header_id", F.col("freight_terms").alias("own"))
    assert staged.join(orders, "header_id").where("freight_terms is distinct from own").isEmpty()


def test_lookups_of_sites_do_not_shuffle_whole_lines(spark, sf001, capsys):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}  # as if every table were large
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        staged_lines(Tables(spark, sf001)).explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    by_site = [x for x in capsys.readouterr().out.split("\n\n") if "Exchange" in x and "hashpartitioning(ship_to_site#" in x]
    assert by_site
    assert not [x for x in by_site if "uom#" in x]
