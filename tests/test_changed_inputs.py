"""A query over changed tables sees the new rows within one session."""

from cargostat.plans import service_rules
from cargostat.sources.tables import scan_table


def test_replaced_history_changes_the_result(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in ("order_headers", "order_lines", "order_history", "customer_sites", "plants", "products", "planning_weeks", "arrival_fixes"):
        scan_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    before = service_rules.lead_time_days(spark, folder).count()
    history = scan_table(spark, sf0001, "order_history")
    history.where("history_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/order_history.parquet")
    assert service_rules.lead_time_days(spark, folder).count() < before
