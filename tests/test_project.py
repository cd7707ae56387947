"""The project seeded from the flat export, end to end."""

import pytest

from compare import assert_same_rows, duck_rows
from salesmith.plans.dashboard import PANELS
from salesmith.plans.project import SEEDED_PROJECT_RUN_SQL, seeded_project_run


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_seed_clean_publish_and_fill_the_dashboard(spark, folder, request, tmp_path):
    tables_dir, table = request.getfixturevalue(folder), f"seeded.{folder}"
    sales = seeded_project_run(spark, tables_dir, salt="test", root=str(tmp_path), table=table)
    assert_same_rows(sales.drop("customer_name").toPandas(), duck_rows(tables_dir, SEEDED_PROJECT_RUN_SQL))
    assert sales.where("(customer_name is null) != (customer_id is null)").isEmpty()
    revenue = sales.agg({"thb_amount": "sum"}).first()[0]
    assert spark.table(f"{table}_dashboard_kpi_headline").where("item = 'revenue_thb'").first()["value"] == pytest.approx(revenue)
    assert spark.table(f"{table}_dashboard").select("panel").distinct().count() == len(PANELS)
    again = seeded_project_run(spark, tables_dir, salt="test", root=str(tmp_path), table=table)
    assert again.exceptAll(sales).isEmpty() and again.count() == sales.count()
