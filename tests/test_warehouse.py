"""Stored tables can be queried by name in SQL and always return their current rows."""

import json
import re
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from daybreak.errors import RefusedError
from daybreak.operators.frames import cast_amounts_to_double
from daybreak.plans import tables
from daybreak.plans.intake.loading import open_store
from daybreak.plans.warehouse import jobs
from daybreak.plans.warehouse.catalog import TABLES_BY_NAME, Catalog
from tests import line_by_line
from tests.building import MON, TUE, make_pool, price, read_data, write_data
from tests.comparing import assert_same_rows, collect_rows, run_reference_query
from tests.sessions import configured
from tests.test_plans import final_plan

PRICES = tables.INPUTS["market_prices"]


@pytest.fixture(scope="module")
def run(spark, data_dirs, tmp_path_factory):
    """Load and process the "ordinary" dataset in a store, and build reference tables with the line-by-line loader."""
    input_dir = data_dirs["ordinary"]
    store_root = str(tmp_path_factory.mktemp("store"))
    reference_data = line_by_line.load_masters(
        line_by_line.load_feeds(read_data(input_dir))[0]
    )[0]
    reference_data = write_data(tmp_path_factory.mktemp("loaded"), **reference_data)
    report = jobs.query_store_sql(spark, input_dir, store_root).collect()
    return SimpleNamespace(
        given=input_dir, root=store_root, report=report, loaded=reference_data
    )


def test_table_schemas_in_new_session_match_declared_schemas(spark, run):
    session = spark.newSession()
    Catalog(session, run.root)
    for name, table in TABLES_BY_NAME.items():
        assert (
            session.table(name).schema.simpleString()
            == StructType.fromDDL(tables.SCHEMAS[table]).simpleString()
        )


def test_standing_controls_match_reference_queries(spark, run):
    for name, df in jobs.run_standing_controls(Catalog(spark, run.root)).items():
        assert_same_rows(
            collect_rows(cast_amounts_to_double(df)),
            run_reference_query(run.loaded, name),
        )


def test_single_day_star_view_sql_prunes_partitions_and_matches_reference(spark, run):
    expected = run_reference_query(run.loaded, "bi_star_view")
    day = max(row["run_date"] for row in expected)
    Catalog(spark, run.root)
    view_df = cast_amounts_to_double(
        spark.sql(
            jobs.read_sql_file("star_view"),
            {"first_day": day, "last_day": day, "blank": "(blank)"},
        )
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        dated_scans = re.findall(
            r"FileScan parquet \[[^]]*_date#.*", final_plan(view_df)
        )
    assert len(dated_scans) >= 5 and all(f">= {day}" in scan for scan in dated_scans)
    assert (
        sum(
            bool(re.search(rf"PartitionFilters: \[[^]]*>= {day}", scan))
            for scan in dated_scans
        )
        >= 4
    )
    assert_same_rows(
        collect_rows(view_df), [row for row in expected if row["run_date"] == day]
    )


def test_catalog_reflects_local_commits_immediately_and_external_commits_on_next_query(
    spark, data, frame, tmp_path
):
    store = open_store(
        spark, data(market_prices=[price(MON, "S", 1), price(TUE, "S", 2)]), tmp_path
    )
    catalog = Catalog(spark, tmp_path)
    total_query = "SELECT sum(price) FROM fact_price"
    pre_commit_df = spark.sql(total_query)
    store.publish(PRICES.replace(frame("market_prices", [price(TUE, "S", 20)]), [TUE]))
    assert (pre_commit_df.first()[0], spark.sql(total_query).first()[0]) == (3, 21)

    # Simulate another application's commit, which is visible here only as a new manifest.
    manifest = json.loads((tmp_path / "_manifests/000000002.json").read_text())
    manifest["tables"][PRICES.name]["parts"][str(MON)] = []
    (tmp_path / "_manifests/000000003.json").write_text(json.dumps(manifest))
    assert catalog.sql(total_query).first()[0] == 20


def test_catalog_supports_parameters_scripts_and_two_stores_in_one_session(spark, data):
    catalog_a, catalog_b = (
        Catalog(spark, open_store(spark, data(pools=[make_pool(pool, 7)])).root)
        for pool in ("it's; ok", "Q")
    )
    fee_query = "SELECT mgmt_fee_bps * {} FROM dim_pool WHERE pool_id = {}"
    assert catalog_a.sql(
        fee_query.format(":n", ":id"), {"n": Decimal("1.5"), "id": "it's; ok"}
    ).collect() == [(10.5,)]
    assert catalog_b.sql(fee_query.format("?", "?"), (2, "Q")).collect() == [(14,)]
    assert (
        catalog_b.sql(fee_query.format("?", "?"), (2, "x' OR '' = '")).collect() == []
    )
    script = r"""-- A comment; not a query.
        SELECT count(*) AS `a;b` FROM dim_pool WHERE pool_id = 'it\'s; ok' /* nor; this */;;
        SELECT count(nav_cad) + :more FROM fact_nav; -- the end"""
    assert [df.first()[0] for df in catalog_a.script(script, {"more": 5})] == [1, 5]
    assert catalog_a.has_table("Fact_NAV") and not catalog_a.has_table("nav")
    with pytest.raises(AnalysisException):
        catalog_a.sql("INSERT OVERWRITE dim_client VALUES ('C', 'x', 'y')")


def test_catalog_rejects_directory_without_store_and_leaves_it_unchanged(
    spark, tmp_path
):
    with pytest.raises(RefusedError, match="no store"):
        Catalog(spark, tmp_path)
    assert list(tmp_path.iterdir()) == []
