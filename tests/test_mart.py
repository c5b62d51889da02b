"""Tests for incremental sales mart loads: late data, stable keys, idempotency and failure recovery."""

import pytest

from shoptrail.catalog import load_sql
from shoptrail.plans.commerce.mart import SalesMart
from shoptrail.sources.dataset import Dataset
from tests.comparing import assert_equals_sql
from tests.samples import NOON, at, make_df, hit, collect_sorted_tuples

LATER = at(days=30)


def bought(sku: str, order_id: str = "t", **fields) -> dict:
    return hit(
        **{"product_sku": sku, "transaction_id": order_id, "action_type": 6, **fields}
    )


@pytest.fixture
def mart(spark, tmp_path) -> SalesMart:
    return SalesMart(spark, str(tmp_path))


def test_late_rows_update_lines_and_products_but_preserve_surrogate_keys(spark, mart):
    first_batch = [
        bought("m", product_name="Mug", product_category="Cups/", product_quantity=2.0),
        bought("c", action_type=7, product_refund_amount=5.0, currency_code="EUR"),
    ]
    second_batch = [
        bought(
            "m", visitor="w", hit_time=at(days=-9), product_name="Old", loaded_at=LATER
        ),
        hit(product_sku="m", product_name="Tall mug", hit_time=LATER),
        bought("c", hit_time=LATER, product_quantity=1.0),
        hit(product_sku="a", hit_time=LATER),
    ]
    mart.load(make_df(spark, first_batch))
    assert collect_sorted_tuples(mart.sales(), "product_sku", "product_key") == [
        ("m", 2)
    ]

    mart.load(make_df(spark, second_batch))
    assert collect_sorted_tuples(mart.sales()) == [
        ("t", "c", 1, None, None, LATER, "v", None, 1.0, None, 5.0),
        ("t", "m", 2, "Tall mug", "Cups/", at(days=-9), "w", None, 2.0, None, 0.0),
    ]
    keys = collect_sorted_tuples(mart.products.read(), "product_sku", "product_key")
    assert keys == [("a", 3), ("c", 1), ("m", 2)]


def test_new_lines_are_appended_and_rerun_is_noop(spark, mart, tmp_path):
    hits_df = make_df(spark, [bought("m"), bought("m", "u", loaded_at=LATER)])
    mart.load(hits_df, loaded_before=LATER)
    initial_dirs = set(mart.order_lines.folders())
    mart.load(hits_df)
    assert initial_dirs < set(mart.order_lines.folders())

    files = set(tmp_path.rglob("*"))
    mart.load(hits_df)
    mart.load(hits_df, loaded_before=LATER)
    assert set(tmp_path.rglob("*")) == files


def test_load_can_be_retried_after_failure_between_table_writes(
    spark, mart, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("the store is away")

    hits_df = make_df(spark, [bought("m"), bought("c", loaded_at=LATER)])
    mart.load(hits_df, loaded_before=LATER)
    monkeypatch.setattr(mart.order_lines, "replace", raise_os_error)
    with pytest.raises(OSError):
        mart.load(hits_df)
    assert collect_sorted_tuples(mart.sales(), "product_sku", "ordered_at") == [
        ("m", NOON)
    ]

    restarted_mart = SalesMart(spark, str(tmp_path))
    restarted_mart.load(hits_df)
    assert collect_sorted_tuples(
        restarted_mart.sales(), "product_sku", "product_key"
    ) == [("c", 2), ("m", 1)]


def test_incremental_loads_match_full_load(spark, mart, awkward_shop):
    hits_df = Dataset(spark, awkward_shop).hits()
    for (cutoff,) in collect_sorted_tuples(hits_df, "loaded_at")[::400]:
        mart.load(hits_df, loaded_before=cutoff)
    mart.load(hits_df)
    assert_equals_sql(mart.sales(), load_sql("order_lines_with_products"), awkward_shop)
