"""Tests for audit queries on small synthetic datasets."""

import math
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import functions as F

from sitetally.ledgers import CONTRACTS, INVOICES
from sitetally.operators.audit import duplicates, prices, queries, sampling, vendors
from sitetally.operators.views import queries as views
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_staged_ledgers
from tests.builders import make_df, ledgers
from tests.compare import collect_as_text, collect_multiset


def test_budgeted_and_unbudgeted_spend_sum_to_total_invoiced(spark, odd_dir):
    def sum_invoiced(df, amount_col="total_invoiced"):
        return df.agg(F.sum(amount_col)).first()[0]

    spend_dfs = (
        queries.unbudgeted_spend(spark, odd_dir),
        views.unified_cost(spark, odd_dir),
    )
    expected_total = sum_invoiced(
        read_staged_ledgers(spark, odd_dir).invoices, "invoice_amount"
    )
    assert sum(map(sum_invoiced, spend_dfs)) == expected_total


def test_clusters_invoices_by_number_or_amount_within_vendor(spark):
    records = """\
INV-1,,,,1,100,2024-01-01
inv 1,,,,1,250,2024-03-01
X-9,,,,1,250,2024-03-08
X-10,,,,1,250,2024-03-16
INV-1,,,,2,250,2024-03-08
CN-1,,,,1,-5,2024-03-08
CN-2,,,,1,-5,2024-03-08
--,,,,1,7
//,,,,1,7
//,,,,1,7
"""
    clusters_df = duplicates.suspect_invoice_clusters(make_df(spark, INVOICES, records))
    assert sorted(collect_as_text(clusters_df)) == [
        "1 INV-1 INV-1 3",
        "1 X-9 INV-1 3",
        "1 inv 1 INV-1 3",
    ]


def test_long_chain_and_skewed_date_form_one_cluster(spark):
    day_offsets = [7 * week for week in range(100)] + [350] * 3000
    rows = [
        {
            "invoice_number": f"B{number:04d}",
            "vendor_id": 1,
            "invoice_amount": 500,
            "invoice_date": date(2021, 1, 1) + timedelta(day_offset),
        }
        for number, day_offset in enumerate(day_offsets)
    ]
    clusters_df = duplicates.suspect_invoice_clusters(make_df(spark, INVOICES, rows))
    assert collect_multiset(clusters_df.select("cluster_number", "cluster_size")) == {
        ("B0000", 3100): 3100
    }


def test_groups_vendor_ids_transitively_by_name(spark):
    vendor_names = [
        (5, "Acme Co."),
        (3, "ACME  CO"),
        (3, "Birch"),
        (9, "birch,"),
        (7, "."),
        (8, " "),
    ]
    rows = [
        {"vendor_id": vendor_id, "vendor_name": name, "revised_contract_value": 10}
        for vendor_id, name in [*vendor_names, (6, None), (None, "Birch")]
    ]
    assert sorted(
        collect_as_text(vendors.vendor_identity_groups(make_df(spark, CONTRACTS, rows)))
    ) == [
        "3 3 3 40.00",
        "5 3 3 40.00",
        "6 6 1 10.00",
        "7 7 1 10.00",
        "8 8 1 10.00",
        "9 3 3 40.00",
    ]


def test_overrun_uses_daily_totals_and_can_be_resolved_by_credit(spark):
    input_ledgers = ledgers(
        spark,
        purchase_orders="PO1,,P1,,,100\nPO2,,P1,,,100",
        vendor_invoices=",PO1,,,,150,2024-01-01\n,PO1,,,,-60,2024-01-01\n"
        ",PO2,,,,100,2024-01-01\n,PO2,,,,1,2024-01-02\n,PO2,,,,-1,2024-01-03",
    )
    overruns_df = prices.po_overrun_date(input_ledgers)
    assert collect_as_text(overruns_df) == [
        "PO2 P1 100.00 2024-01-02 101.00 100.00 False"
    ]


def test_price_spike_flags_material_invoices_over_ten_percent_above_prior_prices(spark):
    cases = {
        "risen": ("STR-220.01", [110, 90, 110.01]),
        "doubled": ("MEP-310", [100, 100, 200]),
        "at_limit": ("STR-220", [100, 100, 110]),
        "instalments": ("STR-220", [500, 500, 500]),
        "credited": ("STR-220", [100, -50, 100]),
        "fees": ("FEE-810", [100, 100, 200]),
    }
    orders, invoices = [], []
    for vendor_id, (po_number, (cost_code, amounts)) in enumerate(cases.items()):
        orders.append(f"{po_number},,P1,{cost_code},{vendor_id},1000")
        invoices += [
            f"A-{month},{po_number},,,,{amount},2024-0{month}-01"
            for month, amount in enumerate(amounts, 1)
        ]
    orders.append("reordered,,P1,STR-220,3,1000")
    invoices += ["B,reordered,,,,600,2024-05-01", "a 3,doubled,,,,200,2024-04-01"]
    input_ledgers = ledgers(
        spark, purchase_orders="\n".join(orders), vendor_invoices="\n".join(invoices)
    )

    def collect_spikes(settings):
        columns = ["po_number", "price", "earlier_price", "price_rise_pct"]
        return sorted(
            collect_as_text(
                prices.material_price_spike(input_ledgers, settings).select(columns)
            )
        )

    assert collect_spikes(JUNE_CLOSE) == [
        "doubled 200.00 100.00 100.00",
        "reordered 600.00 500.00 20.00",
        "risen 110.01 100.00 10.01",
    ]
    assert collect_spikes(replace(JUNE_CLOSE, material_codes=["FEE"])) == [
        "fees 200.00 100.00 100.00"
    ]


def test_audit_sample_is_deterministic_and_weighted_by_amount(spark, data_dir):
    invoices_df = read_staged_ledgers(spark, data_dir).invoices
    sample = collect_multiset(sampling.audit_sample_by_value(invoices_df))
    assert sample == collect_multiset(
        sampling.audit_sample_by_value(invoices_df.union(invoices_df).repartition(5))
    )
    assert sample != collect_multiset(
        sampling.audit_sample_by_value(invoices_df, seed=1)
    )
    assert set(sample.values()) == {1}

    sampled_rows = {row[:-1] for row in sample}
    paid_rows = invoices_df.filter(
        "payment_status = 'Paid' AND invoice_amount > 0"
    ).collect()
    probabilities = {
        tuple(row): min(1, float(row.invoice_amount) / 1e8) for row in paid_rows
    }
    assert (
        {row for row, prob in probabilities.items() if prob == 1}
        <= sampled_rows
        <= probabilities.keys()
    )
    for threshold in (0.01, 0.1, 1):
        expected = sum(prob for prob in probabilities.values() if prob < threshold)
        assert abs(
            sum(probabilities[row] < threshold for row in sampled_rows) - expected
        ) < 4 * math.sqrt(expected)
