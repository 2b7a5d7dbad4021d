"""Refunds and the sales they take back, matched one by one as a check."""

from collections import defaultdict

import pytest

from caisse.operators.refund_matching import REFUNDABLE_LINES_SQL, match_refunds
from caisse.operators.decode import decode_messages
from caisse.plans import reports
from caisse.testing import duckdb_rows
from helpers import envelope, sale


def one_by_one(lines):
    open_sales, found = defaultdict(list), set()
    for partition, offset, client, product, amount in lines:
        known = client is not None and product is not None
        if amount > 0:
            open_sales[client, product, amount].append((partition, offset))
        else:
            sales = open_sales[client, product, -amount] if known else []
            found.add((partition, offset, client, product, amount, *(sales.pop() if sales else (None, None))))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refunds_take_the_latest_open_sale(spark, data_root, name):
    found = [tuple(r) for r in reports.refund_matches(spark, f"{data_root}/{name}").collect()]
    assert len(found) == len(set(found)) and set(found) == one_by_one(duckdb_rows(f"{data_root}/{name}", REFUNDABLE_LINES_SQL)[1])
    assert any(r[5] is not None for r in found) or name == "odd"


def test_refunds_before_between_and_after_sales(spark):
    amounts = [-5, 5, 5, -5, 5, -5, -5, -5, 5, -5, 7, -7.001, -5]
    payloads = [sale(vente_id=k, montant=a) for k, a in enumerate(amounts)]
    found = match_refunds(decode_messages(envelope(spark, payloads + payloads[:4], start_offset=0), keep_raw=True)).collect()
    expected = one_by_one([(0, k, 7, 3, round(a, 2)) for k, a in enumerate(amounts)])
    assert {tuple(r) for r in found} == expected and len(found) == 8
