"""What the quarantine keeps of each message."""

from caisse.operators.clean import keep_rejected_raw, quarantine
from caisse.operators.decode import decode_messages
from helpers import envelope, sale


def test_payloads_are_only_kept_for_rejected_messages(spark):
    rows = decode_messages(envelope(spark, [sale(), sale(montant=-1.0), sale(vente_id=None)]), keep_raw=True)
    kept = keep_rejected_raw(rows)
    assert [r.raw_value is None for r in kept.orderBy("offset").collect()] == [True, False, False]
    assert sorted(quarantine(kept).collect()) == sorted(quarantine(rows).collect())
