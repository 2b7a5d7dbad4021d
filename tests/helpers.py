"""Builders of small envelope tables for tests."""

import datetime as dt

from caisse.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def envelope(spark, payloads, partition=0, start_offset=100, step_seconds=1):
    """Envelope rows with the given payload texts (None for a null value), consecutive offsets."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else p.encode("utf-8")
        rows.append((None, value, "pos-sales", partition, start_offset + i,
                     T0 + dt.timedelta(seconds=i * step_seconds), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def sale(vente_id=1, client_id=7, produit_id=3, timestamp="2025-03-01T11:59:00", quantite=1, montant=9.99,
         categorie="Mode", pays="France", segment="Particulier", extra=""):
    """A payload text; None values are written as JSON null."""
    import json

    fields = {"vente_id": vente_id, "client_id": client_id, "produit_id": produit_id, "timestamp": timestamp,
              "quantite": quantite, "montant": montant, "client_nom": "Nom Client", "produit_nom": "Produit",
              "categorie": categorie, "pays": pays, "segment": segment}
    text = json.dumps(fields)
    return text[:-1] + extra + "}" if extra else text
