"""Schemas of the sale payload and of the stored tables.

Column names are the stored ones: French words kept from the tables that the
dashboard and downstream readers already use (vente = sale, client = customer,
produit = product, montant = line amount, quantite = quantity, pays = country,
annee/mois/jour/heure = year/month/day/hour, jour_semaine = weekday).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a sale payload, in the order the producer writes them.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("vente_id", T.IntegerType()),
    ("client_id", T.IntegerType()),
    ("produit_id", T.IntegerType()),
    ("timestamp", T.StringType()),
    ("quantite", T.IntegerType()),
    ("montant", T.DoubleType()),
    ("client_nom", T.StringType()),
    ("produit_nom", T.StringType()),
    ("categorie", T.StringType()),
    ("pays", T.StringType()),
    ("segment", T.StringType()),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]
PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAYLOAD_FIELDS])

# Envelope columns carried next to the payload for lineage.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("kafka_timestamp", T.TimestampType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
]

DECODED_FIELDS = PAYLOAD_FIELDS + LINEAGE_FIELDS

BRONZE_FIELDS = DECODED_FIELDS + [
    ("date_ingestion", T.TimestampType()),
    ("jour", T.DateType()),
]

CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("jour", T.IntegerType()),
    ("annee", T.IntegerType()),
    ("mois", T.IntegerType()),
    ("jour_semaine", T.StringType()),
    ("heure", T.IntegerType()),
]

CLEAN_FIELDS = DECODED_FIELDS + [("date_ingestion", T.TimestampType())] + CALENDAR_FIELDS + [
    ("processed_at", T.TimestampType()),
]

MONTHLY_FIELDS: list[tuple[str, T.DataType]] = [
    ("categorie", T.StringType()),
    ("pays", T.StringType()),
    ("mois", T.IntegerType()),
    ("nombre_ventes", T.LongType()),
    ("chiffre_affaires", T.DoubleType()),
    ("panier_moyen", T.DoubleType()),
    ("clients_uniques", T.LongType()),
    ("processed_at", T.TimestampType()),
]

PRODUCT_SUMMARY_FIELDS: list[tuple[str, T.DataType]] = [
    ("produit_nom", T.StringType()),
    ("categorie", T.StringType()),
    ("ventes_count", T.LongType()),
    ("revenue_total", T.DoubleType()),
    ("quantite_moyenne", T.DoubleType()),
]

HOURLY_FIELDS: list[tuple[str, T.DataType]] = [
    ("heure", T.IntegerType()),
    ("ventes_count", T.LongType()),
    ("revenue_total", T.DoubleType()),
]

# Envelope of a message as a topic reader returns it.
ENVELOPE_FIELDS: list[tuple[str, T.DataType]] = [
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("timestampType", T.IntegerType()),
]


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def names(fields: list[tuple[str, T.DataType]]) -> list[str]:
    return [n for n, _ in fields]


ENVELOPE_SCHEMA = struct(ENVELOPE_FIELDS)
BRONZE_SCHEMA = struct(BRONZE_FIELDS)
CLEAN_SCHEMA = struct(CLEAN_FIELDS)
MONTHLY_SCHEMA = struct(MONTHLY_FIELDS)
PRODUCT_SUMMARY_SCHEMA = struct(PRODUCT_SUMMARY_FIELDS)
HOURLY_SCHEMA = struct(HOURLY_FIELDS)
