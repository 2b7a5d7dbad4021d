"""One agreed spelling for names that sales carry in several.

Spellings are counted once per distinct text, so accents are composed (which Spark has no function for)
on a short list of texts and never per sale. The agreed spellings then join back to the sales.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caisse.operators.clean import WITH_CLEAN_SQL

NAMES = ("produit_nom", "categorie", "pays", "segment")
# Lists that a business keeps short: their spellings go to every task, so that sales need no shuffle by country.
SHORT_LISTS = ("categorie", "pays", "segment")
BLANKS = " \t\n\x0b\x0c\r"


@F.pandas_udf(StringType())
def tidy(texts: pd.Series) -> pd.Series:
    """Texts with composed accents and without white space at the ends; null when nothing is left."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text).strip(BLANKS) or None, na_action="ignore")


def agreed_spellings(sales: DataFrame, columns: tuple[str, ...] = NAMES) -> DataFrame:
    """(``column``, ``text``, ``agreed``) for every text that occurs in the columns and is not blank.

    Texts that differ only in case, white space at the ends or composition of accents are the same name.
    It is spelled as most sales have it; of equally frequent spellings the first in code point order.
    """
    texts = sales.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])).alias("_t"))
    counted = texts.where("_t.text is not null").groupBy("_t.column", "_t.text").count()
    named = counted.withColumn("spelling", tidy("text")).where("spelling is not null").withColumn("name", F.lower("spelling"))
    votes = named.groupBy("column", "name", "spelling").agg(F.sum("count").alias("votes"))
    agreed = votes.groupBy("column", "name").agg(F.min_by("spelling", F.struct(-F.col("votes"), "spelling")).alias("agreed"))
    return named.join(agreed, ["column", "name"]).select("column", "text", "agreed")


def conform(sales: DataFrame, columns: tuple[str, ...] = NAMES) -> DataFrame:
    """The same rows with the agreed spelling in each of the columns; blank texts become null."""
    spellings = agreed_spellings(sales, columns)
    out = sales
    for column in columns:
        own = spellings.where(F.col("column") == column).select(F.col("text").alias("_text"), F.col("agreed").alias("_agreed"))
        own = F.broadcast(own) if column in SHORT_LISTS else own
        out = out.join(own, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_agreed")).drop("_text", "_agreed")
    return out.select(sales.columns)


def conformed_sales(clean: DataFrame) -> DataFrame:
    """Clean sales with one spelling for each product, category, country and segment."""
    columns = ["partition", "offset", "vente_id", "client_id", "produit_id", *NAMES, "quantite", "montant"]
    return conform(clean.select(*columns))


_BLANKS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _agreed_sql(column: str) -> str:
    tidy_text = f"nullif(trim(nfc_normalize({column}), {_BLANKS_SQL}), '')"
    return f"""{column}_names AS (
  SELECT lower(t) AS name, arg_min(t, (-votes, encode(t))) AS agreed
  FROM (SELECT {tidy_text} AS t, COUNT(*) AS votes FROM clean GROUP BY t) WHERE t IS NOT NULL GROUP BY name)"""


def _agreed_join_sql(column: str) -> str:
    return f"LEFT JOIN {column}_names ON {column}_names.name = lower(trim(nfc_normalize(clean.{column}), {_BLANKS_SQL}))"


# Reference SQL (DuckDB): a CTE ``conformed`` of clean sales with agreed spellings, over sale_messages.
WITH_CONFORMED_SQL = WITH_CLEAN_SQL.rstrip() + ",\n" + ",\n".join(map(_agreed_sql, NAMES)) + f""",
conformed AS (
  SELECT clean.* EXCLUDE ({", ".join(NAMES)}), {", ".join(f"{c}_names.agreed AS {c}" for c in NAMES)}
  FROM clean {" ".join(map(_agreed_join_sql, NAMES))})
"""

CONFORMED_SALES_SQL = WITH_CONFORMED_SQL + """
SELECT "partition", "offset", vente_id, client_id, produit_id, produit_nom, categorie, pays, segment, quantite, montant FROM conformed
"""
