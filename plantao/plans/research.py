"""Procedures for research: no patient names, but one patient's sessions can still be linked."""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from plantao.functions.text import name_key
from plantao.plans.feed import Feed
from plantao.session import state_dir
from plantao.sources import store

PUBLISHED = ["company_id", "hospital_name", "procedure_date", "procedure_type", "classification", "access_type",
             "status", "patient_new"]


def keyed_digest(secret: str, tenant: Column, name: Column) -> Column:
    """HMAC-SHA256 of a tenant and a name; null for a null name.

    The secret travels inside the function, not as a literal, because query plans
    are shown and logged with their literals.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @pandas_udf("string")
    def patient_key(tenants: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([None if n is None else hmac.new(key, json.dumps([t, n]).encode(), hashlib.sha256).hexdigest()
                          for t, n in zip(tenants, names)], dtype=object)
    return patient_key(tenant, name)


def without_identities(procedures: DataFrame, secret: str) -> DataFrame:
    """The published columns of every procedure and a patient_key that only the secret's holder can work out."""
    name = F.nullif(name_key(F.col("patient_name")), F.lit(""))
    return procedures.withColumn("_name", name).select(
        "company_id", keyed_digest(secret, F.col("company_id"), F.col("_name")).alias("patient_key"), *PUBLISHED[1:])


def research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write the synced procedures without patient identities as a table of their own, and return it.

    Extracts made with the same secret can be linked with each other.  Without
    one, a secret is drawn for this extract alone and then forgotten.
    """
    rows = without_identities(Feed(spark, root).backfilled(), secret or secrets.token_hex(32))
    table = f"{state_dir(spark, 'research_extract', root)}/procedures"
    return spark.read.schema(rows.schema).parquet(store.write_snapshot(rows, table, store.new_version()))
