"""Publishing: all-or-nothing, repeatable, resumable, never appending a file twice."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kennel.plans import mart_state
from kennel.plans.ingest import ingest_sale_files, load_audit, redelivered_files
from kennel.schemas import MARTS, STAR_TABLES
from kennel.sources.staging import read_staging

PUBLISHED = (*STAR_TABLES, "v_country", *[m for m, _, _ in MARTS])


def test_a_new_row_can_replace_a_survivor_but_not_its_key(spark, data_dir, scratch):
    staging = read_staging(spark, f"{data_dir}/sf0.001").checkpoint()
    first = staging.orderBy("customer_email").limit(1)
    state = mart_state.state_of(staging)
    email = first.first().customer_email
    # Made up: an earlier id makes this row the survivor, and a new e-mail sorts before all.
    new = first.withColumn("id", F.lit(-1).cast("long")).withColumn("customer_country", F.lit("Nowhere"))
    grown = mart_state.extended(state, new.unionByName(new.withColumn("customer_email", F.lit("!new"))))
    old = {r.customer_email: r.customer_id for r in state.members["dim_customer"].collect()}
    now = {r.customer_email: (r.customer_id, r.customer_country) for r in grown.members["dim_customer"].collect()}
    assert now[email] == (old[email], "Nowhere")
    assert now["!new"] == (len(old) + 1, "Nowhere")
