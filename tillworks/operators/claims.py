"""Enforce the unique email and phone constraints on new accounts, in request order.

A request that conflicts on either value reserves neither, which may free its other value for a
later request. A single `min` per value is therefore not enough, and conflicts are resolved in
passes: a request wins if it is the earliest remaining one for both of its values, and requests that
conflict with it are eliminated. Two passes resolve a heavily contended value. The remaining
requests form conflict chains, which are processed in parallel, each in request order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import folded
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.requests import DUPLICATE, is_pending, settle
from tillworks.sources.scratch import materialize

CONTACT_COLUMNS = ("email", "phone")


def encode_claims(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Encode the contacts of pending requests as integer labels, one per distinct value.

    Matching is case- and accent-insensitive. `accounts` are the existing accounts, each reserving
    its contacts up to queue position `died`; `<contact>_taken` flags a conflict with one of them.
    `wanted_until` is the ID of the last request for either of a request's values.
    """

    def unpivot_contacts(df: DataFrame, id_column: str) -> DataFrame:
        contacts = df.unpivot(id_column, list(CONTACT_COLUMNS), "kind", "value").where(
            "value IS NOT NULL"
        )
        return contacts.withColumn("value", folded("value"))

    requested_contacts = unpivot_contacts(requests.where(is_pending()), "request_id")
    contact_labels = (
        union_all([requested_contacts, unpivot_contacts(accounts, "died")])
        .groupBy("kind", "value")
        .agg(
            F.min("request_id").alias("label"),
            F.max("request_id").alias("wanted_until"),
            F.max("died").alias("held_until"),
        )
        .where("label IS NOT NULL")
    )
    agg_exprs = ["max(wanted_until) AS wanted_until"]
    for kind in CONTACT_COLUMNS:
        kind_filter = f"FILTER (WHERE kind = '{kind}')"
        agg_exprs.append(f"coalesce(max(label) {kind_filter}, request_id) AS {kind}")
        agg_exprs.append(
            f"count_if(request_id <= held_until) {kind_filter} > 0 AS {kind}_taken"
        )
    encoded = splittable_join(requested_contacts, contact_labels, ["kind", "value"])
    return materialize(encoded.groupBy("request_id").agg(*map(F.expr, agg_exprs)))


def _earliest_for_both_contacts(pending: DataFrame) -> DataFrame:
    earliest_requests = (
        pending.unpivot(["request_id"], list(CONTACT_COLUMNS), "kind", "label")
        .groupBy("kind", "label")
        .agg(F.min("request_id").alias("request_id"))
        .groupBy("request_id")
        .count()
        .where(F.col("count") == len(CONTACT_COLUMNS))
    )
    return pending.join(earliest_requests, "request_id", "left_semi")


def _resolve_claim_chains(pending: DataFrame) -> DataFrame:
    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_chain, held_until = None, {}
        for batch in batches:
            winner_mask = []
            for claim in batch.itertuples():
                if claim.chain != current_chain:
                    current_chain, held_until = claim.chain, {}
                contacts = (("email", claim.email), ("phone", claim.phone))
                position = claim.request_id
                winner_mask.append(
                    all(
                        held_until.get(contact, position - 1) < position
                        for contact in contacts
                    )
                )
                if winner_mask[-1]:
                    held_until.update(dict.fromkeys(contacts, claim.died))
            yield batch[winner_mask].drop(columns="chain")

    chains = connected_components(pending.select(*CONTACT_COLUMNS)).toDF(
        "email", "chain"
    )
    return (
        splittable_join(pending, chains, "email", "left")
        .withColumn("chain", F.coalesce("chain", "email"))
        .repartition("chain")
        .sortWithinPartitions("chain", "request_id")
        .mapInPandas(resolve_partition, pending.schema)
    )


def _find_covered_claims(claims: DataFrame, winners: DataFrame, kind: str) -> DataFrame:
    """Return IDs of claims made while a winner (possibly the same claim) reserves their contact."""
    reservations = winners.select(
        kind, F.col("request_id").alias("since"), F.col("died").alias("until")
    )
    joined = splittable_join(claims.select("request_id", kind), reservations, kind)
    return joined.where("request_id BETWEEN since AND until").select("request_id")


def _find_winning_claims(pending: DataFrame) -> DataFrame:
    # A value's label is the ID of its earliest request, so the first pass needs no join.
    winners_by_pass = [pending.where("email = request_id AND phone = request_id")]
    for find_winners in (_earliest_for_both_contacts, _resolve_claim_chains):
        resolved_ids = union_all(
            _find_covered_claims(pending, winners_by_pass[-1], kind)
            for kind in CONTACT_COLUMNS
        )
        pending = materialize(pending.join(resolved_ids, "request_id", "left_anti"))
        if pending.isEmpty():
            break
        winners_by_pass.append(materialize(find_winners(pending)))
    return union_all(winners_by_pass)


def reject_taken_contacts(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Reject pending requests whose email or phone is already in use at their queue position.

    `claims` is the output of `encode_claims` plus `died`, the queue position up to which each new
    account would reserve its contacts.
    """
    candidates = claims.where("NOT email_taken AND NOT phone_taken")
    winners = _find_winning_claims(
        candidates.select("request_id", "died", *CONTACT_COLUMNS)
    )
    flags = union_all(
        [
            claims.selectExpr("request_id", "email_taken AS email_held"),
            _find_covered_claims(claims, winners, "email").withColumn(
                "email_held", F.lit(True)
            ),
            winners.select("request_id", F.lit(True).alias("won")),
        ]
    )
    has_email_conflict = F.when(F.count("won") == 0, F.bool_or("email_held")).alias(
        "lost_email"
    )
    validated = requests.join(
        flags.groupBy("request_id").agg(has_email_conflict), "request_id", "left"
    )
    validated = settle(validated, f"{DUPLICATE}_email", F.col("lost_email"))
    return settle(validated, f"{DUPLICATE}_phone", ~F.col("lost_email")).drop(
        "lost_email"
    )
