"""People's stored answers across team renames, and their deletion on request.

Answers are stored under a token made from pseudonym and team name (see
``functions.text.pseudonymize``). A renamed team therefore breaks the link to
its members' answers until they are carried over, and an erasure has to find a person's
tokens before it can find the answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.constants import STATUS_APPROVED
from pulseboard.functions import is_demo_team, pseudonymize, strip_ws
from pulseboard.operators.sifting import key_hash, sift
from pulseboard.sources.storage import materialize

#: Tables that hold something of a person, in the order of the report.
PERSONAL_TABLES = ("participants", "registrations", "signups", "deliveries", "responses", "roster_history")


def relink_responses(responses: DataFrame, participants: DataFrame, renames: DataFrame) -> DataFrame:
    """All ``responses`` after team ``renames`` (``old_name, new_name``), each under its person's new token.

    Adds ``relinked``: true where the token was that of somebody on the old
    team's roster and is now their new one, false where it stays although the team has a new
    name, and NULL for other teams. ``participants`` is the roster before the renames.
    People who differ only in outer white space share a token, so tokens are
    distinct and no response is repeated.
    """
    names = renames.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
    tokens = participants.join(names, F.col("team") == F.col("_old")).select(
        F.col("_old").alias("_of"), pseudonymize("pseudonym", "_old").alias("_before"), pseudonymize("pseudonym", "_new").alias("_after")
    ).where("_before is not null").distinct()
    moved = responses.join(names, F.col("team") == F.col("_old"), "left").join(
        tokens, (F.col("_old") == F.col("_of")) & (F.col("anon_token") == F.col("_before")), "left"
    )
    return moved.withColumns({
        "team": F.coalesce("_new", "team"),
        "anon_token": F.coalesce("_after", "anon_token"),
        "relinked": F.when(F.col("_new").isNotNull(), F.col("_after").isNotNull()),
    }).select(*responses.columns, "relinked")


def address(email: Column | str) -> Column:
    """An e-mail address in the form that addresses are compared in; NULL if nothing is left."""
    return F.nullif(F.lower(strip_ws(email)), F.lit(""))


def tokens_of(addresses: DataFrame, participants: DataFrame, registrations: DataFrame) -> DataFrame:
    """``address, token``: the tokens of each address in ``addresses``, unless somebody who stays has them too.

    An address has the tokens of its roster entries, and of its approved
    registrations, whose roster entries may be gone.
    """
    people = participants.select(address("email").alias("address"), pseudonymize("pseudonym", "team").alias("token"))
    approved = registrations.where(F.col("status") == STATUS_APPROVED).select(
        address("email").alias("address"), pseudonymize("pseudonym", "requested_team").alias("token")
    )
    own = people.unionByName(approved).join(addresses, "address", "left_semi").where("token is not null").distinct()
    staying = people.join(addresses, "address", "left_anti").select("token").distinct()
    return own.join(staying, "token", "left_anti").select("address", "token")


def erase_people(requests: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete everything that belongs to the e-mail addresses in ``requests.email``.

    ``tables`` holds the :data:`PERSONAL_TABLES`. Returns the account of it
    (``email, table_name, deleted`` for every address and table, zeros included) and the tables without
    the deleted rows. A row that several addresses reach counts for each. Rows
    are counted per address or token first, so one with very many rows does not weigh on the joins.
    Of the answers and memberships, only those that may belong to the addresses are shuffled.
    """
    addresses = requests.select(address("email").alias("address")).where("address is not null").distinct()
    tokens = materialize(tokens_of(addresses, tables["participants"], tables["registrations"]))
    gone = tokens.select(F.col("token").alias("_gone")).distinct()
    nothing = F.explode(F.array(*map(F.lit, PERSONAL_TABLES)))
    counts = addresses.select("address", nothing.alias("table_name"), F.lit(0).cast("long").alias("n"))
    by_token = {"responses": F.col("anon_token"), "roster_history": pseudonymize("pseudonym", "team")}
    left = {}
    for name in PERSONAL_TABLES:
        rows = tables[name]
        if name in by_token:
            keyed = rows.withColumn("_token", by_token[name])
            theirs, others = sift(keyed, key_hash("_token"), gone, key_hash("_gone"))
            found = theirs.where("_token is not null").groupBy(F.col("_token").alias("token")).agg(F.count("*").alias("n")).join(tokens, "token")
            left[name] = others.unionByName(theirs.join(gone, F.col("_token") == F.col("_gone"), "left_anti")).drop("_token")
        else:
            found = rows.groupBy(address("email").alias("address")).agg(F.count("*").alias("n")).join(addresses, "address", "left_semi")
            left[name] = rows.join(addresses, address(rows["email"]) == F.col("address"), "left_anti")
        counts = counts.unionByName(found.select("address", F.lit(name).alias("table_name"), "n"))
    account = counts.groupBy(F.col("address").alias("email"), "table_name").agg(F.sum("n").alias("deleted"))
    return account, left


def consent_audit(participants: DataFrame, registrations: DataFrame, responses: DataFrame) -> DataFrame:
    """Since when each participant's consent is on record, and how many answers were stored without it.

    Returns ``pseudonym, team, email, consented_at, answers, unproven``, one row per roster
    entry outside the demo team. Consent is the earliest one registered under the person's address.
    Answers without a time, or before consent, are unproven; without consent, all are.
    Answers are counted by token and consent first and then joined with the roster.
    """
    consents = registrations.groupBy(address("email").alias("_address")).agg(F.min("consented_at").alias("consented_at"))
    people = participants.where(~is_demo_team("team")).select("pseudonym", "team", "email").join(
        consents.where("_address is not null and consented_at is not null"), address("email") == F.col("_address"), "left"
    ).withColumn("_token", pseudonymize("pseudonym", "team"))
    since = people.select(F.col("_token").alias("_by"), F.col("consented_at").alias("_since")).distinct()
    proven = F.coalesce(F.col("submitted_at") >= F.col("_since"), F.lit(False))
    counts = responses.select("anon_token", "submitted_at").join(since, F.col("anon_token") == F.col("_by")).groupBy("_by", "_since").agg(
        F.count("*").alias("answers"), F.count_if(~proven).alias("unproven")
    )
    none = F.lit(0).cast("long")
    return people.join(counts, (F.col("_token") == F.col("_by")) & F.col("consented_at").eqNullSafe(F.col("_since")), "left").select(
        "pseudonym", "team", "email", "consented_at", F.coalesce("answers", none).alias("answers"), F.coalesce("unproven", none).alias("unproven")
    )
