"""Account sign-up screening, registration and role changes.

Requests are judged one by one in submission order, and a request is refused when
an *earlier accepted* request took its username or email. That makes acceptance a
greedy choice over a conflict graph (requests sharing a username or an email), which
is computed in rounds rather than one request at a time:

In each round, a pending request is accepted when it is the earliest pending request
of both its username and its email group and no accepted request shares either; it
is refused when an accepted request shares its username or email. The earliest
pending request overall is always decided, so the rounds end, and the result equals
the one-by-one replay. Each round is two aggregations (by username, by email) over
the pending requests; rounds are checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

MIN_USERNAME = 3

_PENDING, _ACCEPTED, _REFUSED = "pending", "accepted", "refused"


def _greedy_accept(eligible: DataFrame) -> DataFrame:
    """Accepted signup ids among requests that pass every check but conflicts."""
    ensure_checkpoint_dir(eligible.sparkSession)
    state = eligible.select("signup_id", "username", "email", "_ord",
                            F.lit(_PENDING).alias("_st")).checkpoint()
    while True:  # the earliest pending request settles in every round
        if state.where(F.col("_st") == _PENDING).isEmpty():
            return state.where(F.col("_st") == _ACCEPTED).select("signup_id")
        live = state.where(F.col("_st") != _REFUSED)
        pending_ord = F.when(F.col("_st") == _PENDING, F.col("_ord"))
        by_user = live.groupBy("username").agg(
            F.min(pending_ord).alias("_lead_u"), F.bool_or(F.col("_st") == _ACCEPTED).alias("_taken_u"))
        by_mail = live.groupBy("email").agg(
            F.min(pending_ord).alias("_lead_e"), F.bool_or(F.col("_st") == _ACCEPTED).alias("_taken_e"))
        judged = state.join(by_user, "username", "left").join(by_mail, "email", "left")
        taken = F.coalesce(F.col("_taken_u"), F.lit(False)) | F.coalesce(F.col("_taken_e"), F.lit(False))
        leads = (F.col("_ord") == F.col("_lead_u")) & (F.col("_ord") == F.col("_lead_e"))
        state = judged.select(
            "signup_id", "username", "email", "_ord",
            F.when(F.col("_st") != _PENDING, F.col("_st"))
             .when(taken, F.lit(_REFUSED))
             .when(leads, F.lit(_ACCEPTED))
             .otherwise(F.lit(_PENDING)).alias("_st")).checkpoint()


def validate_accounts(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Screen sign-up requests in (submitted_at, signup_id) order; first failure wins.

    Checks: username shorter than 3 code points; email without '@' or without '.'
    after its last '@'; username taken by a user or an earlier accepted request;
    email taken likewise. Comparisons are exact (case-sensitive, untrimmed).
    """
    names = users.select("username").distinct().withColumn("_user_name", F.lit(True))
    mails = users.select("email").distinct().withColumn("_user_mail", F.lit(True))
    req = (signups.withColumn("_ord", F.struct("submitted_at", "signup_id"))
           .join(names, "username", "left").join(mails, "email", "left"))
    domain = F.substring_index(F.col("email"), "@", -1)
    static = (F.when(F.length("username") < MIN_USERNAME, F.lit("username_too_short"))
              .when(~F.col("email").contains("@") | ~domain.contains("."), F.lit("invalid_email"))
              .when(F.col("_user_name").isNotNull(), F.lit("username_taken")))
    req = req.withColumn("_static", static)
    candidates = req.where(F.col("_static").isNull())
    eligible = candidates.where(F.col("_user_mail").isNull())
    accepted = _greedy_accept(eligible).withColumn("_ok", F.lit(True))
    winners = candidates.join(accepted, "signup_id").select(
        F.col("username").alias("_wu"), F.col("email").alias("_we"), F.col("_ord").alias("_word"))
    by_name = winners.groupBy(F.col("_wu").alias("username")).agg(F.min("_word").alias("_name_ord"))
    judged = req.join(accepted, "signup_id", "left").join(by_name, "username", "left")
    reason = (F.when(F.col("_static").isNotNull(), F.col("_static"))
              .when(F.col("_ok"), F.lit(None).cast("string"))
              .when(F.col("_name_ord") < F.col("_ord"), F.lit("username_taken"))
              .otherwise(F.lit("email_taken")))
    return judged.select(
        "signup_id", "username", "email",
        F.coalesce(F.col("display_name"), F.col("username")).alias("display_name"),
        F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"),
        reason.alias("reject_reason"))


def register_accounts(users: DataFrame, screened: DataFrame) -> DataFrame:
    """The loaded users followed by the accepted sign-ups, with where each came from."""
    loaded = users.select("username", "email", "display_name", "role",
                          F.when(F.col("is_placeholder"), F.lit("placeholder"))
                          .otherwise(F.lit("export")).alias("source"))
    signed = screened.where("accepted").select(
        "username", "email", "display_name", F.lit("customer").alias("role"),
        F.lit("signup").alias("source"))
    return loaded.unionByName(signed)


def promote_admin(users: DataFrame, username: str) -> DataFrame:
    """Give ``username`` the admin role; raise for an unknown username."""
    if users.where(F.col("username") == username).isEmpty():
        raise ValueError(f"unknown username: {username!r}")
    return users.select("username", "email", "display_name",
                        F.when(F.col("username") == username, F.lit("admin"))
                        .otherwise(F.col("role")).alias("role"))
