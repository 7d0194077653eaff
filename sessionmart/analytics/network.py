"""User network analytics: guest conversions, referral chains and collaboration groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.numbers import null_to_zero
from sessionmart.operators.graphs import connected_components, describe_forest
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.running import with_earlier_aggregate
from sessionmart.session import materialize


def guest_conversion(
    users: DataFrame, participants: DataFrame, fact: DataFrame
) -> DataFrame:
    """Find users who joined completed recordings as anonymous guests before signing up, matched by email.

    Many users and visits can share a placeholder email, so a direct join could explode. Instead, both are unioned into
    one timeline per email, and each sign-up takes the running count of earlier visits.
    """
    guests = participants.filter("user_sk IS NULL AND guest_email IS NOT NULL")
    visits = join_lookup(
        guests, fact.select("recording_sk", "host_user_sk"), ["recording_sk"], "inner"
    ).selectExpr(
        "guest_email AS email",
        "joined_at AS moment",
        "IF(joined_at IS NULL, NULL, struct(joined_at, participant_sk, recording_sk, host_user_sk)) AS visit",
    )
    signups = users.selectExpr("user_sk", "email", "created_at AS moment")
    timeline = materialize(
        visits.unionByName(signups, allowMissingColumns=True)
        .groupBy("email", "moment")
        .agg(
            F.count("visit").alias("visits"),
            F.min("visit").alias("visit"),
            F.count("user_sk").alias("signups"),
        )
    ).dropna(subset=["email", "moment"])

    prior_visit_counts = (
        with_earlier_aggregate(
            timeline.drop("visit"),
            "guest_visits",
            F.sum,
            "visits",
            keys=["email"],
            time="moment",
        )
        .filter("signups > 0 AND guest_visits > 0")
        .select("email", "moment", "guest_visits")
    )
    first_visits = (
        timeline.filter("visits > 0")
        .groupBy("email")
        .agg(F.min("visit").alias("first"))
    )
    conversions = join_lookup(
        signups,
        join_lookup(prior_visit_counts, first_visits, ["email"]),
        ["email", "moment"],
        "inner",
    )
    return conversions.selectExpr(
        "user_sk",
        "guest_visits",
        "first.joined_at AS first_visit_at",
        "first.recording_sk AS first_recording_sk",
        "first.host_user_sk AS referrer_user_sk",
        "datediff(moment, first.joined_at) AS days_to_signup",
    )


def referral_chains(users: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return every user's parent, root and depth in the referral tree, with direct and total referral counts.

    A referrer counts as the parent only if they signed up earlier, which prevents cycles.
    """
    signups = users.selectExpr("user_sk AS node", "created_at")
    referrals = conversions.selectExpr(
        "user_sk AS node", "referrer_user_sk AS parent"
    ).join(signups, "node")
    edges = join_lookup(
        referrals, signups.toDF("parent", "parent_since"), ["parent"]
    ).filter("parent_since < created_at")
    parents = materialize(
        signups.select("node").join(edges.select("node", "parent"), "node", "left")
    )
    child_counts = parents.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children")
    )
    return (
        parents.join(describe_forest(parents), "node")
        .join(child_counts, "node", "left")
        .select(
            "node", "parent", "root", "depth", null_to_zero("children"), "descendants"
        )
        .toDF(
            "user_sk",
            "parent_user_sk",
            "root_user_sk",
            "depth",
            "direct_referrals",
            "total_referrals",
        )
    )


def find_collaboration_groups(participants: DataFrame, fact: DataFrame) -> DataFrame:
    """Find the connected components of registered users who have recorded together.

    Each attendee is linked only to the recording's anchor, its lowest `user_sk`. This gives the same components as
    linking all pairs.
    """
    attendances = participants.filter("user_sk IS NOT NULL").select(
        "recording_sk", "user_sk"
    )
    anchors = attendances.groupBy("recording_sk").agg(F.min("user_sk").alias("anchor"))
    attendees = join_lookup(
        attendances.distinct(),
        anchors.join(fact, "recording_sk", "left_semi"),
        ["recording_sk"],
        "inner",
    )
    edges = materialize(
        attendees.groupBy("user_sk", "anchor").agg(F.count("*").alias("recordings"))
    )

    # Each recording has exactly one anchor, so counting it only there avoids double counting.
    members = edges.groupBy("user_sk").agg(
        F.expr("sum(IF(user_sk = anchor, recordings, 0)) AS anchored")
    )
    components = connected_components(
        edges.selectExpr("user_sk AS a", "anchor AS b")
    ).toDF("user_sk", "component")
    memberships = materialize(
        members.join(components, "user_sk", "left").withColumn(
            "component", F.coalesce("component", "user_sk")
        )
    )
    groups = memberships.groupBy("component").agg(
        F.min("user_sk").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("anchored").alias("group_recordings"),
    )
    return join_lookup(memberships, groups, ["component"]).select(
        "user_sk", "group_id", "group_size", "group_recordings"
    )
