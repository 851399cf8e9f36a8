"""Account linkage: shared devices, device user counts and linked account groups."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.session import checkpoint_root


def shared_devices(sessions: DataFrame) -> DataFrame:
    """Devices whose sessions carry more than one distinct account."""
    return (sessions.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_sessions"))
            .where(F.col("n_users") > 1))


def shared_ips(sessions: DataFrame) -> DataFrame:
    """IP addresses whose sessions carry more than one distinct account.

    The IP side of the device-sharing check: a NAT'd office or a proxy farm
    shows up here when it does not show up as a shared device.
    """
    return (sessions.where(F.col("ip_address").isNotNull())
            .groupBy("ip_address")
            .agg(F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_sessions"))
            .where(F.col("n_users") > 1))


def approx_device_user_counts(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per device from a mergeable HLL sketch.

    The sketch keeps exact lists for small devices and about 0.8% relative
    error (lgConfigK 14) for large ones, with a fixed, small buffer per
    device instead of a set of ids.
    """
    return (sessions.where(F.col("device_id").isNotNull())
            .groupBy("device_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("n_users_est")))


def account_links(sessions: DataFrame) -> DataFrame:
    """Edges (user_id, link) between an account and each device or IP it used."""
    dev = sessions.where(F.col("device_id").isNotNull()).select(
        "user_id", F.concat(F.lit("d:"), F.col("device_id")).alias("link"))
    ip = sessions.where(F.col("ip_address").isNotNull()).select(
        "user_id", F.concat(F.lit("i:"), F.col("ip_address")).alias("link"))
    return dev.unionByName(ip).where(F.col("user_id").isNotNull()).distinct()


def linked_account_groups(sessions: DataFrame) -> DataFrame:
    """Connected groups of accounts linked through a shared device or IP address.

    Min-label propagation on the account-link bipartite graph with pointer
    jumping: every round each link takes the smallest label among its accounts,
    each account the smallest label among its links, and then each account
    jumps to its label's label. Labels only decrease and are always account ids
    in the account's own group, so at the fixed point every account carries the
    smallest id of its group. Pointer jumping halves label chains each round,
    so long chains converge in few rounds; the loop ends when no label changes,
    which must happen because labels only ever decrease. Aggregates combine map-side, so a
    device shared by very many accounts is reduced before its shuffle. Each
    round's labels are checkpointed to the shared checkpoint folder, which
    keeps the lineage short and the job restartable after executor loss.
    """
    spark = sessions.sparkSession
    checkpoint_root(spark)
    users = sessions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    edges = account_links(sessions).persist(StorageLevel.MEMORY_AND_DISK)
    labels = users.select("user_id", F.col("user_id").alias("label")).checkpoint()
    while True:
        link_min = (edges.join(labels, "user_id", "inner")
                    .groupBy("link").agg(F.min("label").alias("link_label")))
        user_min = (edges.join(link_min, "link", "inner")
                    .groupBy("user_id").agg(F.min("link_label").alias("via_link")))
        step = (labels.join(user_min, "user_id", "left")
                .select("user_id", F.least("label", F.coalesce("via_link", "label")).alias("label")))
        parent = step.select(F.col("user_id").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("user_id", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        unchanged = (jumped.join(labels.withColumnRenamed("label", "old"), "user_id", "inner")
                     .where(F.col("label") != F.col("old")).isEmpty())
        labels = jumped
        if unchanged:
            break
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label", "inner")
            .select("user_id", F.col("label").alias("group_id"), "group_size"))
