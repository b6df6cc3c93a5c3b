"""Shop (tenant) administration and the audit trail, as batch jobs over tables.

A change to the shops table is a job that takes the current snapshot and a
table of requests and returns the next snapshot; nothing is updated in place.
Every merge is an aggregation of the request table per ``tenant_id`` followed
by one left join, so requests of any volume cost one shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import contains_ci, flag_list, utc_literal
from vitrine.settings import (
    ACTION_CONNECTED,
    ACTION_REGISTERED,
    ACTION_UPDATED,
    DEFAULT_AS_OF_UTC,
    DEFAULTS,
    MODULE_ICONS,
    MODULE_NAMES,
    TOKEN_BADGES,
)
from vitrine.sources.schemas import SHOPS

SHOP_COLUMNS = [f.name for f in SHOPS.fields]
FLAGS = ("is_active", "access_commander", "access_inventory", "access_performance")


def list_shops(shops: DataFrame) -> DataFrame:
    """All shops by ``company_name`` (code point order, as stored), then ``tenant_id``."""
    return shops.select("tenant_id", "company_name", "username", "is_active", "login_count").orderBy(
        "company_name", "tenant_id")


def lookup_shops(shops: DataFrame, keys: DataFrame, on: str = "username") -> DataFrame:
    """Shops whose ``on`` column equals, exactly, a value of ``keys[on]``; each shop once."""
    wanted = keys.select(on).where(F.col(on).isNotNull())
    return shops.join(wanted, on, "left_semi").select("tenant_id", "company_name", "username")


def search_shops(shops: DataFrame, text: str = "moda") -> DataFrame:
    """Shops whose name or login contains ``text`` ignoring case; empty text keeps all."""
    cond = contains_ci("company_name", text) | contains_ci("username", text)
    return shops.where(cond).select("tenant_id", "company_name", "username")


def token_status(as_of: datetime = DEFAULT_AS_OF_UTC, minutes: int = DEFAULTS.token_minutes) -> Column:
    """``expired`` without expiry, ``expiring`` at or before ``as_of + minutes`` (a token
    already past its expiry is ``expiring``), else ``valid``."""
    limit = utc_literal(as_of) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    exp = F.col("token_expires_at")
    return (F.when(exp.isNull(), F.lit("expired"))
            .when(exp <= limit, F.lit("expiring"))
            .otherwise(F.lit("valid")))


def token_health(shops: DataFrame, as_of: datetime = DEFAULT_AS_OF_UTC,
                 minutes: int = DEFAULTS.token_minutes) -> DataFrame:
    return shops.select("tenant_id", "token_expires_at", token_status(as_of, minutes).alias("token_status"))


def tokens_due(shops: DataFrame, as_of: datetime = DEFAULT_AS_OF_UTC,
               minutes: int = DEFAULTS.token_minutes) -> DataFrame:
    """Shops, active or not, whose token is not valid and needs a refresh."""
    return token_health(shops, as_of, minutes).where(F.col("token_status") != "valid")


def shop_overview(shops: DataFrame, as_of: datetime = DEFAULT_AS_OF_UTC,
                  minutes: int = DEFAULTS.token_minutes) -> DataFrame:
    """One row of counts over all shops: total, active, inactive, valid token, other."""
    valid = token_status(as_of, minutes) == "valid"
    return shops.agg(
        F.count(F.lit(1)).alias("total_shops"),
        F.count(F.when(F.col("is_active"), F.lit(1))).alias("active_shops"),
        F.count(F.when(~F.col("is_active"), F.lit(1))).alias("inactive_shops"),
        F.count(F.when(valid, F.lit(1))).alias("valid_tokens"),
    ).withColumn("other_tokens", F.col("total_shops") - F.col("valid_tokens"))


def shop_roster(shops: DataFrame, as_of: datetime = DEFAULT_AS_OF_UTC,
                minutes: int = DEFAULTS.token_minutes) -> DataFrame:
    """Admin roster: shop, login, token badge, enabled module icons, logins, active flag."""
    status = token_status(as_of, minutes)
    badge = (F.when(status == "valid", F.lit(TOKEN_BADGES["valid"]))
             .when(status == "expiring", F.lit(TOKEN_BADGES["expiring"]))
             .otherwise(F.lit(TOKEN_BADGES["other"])))
    return shops.select(
        "tenant_id",
        F.col("company_name").alias("loja"),
        F.col("username").alias("login"),
        badge.alias("token"),
        flag_list([(flag, icon) for flag, icon in MODULE_ICONS]).alias("modulos_ativos"),
        F.col("login_count").alias("logins"),
        F.when(F.col("is_active"), F.lit("Sim")).otherwise(F.lit("Não")).alias("ativo"),
    )


def shop_entitlements(shops: DataFrame) -> DataFrame:
    """One ``(tenant_id, module)`` row per enabled module of an active shop."""
    active = shops.where(F.col("is_active"))
    modules = F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in MODULE_NAMES])
    return (active.select("tenant_id", F.explode(modules).alias("module"))
            .where(F.col("module").isNotNull()))


def recent_audit_log(logs: DataFrame, n: int = DEFAULTS.audit_n) -> DataFrame:
    """For every ``tenant_id``, its ``n`` newest entries (``ts`` then ``log_id`` descending).

    The rank filter is planned as a per-partition group limit before the shuffle,
    so a shop holding a large share of the log sends at most ``n`` rows per task."""
    w = Window.partitionBy("tenant_id").orderBy(F.col("ts").desc(), F.col("log_id").desc())
    return (logs.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n)
            .drop("_rank"))


def _blank(c: str) -> Column:
    """Null, empty or only white space (Unicode white space included)."""
    return F.col(c).isNull() | F.col(c).rlike(r"(?U)^\s*$")


def register_shops(shops: DataFrame, signups: DataFrame) -> DataFrame:
    """Validate sign-ups: ``tenant_id, username, accepted, reason``.

    The first failing rule gives the reason: blank company name, blank username,
    username taken by a shop, id taken by a shop, or a repeat within the batch of
    a sign-up that passed the earlier rules with a lower ``tenant_id``."""
    taken_names = shops.select(F.col("username").alias("_u")).where(F.col("_u").isNotNull()).distinct() \
        .withColumn("_name_taken", F.lit(True))
    taken_ids = shops.select(F.col("tenant_id").alias("_id")).distinct().withColumn("_id_taken", F.lit(True))
    checked = (
        signups.join(taken_names, F.col("username") == F.col("_u"), "left")
        .join(taken_ids, F.col("tenant_id") == F.col("_id"), "left")
        .withColumn(
            "_early",
            F.when(_blank("company_name"), F.lit("blank_company_name"))
            .when(_blank("username"), F.lit("blank_username"))
            .when(F.col("_name_taken").isNotNull(), F.lit("username_taken"))
            .when(F.col("_id_taken").isNotNull(), F.lit("id_taken")),
        )
    )
    # Lowest passing id per username wins; a group aggregation, not a window, so a
    # username requested very often is combined map-side.
    winners = (checked.where(F.col("_early").isNull())
               .groupBy(F.col("username").alias("_wu"))
               .agg(F.min("tenant_id").alias("_winner")))
    out = checked.join(winners, F.col("username") == F.col("_wu"), "left").withColumn(
        "reason",
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(F.col("tenant_id") != F.col("_winner"), F.lit("duplicate_in_batch")),
    )
    return out.select("tenant_id", "username", F.col("reason").isNull().alias("accepted"), "reason",
                      "company_name")


def new_shop_rows(accepted: DataFrame) -> DataFrame:
    """Shops rows for accepted sign-ups, with the default settings of a new shop."""
    return accepted.select(
        F.col("tenant_id").cast("bigint"), "company_name", "username",
        F.lit(None).cast("timestamp").alias("token_expires_at"),
        F.lit(True).alias("is_active"), F.lit(True).alias("access_commander"),
        F.lit(False).alias("access_inventory"), F.lit(False).alias("access_performance"),
        F.lit(None).cast("timestamp").alias("last_login"), F.lit(0).cast("bigint").alias("login_count"),
    )


def apply_shop_changes(shops: DataFrame, changes: DataFrame) -> DataFrame:
    """Next shops snapshot: each flag takes the value of the latest change (highest
    ``change_id``) that sets it; flags merge independently; unknown ids are ignored."""
    latest = changes.groupBy("tenant_id").agg(*[
        F.max_by(F.col(flag), F.when(F.col(flag).isNotNull(), F.col("change_id"))).alias(f"_new_{flag}")
        for flag in FLAGS
    ])
    merged = shops.join(latest, "tenant_id", "left")
    return merged.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in FLAGS else F.col(c) for c in SHOP_COLUMNS
    ])


def purge_shops(shops: DataFrame, logs: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next shops and usage-log snapshots without the requested shops and their entries.
    Repeated requests act once; unknown ids are ignored."""
    ids = removals.select("tenant_id").distinct()
    return shops.join(ids, "tenant_id", "left_anti"), logs.join(ids, "tenant_id", "left_anti")


def login_rollup(shops: DataFrame, attempts: DataFrame) -> DataFrame:
    """Next shops snapshot: active shops gain one login per distinct successful ``ts``
    and ``last_login`` advances to the latest of them; nothing else changes."""
    ok = attempts.where(F.col("success")).select("tenant_id", "ts").distinct()
    per_shop = ok.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last"))
    return apply_login_counters(shops, per_shop)


def apply_login_counters(shops: DataFrame, per_shop: DataFrame) -> DataFrame:
    """Add ``per_shop`` (``tenant_id, _n, _last``) to the counters of active shops."""
    merged = shops.join(per_shop, "tenant_id", "left")
    active = F.col("is_active") & F.col("_n").isNotNull()
    return merged.select(*[
        F.when(active, F.col("login_count") + F.col("_n")).otherwise(F.col("login_count")).alias(c)
        if c == "login_count" else
        F.when(active, F.greatest(F.col("last_login"), F.col("_last"))).otherwise(F.col("last_login")).alias(c)
        if c == "last_login" else F.col(c)
        for c in SHOP_COLUMNS
    ])


def apply_token_grants(shops: DataFrame, grants: DataFrame,
                       default_seconds: int = DEFAULTS.token_default_seconds) -> DataFrame:
    """Next shops snapshot: the latest grant (ties to the later expiry) sets
    ``token_expires_at = granted_at + expires_in`` seconds (null means ``default_seconds``)."""
    secs = F.coalesce(F.col("expires_in"), F.lit(default_seconds))
    expiry = F.timestamp_add("SECOND", secs, F.col("granted_at"))
    latest = grants.groupBy("tenant_id").agg(
        F.max_by(expiry, F.struct("granted_at", expiry.alias("e"))).alias("_expiry"))
    merged = shops.join(latest, "tenant_id", "left")
    return merged.select(*[
        F.coalesce(F.col("_expiry"), F.col(c)).alias(c) if c == "token_expires_at" else F.col(c)
        for c in SHOP_COLUMNS
    ])


def audit_entries(accepted: DataFrame, changes: DataFrame, shops: DataFrame,
                  as_of: datetime = DEFAULT_AS_OF_UTC, first_grants: DataFrame | None = None) -> DataFrame:
    """Audit rows (without ids) for accepted registrations, for existing shops with at least one
    change request and for shops granted their first token: ``tenant_id, action, ts``."""
    registered = accepted.select("tenant_id", F.lit(ACTION_REGISTERED).alias("action"))
    changed = (changes.select("tenant_id").distinct()
               .join(shops.select("tenant_id"), "tenant_id", "left_semi")
               .select("tenant_id", F.lit(ACTION_UPDATED).alias("action")))
    entries = registered.unionByName(changed)
    if first_grants is not None:
        entries = entries.unionByName(first_grants.select("tenant_id", F.lit(ACTION_CONNECTED).alias("action")))
    return entries.withColumn("ts", utc_literal(as_of))
